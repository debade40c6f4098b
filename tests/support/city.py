"""Generate a small synthetic city dataset with many edge cases.

Low-cardinality keys, coordinates and timestamps produce duplicates, ties, hot keys and exact
boundary values. Some CSV records are intentionally malformed.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support.rows import at, to_csv, write_tables
from wardwatch.schemas import ACCIDENTS, REQUESTS, TableSpec

# Season boundaries, a leap day, the 2023/2024 year boundary and an hour skipped by daylight saving.
SAMPLE_TIMESTAMPS = [
    at(text)
    for text in (
        "2022-03-19 23:59:59",
        "2022-06-20 23:59:00",
        "2023-03-12 02:30:00",
        "2023-06-20 12:00:00",
        "2023-09-21 23:00:00",
        "2023-12-20 23:00:00",
        "2023-12-31 12:00:00",
        "2024-02-29 08:00:00",
    )
]
TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 0, 0, 1, 24, 48, 720)] + [
    timedelta(seconds=1)
]
SUMMARIES = [
    "Lamp Out",
    "lamp out",
    "Lamp Out ",
    "",
    'the "big", wet\r\nhole',
    "\\N",
    "🚧 dig",
]
NEIGHBORHOOD_NAMES = [
    "Elm Park",
    "ELM PARK",
    "Elm-Park",
    "Elm\u00a0Park",
    "St. Éla",
    "Oak",
    "Oka",
    " ",
    "",
]
NEIGHBORHOOD_SLUGS = [
    "elm-park",
    "elmpark",
    "st-éla",
    "st-ela",
    "oak",
    "far-away-fields",
    "-",
    "",
]
OFFENSE_TYPES = ["collision", "COLLISION", "collision ", "driver-fled", "fatal", ""]
# Downtown, the date line and the North Pole.
VALID_COORDINATES = [(-41.25, 33.17)] * 6 + [(179.9999, 10.0), (0.0, 89.9995)]
INVALID_COORDINATES = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (181.0, 0.0),
    (0.0, -91.0),
    (None, 33.17),
]


class CityDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def maybe(self, values, null_rate: float = 0.1):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def moment(self, no_jitter_rate: float = 0.6) -> datetime | None:
        timestamp = self.maybe(SAMPLE_TIMESTAMPS, 0.05)
        if timestamp and self.random.random() > no_jitter_rate:
            timestamp += timedelta(minutes=self.random.randrange(3000))
        return timestamp and timestamp + self.random.choice(TIME_OFFSETS)

    def later(self, timestamp: datetime | None, null_rate: float) -> datetime | None:
        offset = self.maybe(
            [*TIME_OFFSETS, timedelta(days=7), timedelta(hours=-30)], null_rate
        )
        return timestamp + offset if timestamp and offset is not None else None

    def position(self) -> tuple:
        if self.random.random() < 0.1:
            return self.random.choice(INVALID_COORDINATES)
        lon, lat = self.random.choice(VALID_COORDINATES)
        if self.random.random() < 0.7:
            lon += (
                self.random.uniform(-0.002, 0.002)
                if lat < 89
                else self.random.uniform(0, 360)
            )
            lat += self.random.uniform(-0.0015, 0.0005)
        return round((lon + 180) % 360 - 180, 6), round(lat, 6)

    def request(self) -> dict:
        created_at = self.moment()
        created_date = created_at and datetime.combine(
            created_at.date(), datetime.min.time()
        )
        lon, lat = self.position()
        row = {
            "case_summary": self.maybe(SUMMARIES, 0.05),
            "case_status": self.maybe(["Open", "Closed"]),
            "case_source": self.maybe(["Phone", "Web"], 0.3),
            "case_created_date": self.maybe([created_date] * 9 + [self.moment()], 0.02),
            "case_created_dttm": created_at,
            "case_closed_dttm": self.later(created_at, 0.25),
            "first_call_resolution": self.maybe(
                ["Y", " n ", "yEs", "NO", "?", "", "y\n"]
            ),
            "incident_address_1": self.maybe(
                ["1 Elm St", " 1 elm st ", "2 Oak Av", "  ", ""]
            ),
            "longitude": lon,
            "latitude": lat,
            "agency": self.maybe(["Streets", "streets", "Parks"]),
            "topic": self.maybe(["Lamp Out", "Hole", "hole", ""]),
            "neighborhood": self.maybe(NEIGHBORHOOD_NAMES),
        }
        if self.random.random() < 0.25:
            row.update(case_summary="Migrated", case_created_dttm=SAMPLE_TIMESTAMPS[2])
        return row

    def accident(self) -> dict:
        occurred_at = self.moment(0.8)
        lon, lat = self.position()
        return {
            "incident_id": float(2**53 - self.random.randrange(4)),
            "offense_code": self.maybe([710, -1]),
            "offense_type_id": self.maybe(OFFENSE_TYPES),
            "first_occurrence_date": occurred_at,
            "reported_date": self.maybe(
                [occurred_at, self.later(occurred_at, 0)], 0.02
            ),
            "incident_address": self.maybe(
                [f"{n} Elm St " for n in range(14)] + ["1 ELM ST", " "]
            ),
            "geo_x": self.maybe([0.0, -0.0, float(self.random.randrange(50_000))]),
            "geo_y": self.maybe([0.0, float(self.random.randrange(50_000))]),
            "geo_lon": lon,
            "geo_lat": lat,
            "district_id": self.maybe([1, 2]),
            "neighborhood_id": self.maybe(NEIGHBORHOOD_SLUGS),
            "bicycle_ind": self.maybe([0, 0, 1, -1]),
            "pedestrian_ind": self.maybe([0, 0, 2]),
        }

    def rows(
        self, row_factory, count: int, existing_rows: list[dict] = ()
    ) -> list[dict]:
        """Generate rows, including duplicates and updates of each other and ``existing_rows``."""
        rows = []
        for _ in range(count):
            row, prior_rows = row_factory(), [*existing_rows, *rows]
            if prior_rows and self.random.random() < 0.35:
                updated_columns = self.random.sample(
                    sorted(row), self.random.choice([0, 0, 2])
                )
                row = self.random.choice(prior_rows) | {
                    name: row[name] for name in updated_columns
                }
            rows.append(row)
        return rows

    def loads(self, rows: list[dict], spec: TableSpec) -> list[dict]:
        """Assign rows to staged loads 1 to 6.

        Loads 2 and 5 share keys only with each other. Load 4 has a row with null required fields.
        """
        staged = []
        for row_id, row in zip(self.random.sample(range(10_000), len(rows)), rows):
            row = row | {"row_id": row_id, "load_id": self.random.randint(1, 6)}
            if row["load_id"] in (2, 5) and row[spec.month_column]:
                row[spec.month_column] = at("2025-01-31 23:59:59") + self.random.choice(
                    TIME_OFFSETS
                )
            staged.append(row)
        invalid_row = (
            staged[0] | dict.fromkeys(spec.required) | {"row_id": -1, "load_id": 4}
        )
        return [*staged, invalid_row]

    def archive(self, rows: list[dict], spec: TableSpec) -> list[dict]:
        """Generate CSV archive records for files 0 to 8.

        Files 1, 3 and 5 are malformed, file 6 has sparse record numbers and file 8 is header-only.
        """
        valid = [to_csv(spec, row) for row in rows]
        files = {file_id: valid[file_id::8] for file_id in range(8)} | {8: []}
        files[1] += [
            valid[0] + ",",
            "",
            'a"b' + valid[0],
            valid[0] + "\r",
            "x" * 600 + valid[0],
        ]
        # Once written to disk, these malformed records would parse as two valid records (file 3)
        # and as one valid record (file 5).
        files[3] += [f"{valid[0]}\n{valid[1]}"]
        text_column = next(field.name for field in spec.fields if field.width)
        files[5] += to_csv(spec, rows[0] | {text_column: "cut\nhere"}).split("\n")
        headers = {0: '\ufeff"unclosed', 2: "two\nlines", 4: None}
        records = [
            {
                "file_id": file_id,
                "record_no": record_no * 300_000 if file_id == 6 else record_no,
                "record_text": text,
            }
            for file_id, texts in files.items()
            for record_no, text in enumerate([headers.get(file_id, "header"), *texts])
            if text is not None
        ]
        return self.random.sample(records, len(records))


def write_edge_case_dataset(data_dir: Path, seed: int = 7) -> str:
    generator = CityDataGenerator(seed)
    tables = {}
    for spec, row_factory in (
        (REQUESTS, generator.request),
        (ACCIDENTS, generator.accident),
    ):
        stored = tables[spec.name] = generator.rows(row_factory, 600)
        tables[spec.staged_name] = generator.loads(
            generator.rows(row_factory, 300, stored), spec
        )
        tables[spec.archive_name] = generator.archive(
            generator.rows(row_factory, 96, stored), spec
        )
    return write_tables(data_dir, **tables)
