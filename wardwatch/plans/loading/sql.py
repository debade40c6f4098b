"""DuckDB SQL equivalents of the load and merge plans, run on views named after the tables."""

from wardwatch.operators.sql import all_not_null, latest_per_key, upsert
from wardwatch.plans.reports import sql as reports
from wardwatch.schemas import (
    ACCIDENTS,
    DOUBLE,
    FILE_ORDER,
    INT,
    LOAD_ORDER,
    REQUESTS,
    TABLES,
    TIMESTAMP,
    Field,
    TableSpec,
)

_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_TIMESTAMP_FORMS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d": "%Y-%m-%dT%H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d": "%m/%d/%Y %H:%M",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d": "%m/%d/%Y %H:%M:%S",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M": "%m/%d/%Y %I:%M:%S %p",
}


def _parse_field_sql(field: Field) -> tuple[str, str]:
    text_col = f"text_{field.name}"
    trimmed = f"trim({text_col}, ' ')"
    if field.type == INT:
        is_numeric = rf"{trimmed} SIMILAR TO '[+-]?\d+'"
        return f"if({is_numeric}, try_cast({trimmed} AS INT), NULL)", "number"
    if field.type == DOUBLE:
        number = f"try_cast({trimmed} AS DOUBLE)"
        is_numeric = rf"{trimmed} SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
        return f"if({is_numeric} AND isfinite({number}), {number}, NULL)", "number"
    if field.type == TIMESTAMP:
        when_clauses = (
            f"WHEN {trimmed} SIMILAR TO '{pattern}' THEN try_strptime({trimmed}, '{fmt}')"
            for pattern, fmt in _TIMESTAMP_FORMS.items()
        )
        return f"CASE {' '.join(when_clauses)} END", "timestamp"
    return f"if(length({text_col}) <= {field.width}, {text_col}, NULL)", "too_long"


def _validated_records(spec: TableSpec) -> str:
    text_exprs = []
    value_exprs = []
    error_clauses = []
    for position, field in enumerate(spec.fields, start=1):
        name, raw = field.name, f"fields[{position}]"
        null_literals = """'', '""'""" if name in spec.quoted_empty_is_null else "''"
        text_exprs.append(f"""CASE WHEN {raw} IN ({null_literals}) THEN NULL
            WHEN {raw} LIKE '"%' THEN replace({raw}[2:-2], '""', '"')
            ELSE {raw} END AS text_{name}""")
        value_expr, reason = _parse_field_sql(field)
        value_exprs.append(f"{value_expr} AS {name}")
        error_clauses.append(
            f"WHEN text_{name} NOTNULL AND {name} ISNULL THEN ['{reason}', '{name}']"
        )
        if name in spec.required:
            error_clauses.append(f"WHEN {name} ISNULL THEN ['missing_id', '{name}']")
    return f"""(
        SELECT *, CASE WHEN record_text NOT SIMILAR TO '{_FIELD}(,{_FIELD})*' THEN ['quoting']
                       WHEN len(fields) <> {len(spec.fields)} THEN ['field_count']
                       {" ".join(error_clauses)} END AS fault
        FROM (SELECT *, {", ".join(value_exprs)}
              FROM (SELECT *, {", ".join(text_exprs)}
                    FROM (SELECT *, regexp_extract_all(record_text || ',', '{_FIELD},', 1) AS fields
                          FROM {spec.archive_name} WHERE record_no <> 0))))"""


def _accepted_records(spec: TableSpec) -> str:
    return f"""(
        SELECT file_id, record_no, {", ".join(spec.columns)} FROM {_validated_records(spec)}
        QUALIFY count(fault) OVER (PARTITION BY file_id) = 0)"""


def _accepted_loads(spec: TableSpec) -> str:
    return f"""(
        FROM {spec.staged_name}
        QUALIFY bool_and({all_not_null(spec.required)}) OVER (PARTITION BY load_id))"""


def _refresh_sql(spec: TableSpec) -> str:
    return upsert(
        spec.name, _accepted_records(spec), spec.columns, spec.key, FILE_ORDER
    )


def _upsert_sql(spec: TableSpec, target: str) -> str:
    return upsert(target, _accepted_loads(spec), spec.columns, spec.key, LOAD_ORDER)


def _concat_matching_names(conditions: dict[str, str]) -> str:
    name_exprs = (
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


LOADED_REQUEST_FILES = (
    f"SELECT * EXCLUDE (record_no) FROM {_accepted_records(REQUESTS)}"
)
LOADED_ACCIDENT_FILES = (
    f"SELECT * EXCLUDE (record_no) FROM {_accepted_records(ACCIDENTS)}"
)
REFRESHED_SERVICE_REQUESTS = _refresh_sql(REQUESTS)
REFRESHED_TRAFFIC_ACCIDENTS = _refresh_sql(ACCIDENTS)
UPSERTED_SERVICE_REQUESTS = _upsert_sql(REQUESTS, "service_requests")
UPSERTED_TRAFFIC_ACCIDENTS = _upsert_sql(ACCIDENTS, "traffic_accidents")
FIRST_LOAD_TRAFFIC_ACCIDENTS = _upsert_sql(
    ACCIDENTS, "(FROM traffic_accidents WHERE false)"
)
ACCIDENT_TABLE = "SELECT * FROM traffic_accidents"

_STANDARD_REPORTS = {
    "accidents_per_season_type": reports.ACCIDENTS_PER_SEASON_TYPE,
    "accidents_per_season": reports.ACCIDENTS_PER_SEASON,
    "max_accident_neighborhood_per_type": reports.MAX_ACCIDENT_NEIGHBORHOOD_PER_TYPE,
    "avg_response_per_neighborhood": reports.AVG_RESPONSE_PER_NEIGHBORHOOD,
    "avg_response_per_season": reports.AVG_RESPONSE_PER_SEASON,
    "avg_response_per_season_neighborhood": reports.AVG_RESPONSE_PER_SEASON_NEIGHBORHOOD,
    "incident_volume_rank": reports.INCIDENT_VOLUME_RANK,
    "top_day_by_neighborhood": reports.TOP_DAY_BY_NEIGHBORHOOD,
    "bottom_day_by_neighborhood": reports.BOTTOM_DAY_BY_NEIGHBORHOOD,
    "neighborhood_count": reports.NEIGHBORHOOD_COUNT,
}

ALL_REPORTS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS report, * FROM ({query})"
    for name, query in _STANDARD_REPORTS.items()
)

ALL_REPORTS_AFTER_REFRESH = f"""
    WITH new_requests AS MATERIALIZED ({REFRESHED_SERVICE_REQUESTS}),
         new_accidents AS MATERIALIZED ({REFRESHED_TRAFFIC_ACCIDENTS})
    SELECT * FROM (
        WITH service_requests AS (FROM new_requests), traffic_accidents AS (FROM new_accidents)
        {ALL_REPORTS})"""

EXTRACT_FILE_VERDICTS = " UNION ALL ".join(
    f"""SELECT '{spec.source}' AS source, file_id, count(record_no) AS records,
               count(fault) AS bad_records,
               min(record_no) FILTER (fault IS NOT NULL) AS first_bad_record_no,
               count(fault) = 0 AS accepted
        FROM (SELECT DISTINCT file_id FROM {spec.archive_name})
        LEFT JOIN {_validated_records(spec)} USING (file_id) GROUP BY file_id"""
    for spec in TABLES
)

BAD_RECORDS = " UNION ALL ".join(
    f"""SELECT '{spec.source}' AS source, file_id, record_no, fault[1] AS reason,
               fault[2] AS column_name, record_text
        FROM {_validated_records(spec)} WHERE fault IS NOT NULL""" for spec in TABLES
)

UNMATCHABLE_ROWS = " UNION ALL ".join(
    f"""SELECT '{spec.source}' AS source, row_id, load_id,
               {_concat_matching_names({name: f"{name} IS NULL" for name in spec.key})} AS missing_columns
        FROM {spec.staged_name} WHERE missing_columns <> ''""" for spec in TABLES
)

REQUEST_LOAD_LOG = f"""
    WITH stored AS (
        SELECT case_summary, case_created_dttm, count(*) AS copies
        FROM service_requests GROUP BY ALL),
    keys AS (
        SELECT load_id, {all_not_null(REQUESTS.key)} AS keyed, count(*) AS n,
               coalesce(any_value(copies), (load_id > min(load_id) OVER (
                   PARTITION BY case_summary, case_created_dttm))::INT) AS present
        FROM staged_requests LEFT JOIN stored USING (case_summary, case_created_dttm)
        GROUP BY load_id, case_summary, case_created_dttm),
    loads AS (
        SELECT load_id, sum(n)::BIGINT AS staged_rows,
               sum(if(keyed, present, 0))::BIGINT AS updated_rows,
               sum(if(keyed, (present = 0)::INT, n))::BIGINT AS inserted_rows
        FROM keys GROUP BY load_id)
    SELECT *, ((SELECT count(*) FROM service_requests)
               + sum(inserted_rows) OVER (ORDER BY load_id))::BIGINT AS table_rows
    FROM loads"""

REQUEST_MONTHS_AFTER_UPSERT = f"""
    SELECT strftime(case_created_dttm, '%Y-%m') AS created_month,
           count(*) FILTER (state = 'before') AS rows_before,
           count(*) FILTER (state = 'after') AS rows_after,
           count(*) FILTER (state = 'after' AND case_closed_dttm IS NULL) AS open_after,
           bool_or(state = 'staged') AS rewritten
    FROM (SELECT 'before' AS state, * FROM service_requests
          UNION ALL BY NAME SELECT 'after' AS state, * FROM ({UPSERTED_SERVICE_REQUESTS})
          UNION ALL BY NAME SELECT 'staged' AS state, * FROM staged_requests)
    GROUP BY ALL"""

_ACCIDENT_KEY = ", ".join(ACCIDENTS.key)
_ACCIDENT_VALUES = f"struct_pack({', '.join(ACCIDENTS.columns)})"

ACCIDENT_MERGE_AUDIT = f"""
    WITH versions AS (
        SELECT row_id, {_ACCIDENT_KEY}, {_ACCIDENT_VALUES} AS version,
               lag({_ACCIDENT_VALUES})
                   OVER (PARTITION BY {_ACCIDENT_KEY} ORDER BY load_id) AS earlier
        FROM {latest_per_key("staged_accidents", [*ACCIDENTS.key, "load_id"], ["row_id"])}),
    judged AS (
        SELECT row_id, CASE WHEN count(coalesce(earlier, kept)) = 0 THEN 'new'
                            WHEN bool_or(version IS DISTINCT FROM coalesce(earlier, kept))
                            THEN 'changed' ELSE 'unchanged' END AS verdict
        FROM versions
        LEFT JOIN (SELECT *, {_ACCIDENT_VALUES} AS kept FROM traffic_accidents)
            USING ({_ACCIDENT_KEY})
        GROUP BY row_id)
    SELECT load_id, count(*) AS staged_rows,
           count(*) FILTER (NOT {all_not_null(ACCIDENTS.key)}) AS keyless_rows,
           count(*) FILTER ({all_not_null(ACCIDENTS.key)} AND verdict IS NULL) AS superseded_rows,
           count(*) FILTER (verdict = 'new') AS new_keys,
           count(*) FILTER (verdict = 'unchanged') AS unchanged_keys,
           count(*) FILTER (verdict = 'changed') AS changed_keys
    FROM staged_accidents LEFT JOIN judged USING (row_id) GROUP BY load_id"""

_COLUMN_CHANGED = {
    name: f"s.{name} IS DISTINCT FROM w.{name}" for name in REQUESTS.columns
}

REQUEST_CHANGE_FEED = f"""
    WITH w AS {latest_per_key("staged_requests", REQUESTS.key, LOAD_ORDER)}
    SELECT w.case_summary, w.case_created_dttm, 'update' AS change_type, load_id,
           count(*) AS changed_rows,
           {_concat_matching_names({name: f"bool_or({condition})" for name, condition in _COLUMN_CHANGED.items()})}
               AS changed_columns
    FROM w JOIN service_requests s USING (case_summary, case_created_dttm)
    WHERE {" OR ".join(_COLUMN_CHANGED.values())} GROUP BY ALL
    UNION ALL SELECT case_summary, case_created_dttm, 'insert', load_id, 1, NULL
    FROM w ANTI JOIN service_requests USING (case_summary, case_created_dttm)"""

REQUEST_STATUS_HISTORY = f"""
    SELECT case_summary, case_created_dttm, load_id AS from_load_id,
           lead(load_id) OVER (
               PARTITION BY case_summary, case_created_dttm ORDER BY load_id) AS to_load_id,
           case_status, agency
    FROM (FROM {latest_per_key("staged_requests", [*REQUESTS.key, "load_id"], ["row_id"])}
          WINDOW loads AS (PARTITION BY case_summary, case_created_dttm ORDER BY load_id)
          QUALIFY row_number() OVER loads = 1
               OR case_status IS DISTINCT FROM lag(case_status) OVER loads
               OR agency IS DISTINCT FROM lag(agency) OVER loads)"""


def _reload_runs_sql(spec: TableSpec) -> str:
    def run_stats_sql(
        run_no: int, merged: str, extract: str, before: str, after: str
    ) -> str:
        return f"""
            SELECT '{spec.source}' AS source, {run_no} AS run_no, {merged} AS merged,
                   (SELECT count(*) FROM {extract}) AS records,
                   (SELECT count(*) FROM (FROM {before} EXCEPT ALL FROM {after})) AS changed_rows,
                   (SELECT count(*) FROM {after}) - (SELECT count(*) FROM {before})
                       AS inserted_rows,
                   (SELECT count(*) FROM {after}) AS table_rows"""

    has_new_records = "(SELECT count(*) FROM good) > (SELECT count(*) FROM half)"
    second_extract = f"(FROM good WHERE {has_new_records})"
    return f"""(
        WITH good AS MATERIALIZED (
            SELECT file_id, record_no, {", ".join(spec.columns)}
            FROM {_validated_records(spec)} WHERE fault IS NULL),
        half AS MATERIALIZED (
            FROM good WHERE file_id IN (
                FROM (SELECT DISTINCT file_id FROM {spec.archive_name})
                QUALIFY 2 * row_number() OVER (ORDER BY file_id) <= count(*) OVER ())),
        once AS MATERIALIZED ({upsert(spec.name, "half", spec.columns, spec.key, FILE_ORDER)}),
        twice AS MATERIALIZED ({upsert("once", second_extract, spec.columns, spec.key, FILE_ORDER)})
        {run_stats_sql(1, "true", "half", spec.name, "once")}
        UNION ALL {run_stats_sql(2, has_new_records, "good", "once", "twice")}
        UNION ALL {run_stats_sql(3, "false", "good", "twice", "twice")})"""


RELOAD_RUNS = " UNION ALL ".join(map(_reload_runs_sql, TABLES))
