"""DuckDB SQL equivalents of the data quality checks, run on views named after the tables."""

from wardwatch.functions.sql import is_valid_position
from wardwatch.plans.reports.sql import BOTH_SOURCES
from wardwatch.schemas import DOUBLE, TABLES, TEXT, TIMESTAMP, Field, TableSpec

NEIGHBORHOOD_SPELLINGS = f"""
    WITH names AS (
        SELECT source, name, neighborhood_key, count(*) AS row_count FROM {BOTH_SOURCES}
        WHERE name IS NOT NULL GROUP BY ALL)
    SELECT n.*, count(*) FILTER (m.source = n.source) AS own_spellings,
           count(*) FILTER (m.source <> n.source) AS other_spellings
    FROM names n JOIN names m ON m.neighborhood_key = n.neighborhood_key GROUP BY ALL"""

# DuckDB measures edit distance in bytes, so map each pair to single-byte characters first.
SUGGESTED_NEIGHBORHOOD_MATCHES = f"""
    WITH keys AS (
        SELECT source, neighborhood_key, count(*) AS row_count,
               regexp_extract_all(neighborhood_key, '(?s).') AS letters
        FROM {BOTH_SOURCES} WHERE name IS NOT NULL GROUP BY source, neighborhood_key),
    lonely AS (FROM keys QUALIFY count(*) OVER (PARTITION BY neighborhood_key) = 1),
    pairs AS (
        SELECT l.source, l.neighborhood_key, k.neighborhood_key AS suggested_key,
               l.letters AS own, k.letters AS other,
               list_distinct(l.letters || k.letters) AS alphabet
        FROM lonely l JOIN keys k ON k.source <> l.source),
    best AS (
        SELECT source, neighborhood_key, suggested_key, levenshtein(
                   '.' || array_to_string([chr(list_position(alphabet, c)) FOR c IN own], ''),
                   '.' || array_to_string([chr(list_position(alphabet, c)) FOR c IN other], '')
               )::INT AS edit_distance
        FROM pairs WHERE edit_distance <= 2
        QUALIFY row_number() OVER (
            PARTITION BY source, neighborhood_key ORDER BY edit_distance, suggested_key) = 1)
    SELECT source, neighborhood_key, row_count, suggested_key, edit_distance
    FROM lonely LEFT JOIN best USING (source, neighborhood_key)"""

DUPLICATE_REQUEST_KEYS = """
    SELECT case_summary, case_created_dttm, count(*) AS row_count, count(DISTINCT r) AS versions
    FROM service_requests r WHERE case_summary IS NOT NULL AND case_created_dttm IS NOT NULL
    GROUP BY case_summary, case_created_dttm HAVING row_count > 1"""


def _profile_sql(table: str, field: Field) -> str:
    name = field.name
    empty_count = f"count(*) FILTER ({name} = '')" if field.type == TEXT else "NULL"
    max_length = f"max(length({name}))" if field.type == TEXT else "NULL"
    return f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
               {empty_count}::BIGINT AS empty_count, {max_length}::INT AS max_length
        FROM {table}"""


COLUMN_PROFILE = " UNION ALL ".join(
    _profile_sql(spec.name, field) for spec in TABLES for field in spec.fields
)

DATE_CONSISTENCY_CHECKS = """
    SELECT source, strftime(began, '%Y-%m') AS start_month, count(*) AS row_count,
           count(*) - count(report_day) AS no_report_day,
           count(*) FILTER (report_day::DATE <> began::DATE) AS other_report_day,
           count(*) FILTER (ended < began) AS ends_before_start
    FROM (SELECT 'requests' AS source, case_created_dttm AS began, case_closed_dttm AS ended,
                 case_created_date AS report_day
          FROM service_requests
          UNION ALL SELECT 'accidents', first_occurrence_date, reported_date, reported_date
          FROM traffic_accidents)
    GROUP BY ALL"""

POSITION_CHECKS = f"""
    WITH positions AS (
        SELECT 'requests' AS source, longitude AS lon, latitude AS lat FROM service_requests
        UNION ALL SELECT 'accidents', geo_lon, geo_lat FROM traffic_accidents),
    city AS (
        SELECT floor(lon) AS x, floor(lat) AS y FROM positions WHERE {is_valid_position("lon", "lat")}
        GROUP BY ALL ORDER BY count(*) DESC, x, y LIMIT 1)
    SELECT source, CASE WHEN coalesce(lon, lat) IS NULL THEN 'missing'
                        WHEN lon + lat IS NULL THEN 'half_missing'
                        WHEN lon = 0 AND lat = 0 THEN 'zero'
                        WHEN abs(lon) > 180 OR abs(lat) > 90 THEN 'out_of_range'
                        WHEN abs(floor(lon) - x) <= 1 AND abs(floor(lat) - y) <= 1 THEN 'in_city'
                        WHEN abs(floor(lat) - x) <= 1 AND abs(floor(lon) - y) <= 1 THEN 'swapped'
                        ELSE 'far_away' END AS verdict,
           count(*) AS row_count
    FROM positions LEFT JOIN city ON true GROUP BY ALL"""


def _drift_sql(spec: TableSpec, field: Field) -> str:
    name = field.name
    distance = (
        "max(abs(gap))" if field.type in (DOUBLE, TIMESTAMP) else "sum(abs(step)) / 2"
    )
    return f"""(
        WITH loads AS (
            SELECT load_id, count(*) AS load_rows, count({name}) AS filled
            FROM {spec.staged_name} GROUP BY load_id),
        counts AS (
            SELECT load_id, v, sum(staged) AS staged, sum(1 - staged) AS kept
            FROM (SELECT load_id, {name} AS v, 1 AS staged FROM {spec.staged_name}
                  UNION ALL SELECT load_id, {name}, 0 FROM {spec.name}, loads)
            WHERE v IS NOT NULL GROUP BY load_id, v),
        steps AS (
            SELECT *, staged / nullif(sum(staged) OVER w, 0) - kept / nullif(sum(kept) OVER w, 0)
                      AS step
            FROM counts WINDOW w AS (PARTITION BY load_id)),
        gaps AS (SELECT *, sum(step) OVER (PARTITION BY load_id ORDER BY v) AS gap FROM steps)
        SELECT '{spec.source}' AS source, load_id, '{name}' AS column_name, load_rows,
               load_rows - filled AS null_rows,
               coalesce(sum(staged) FILTER (kept = 0), 0)::BIGINT AS unseen_rows,
               (SELECT avg(({name} IS NULL)::INT) FROM {spec.name}) AS stored_null_share,
               {distance} AS distance
        FROM loads LEFT JOIN gaps USING (load_id) GROUP BY load_id, load_rows, filled)"""


LOAD_DRIFT = " UNION ALL ".join(
    _drift_sql(spec, field) for spec in TABLES for field in spec.fields
)
