"""DuckDB SQL for the final outputs of streaming jobs that have no batch equivalent."""

from wardwatch.functions.sql import RESPONSE_DAYS
from wardwatch.operators.sql import latest_per_key, upsert
from wardwatch.plans.reports.sql import BOTH_SOURCES, SOURCE_COUNTS
from wardwatch.schemas import ACCIDENTS, LOAD_ORDER, REQUESTS

_CURRENT_CASES = latest_per_key("staged_requests", REQUESTS.key, LOAD_ORDER)

REQUESTS_AFTER_KEYED_UPSERT = upsert(
    "service_requests", _CURRENT_CASES, REQUESTS.columns, REQUESTS.key, LOAD_ORDER
)

DISTINCT_ACCIDENT_VERSIONS = (
    f"SELECT DISTINCT {', '.join(ACCIDENTS.columns)} FROM staged_accidents"
)

CURRENT_RESPONSE_PER_NEIGHBORHOOD = f"""
    SELECT neighborhood, count(*) - count(case_closed_dttm) AS open_cases,
           count(case_closed_dttm) AS closed_cases,
           sum({RESPONSE_DAYS}) / count(case_closed_dttm) AS average_response_time
    FROM {_CURRENT_CASES} GROUP BY neighborhood"""

DAILY_VOLUME = f"""
    SELECT neighborhood_key, calendar_date, {SOURCE_COUNTS} FROM {BOTH_SOURCES}
    WHERE calendar_date IS NOT NULL GROUP BY ALL"""
