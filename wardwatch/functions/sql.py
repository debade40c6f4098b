"""DuckDB SQL equivalents of the shared column expressions, used by the jobs' ``sql`` modules."""

RESPONSE_DAYS = "date_diff('day', case_created_dttm::DATE, case_closed_dttm::DATE)::INT"


def month_day(timestamp: str) -> str:
    return f"strftime({timestamp}, '%m-%d')"


def season(timestamp: str) -> str:
    day = month_day(timestamp)
    return f"""CASE WHEN {day} IS NULL OR {day} < '03-20' OR {day} > '12-20' THEN 'winter'
        WHEN {day} <= '06-20' THEN 'spring' WHEN {day} <= '09-21' THEN 'summer' ELSE 'fall' END"""


def neighborhood_key(name: str) -> str:
    return f"lower(translate({name}, ' -', ''))"


def normalize_address(address: str) -> str:
    return f"nullif(upper(trim({address}, ' ')), '')"


def is_valid_position(lon: str, lat: str) -> str:
    return f"(abs({lon}) <= 180 AND abs({lat}) <= 90 AND ({lon} <> 0 OR {lat} <> 0))"


def haversine_meters(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Return SQL for the haversine distance between two points, in meters."""
    return f"""2 * 6371000 * asin(least(1, sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
        * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"""
