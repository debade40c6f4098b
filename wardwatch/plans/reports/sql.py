"""Equivalent DuckDB SQL for each report, run against views named after the tables."""

from wardwatch.functions.sql import (
    RESPONSE_DAYS,
    normalize_address,
    month_day,
    neighborhood_key,
    season,
    is_valid_position,
)
from wardwatch.operators.sql import upsert
from wardwatch.schemas import LOAD_ORDER, REQUESTS

_CLOSED_REQUESTS = (
    f"(SELECT *, {RESPONSE_DAYS} AS days FROM service_requests WHERE days IS NOT NULL)"
)

BOTH_SOURCES = f"""(
    SELECT *, {neighborhood_key("name")} AS neighborhood_key, moment::DATE AS calendar_date,
           {month_day("moment")} AS month_day
    FROM (SELECT 'accidents' AS source, neighborhood_id AS name, reported_date AS moment
          FROM traffic_accidents
          UNION ALL SELECT 'requests', neighborhood, case_created_date FROM service_requests))"""

SOURCE_COUNTS = """count(*) FILTER (source = 'accidents') AS accidents,
    count(*) FILTER (source = 'requests') AS requests"""

ACCIDENTS_PER_SEASON = f"""
    SELECT {season("first_occurrence_date")} AS season,
           count(offense_type_id) AS accidents_per_season
    FROM traffic_accidents GROUP BY ALL"""

ACCIDENTS_PER_SEASON_TYPE = f"""
    SELECT {season("first_occurrence_date")} AS season, offense_type_id,
           count(offense_type_id) AS accidents_per_season
    FROM traffic_accidents GROUP BY ALL ORDER BY offense_type_id NULLS FIRST, season"""

MAX_ACCIDENT_NEIGHBORHOOD_PER_TYPE = """
    SELECT count(*) AS crime_count, neighborhood_id, offense_type_id
    FROM traffic_accidents GROUP BY neighborhood_id, offense_type_id
    QUALIFY row_number() OVER (
        PARTITION BY offense_type_id ORDER BY crime_count DESC, neighborhood_id NULLS LAST) = 1"""

AVG_RESPONSE_PER_NEIGHBORHOOD = f"""
    SELECT sum(days) / count(*) AS average_response_time, neighborhood
    FROM {_CLOSED_REQUESTS} GROUP BY ALL ORDER BY neighborhood NULLS FIRST"""

AVG_RESPONSE_PER_SEASON = f"""
    SELECT sum(days) / count(*) AS average_response_time, {season("case_created_dttm")} AS season
    FROM {_CLOSED_REQUESTS} GROUP BY ALL ORDER BY season"""

AVG_RESPONSE_PER_SEASON_NEIGHBORHOOD = f"""
    SELECT sum(days) / count(*) AS average_response_time, {season("case_created_date")} AS season,
           neighborhood
    FROM {_CLOSED_REQUESTS} GROUP BY ALL ORDER BY neighborhood NULLS FIRST, season"""

INCIDENT_VOLUME_RANK = f"""
    WITH days AS (
        SELECT source, month_day, count(month_day) AS n,
               row_number() OVER (PARTITION BY source ORDER BY n DESC, month_day)::INT AS rank
        FROM {BOTH_SOURCES} GROUP BY source, month_day)
    SELECT rank, a.month_day AS traffic_accident_date, a.n AS num_traffic_accidents,
           r.month_day AS service_request_date, r.n AS num_service_requests
    FROM days a JOIN days r USING (rank) WHERE a.source = 'accidents' AND r.source = 'requests'"""


def _extreme_days_sql(direction: str, predicate: str = "true") -> str:
    return f"""
        WITH picked AS (
            SELECT source, name, neighborhood_key, month_day, count(month_day) AS n
            FROM {BOTH_SOURCES} WHERE {predicate} GROUP BY source, name, neighborhood_key, month_day
            QUALIFY row_number() OVER (
                PARTITION BY source, name ORDER BY n {direction}, month_day) = 1)
        SELECT a.n AS num_traffic_accidents, a.month_day AS traffic_accident_date,
               r.n AS num_service_requests, r.month_day AS service_request_date,
               r.name AS neighborhood
        FROM picked a JOIN picked r USING (neighborhood_key)
        WHERE a.source = 'accidents' AND r.source = 'requests' ORDER BY neighborhood"""


TOP_DAY_BY_NEIGHBORHOOD = _extreme_days_sql("DESC")
BOTTOM_DAY_BY_NEIGHBORHOOD = _extreme_days_sql("ASC")
BOTTOM_DATED_DAY_BY_NEIGHBORHOOD = _extreme_days_sql("ASC", "month_day IS NOT NULL")

NEIGHBORHOOD_COUNT = (
    "SELECT (count(DISTINCT neighborhood) + 1)::INT AS n FROM service_requests"
)

REPORT_PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY offense_type_id NULLS FIRST, season)::INT AS line, *
    FROM ({ACCIDENTS_PER_SEASON_TYPE}) ORDER BY line LIMIT 20"""

REQUEST_FACTS = f"""
    SELECT case_summary, case_created_dttm, neighborhood,
           {neighborhood_key("neighborhood")} AS neighborhood_key,
           {month_day("case_created_date")} AS month_day, {season("case_created_date")} AS season,
           {RESPONSE_DAYS} AS response_days
    FROM service_requests"""

NEIGHBORHOOD_DAY_COUNTS = f"""
    SELECT source, name, month_day, neighborhood_key, count(*) AS row_count,
           count(month_day) AS dated_rows
    FROM {BOTH_SOURCES} GROUP BY ALL"""

RESPONSE_REPORT_AFTER_UPSERT = f"""
    SELECT {season("case_created_date")} AS season, neighborhood, count(*) AS closed_requests,
           sum({RESPONSE_DAYS})::BIGINT AS total_days,
           sum({RESPONSE_DAYS}) / count(*) AS average_response_time
    FROM ({upsert(REQUESTS.name, REQUESTS.staged_name, REQUESTS.columns, REQUESTS.key, LOAD_ORDER)})
    WHERE {RESPONSE_DAYS} IS NOT NULL GROUP BY ALL"""

TOP_OFFENSE_TYPES_PER_NEIGHBORHOOD = """
    SELECT neighborhood_id,
           row_number() OVER (
               PARTITION BY neighborhood_id ORDER BY count(*) DESC, offense_type_id)::INT AS rank,
           offense_type_id, count(*) AS accidents,
           count(*) / sum(count(*)) OVER (PARTITION BY neighborhood_id) AS share
    FROM traffic_accidents WHERE offense_type_id IS NOT NULL
    GROUP BY neighborhood_id, offense_type_id QUALIFY rank <= 3"""

SEASON_YEAR_OVER_YEAR = f"""
    WITH counts AS (
        SELECT offense_type_id, {season("first_occurrence_date")} AS season,
               year(first_occurrence_date + INTERVAL 11 DAY)::INT AS season_year,
               count(*) AS accidents
        FROM traffic_accidents
        WHERE first_occurrence_date IS NOT NULL AND offense_type_id IS NOT NULL GROUP BY ALL)
    SELECT c.*, coalesce(p.accidents, 0) AS previous_accidents,
           c.accidents / p.accidents AS change_ratio
    FROM counts c LEFT JOIN counts p ON p.offense_type_id = c.offense_type_id
        AND p.season = c.season AND p.season_year = c.season_year - 1"""

ACCIDENTS_BY_WEEKDAY_HOUR = """
    SELECT district_id, isodow(first_occurrence_date)::INT AS day_of_week,
           hour(first_occurrence_date)::INT AS hour_of_day,
           count(DISTINCT incident_id) AS incidents,
           count(DISTINCT incident_id) FILTER (bicycle_ind > 0) AS bicycle_incidents,
           count(DISTINCT incident_id) FILTER (pedestrian_ind > 0) AS pedestrian_incidents
    FROM traffic_accidents WHERE first_occurrence_date IS NOT NULL GROUP BY ALL"""

REPORTING_DELAY_BY_TYPE = """
    SELECT offense_type_id, count(*) AS accidents, count(*) FILTER (delay > 1440) AS over_one_day,
           avg(delay) AS average_minutes, median(delay) AS median_minutes
    FROM (SELECT *, (epoch_us(reported_date) - epoch_us(first_occurrence_date)) / 6e7 AS delay
          FROM traffic_accidents)
    WHERE delay >= 0 GROUP BY ALL"""

TOP_ACCIDENT_ADDRESSES = f"""
    SELECT district_id,
           row_number() OVER (
               PARTITION BY district_id ORDER BY incidents DESC, address)::INT AS rank,
           address, incidents, last_occurred
    FROM (SELECT district_id, {normalize_address("incident_address")} AS address,
                 count(DISTINCT incident_id) AS incidents,
                 max(first_occurrence_date) AS last_occurred
          FROM traffic_accidents WHERE address IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 10"""

RESPONSE_TIME_SUBTOTALS = f"""
    SELECT grouping(season, neighborhood, agency)::INT AS total_level, season, neighborhood, agency,
           count(*) AS closed_requests, sum(days) / count(*) AS average_response_time
    FROM (SELECT *, {season("case_created_dttm")} AS season FROM {_CLOSED_REQUESTS})
    GROUP BY CUBE (season, neighborhood, agency) HAVING count(*) > 0"""

RESPONSE_PERCENTILES_BY_TOPIC = f"""
    SELECT topic, n AS closed_requests, sorted[ceil(n * 50 / 100)::INT] AS p50_days,
           sorted[ceil(n * 90 / 100)::INT] AS p90_days, sorted[ceil(n * 99 / 100)::INT] AS p99_days,
           sorted[n] AS max_days
    FROM (SELECT topic, count(*) AS n, list(days ORDER BY days) AS sorted
          FROM {_CLOSED_REQUESTS} GROUP BY topic)"""

OPEN_BACKLOG_BY_DAY = """
    WITH cases AS (
        SELECT agency, case_created_dttm::DATE AS opens, case_closed_dttm::DATE AS closes
        FROM service_requests WHERE opens <= coalesce(closes, opens)),
    days AS (
        SELECT agency, calendar_date, count(*) FILTER (step = 1) AS opened,
               count(*) FILTER (step = -1) AS closed
        FROM (SELECT agency, opens AS calendar_date, 1 AS step FROM cases
              UNION ALL SELECT agency, closes, -1 FROM cases WHERE closes IS NOT NULL)
        GROUP BY ALL)
    SELECT *,
           sum(opened - closed) OVER (PARTITION BY agency ORDER BY calendar_date)::BIGINT AS backlog
    FROM days"""

OPEN_CASE_AGING = """
    SELECT agency, neighborhood, count(*) AS open_requests,
           count(*) FILTER (age > 30) AS over_30_days, sum(age) / count(*) AS average_age_days,
           max(age)::INT AS oldest_days
    FROM (SELECT *, (max(case_created_dttm) OVER ())::DATE - case_created_dttm::DATE AS age
          FROM service_requests)
    WHERE age IS NOT NULL AND case_closed_dttm IS NULL GROUP BY ALL"""

AGENCY_MONTH_SERVICE_LEVELS = f"""
    SELECT agency, strftime(case_created_dttm, '%Y-%m') AS created_month, count(*) AS requests,
           count(*) FILTER ({RESPONSE_DAYS} BETWEEN 0 AND 7) / count(*) AS within_week_rate,
           count(*) FILTER (answer IN ('y', 'yes'))
               / nullif(count(*) FILTER (answer IN ('y', 'yes', 'n', 'no')), 0) AS first_call_rate
    FROM (SELECT *, lower(trim(first_call_resolution, ' ')) AS answer FROM service_requests)
    WHERE case_created_dttm IS NOT NULL GROUP BY ALL"""

REPEAT_REQUEST_RATE = f"""
    WITH asked AS (
        SELECT DISTINCT topic, {normalize_address("incident_address_1")} AS address,
               case_created_dttm AS created
        FROM service_requests
        WHERE topic IS NOT NULL AND address IS NOT NULL AND created IS NOT NULL),
    judged AS (
        SELECT topic, created <= lag(created) OVER (PARTITION BY topic, address ORDER BY created)
                                 + INTERVAL 720 HOUR AS again
        FROM asked)
    SELECT topic, count(*) AS requests, count(*) FILTER (again) AS repeats,
           count(*) FILTER (again) / count(*) AS repeat_rate
    FROM judged GROUP BY topic"""

CLOSURE_CURVE_BY_AGENCY = """
    WITH cases AS (
        SELECT agency, case_closed_dttm IS NOT NULL AS closed,
               (coalesce(case_closed_dttm, max(case_created_dttm) OVER ())::DATE
                - case_created_dttm::DATE)::INT AS days
        FROM service_requests),
    steps AS (
        SELECT s.agency, s.days, count(*) AS waiting_requests,
               count(*) FILTER (closed AND c.days = s.days) AS closed_requests
        FROM (SELECT DISTINCT agency, days FROM cases WHERE closed AND days >= 0) s
        JOIN cases c ON c.agency IS NOT DISTINCT FROM s.agency AND c.days >= s.days GROUP BY ALL)
    SELECT *, product(1 - closed_requests / waiting_requests)
                  OVER (PARTITION BY agency ORDER BY days) AS still_open_share
    FROM steps"""

ADJUSTED_RESPONSE_PER_NEIGHBORHOOD = f"""
    SELECT {neighborhood_key("neighborhood")} AS neighborhood_key, count(*) AS closed_requests,
           avg(days) AS average_response_time, avg(usual) AS expected_response_time,
           avg(days - usual) AS excess_days
    FROM (SELECT *, avg(days) OVER (PARTITION BY topic) AS usual FROM {_CLOSED_REQUESTS})
    WHERE neighborhood IS NOT NULL GROUP BY ALL"""

DAILY_VOLUME_TREND = f"""
    SELECT *, sum(accidents) OVER week / 7 AS accidents_7d,
           sum(requests) OVER week / 7 AS requests_7d
    FROM (SELECT calendar_date, {SOURCE_COUNTS} FROM {BOTH_SOURCES}
          WHERE calendar_date IS NOT NULL GROUP BY ALL)
    WINDOW week AS (ORDER BY calendar_date RANGE INTERVAL 6 DAY PRECEDING)"""

VOLUME_SPIKE_DAYS = f"""
    SELECT *, (sum(row_count) OVER (PARTITION BY source, neighborhood_key ORDER BY calendar_date
                                    RANGE INTERVAL 28 DAY PRECEDING) - row_count)::BIGINT
              AS prior_rows
    FROM (SELECT source, neighborhood_key, calendar_date, count(*) AS row_count FROM {BOTH_SOURCES}
          WHERE name IS NOT NULL AND calendar_date IS NOT NULL GROUP BY ALL)
    QUALIFY row_count >= 5 AND 28 * row_count >= 3 * prior_rows"""

DAILY_VOLUME_CORRELATION = f"""
    WITH counts AS (
        SELECT neighborhood_key, calendar_date, {SOURCE_COUNTS} FROM {BOTH_SOURCES}
        WHERE name IS NOT NULL AND calendar_date IS NOT NULL GROUP BY ALL),
    every_day AS (
        SELECT neighborhood_key, unnest(dates)::DATE AS calendar_date
        FROM (SELECT neighborhood_key,
                     (SELECT generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY)
                      FROM counts) AS dates
              FROM counts GROUP BY neighborhood_key
              HAVING sum(accidents) > 0 AND sum(requests) > 0))
    SELECT neighborhood_key, count(*) AS days, sum(x)::BIGINT AS accidents,
           sum(y)::BIGINT AS requests,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (SELECT neighborhood_key, coalesce(accidents, 0) AS x, coalesce(requests, 0) AS y
          FROM every_day LEFT JOIN counts USING (neighborhood_key, calendar_date))
    GROUP BY neighborhood_key"""

NEIGHBORHOOD_SCORECARD = f"""
    WITH a AS (
        SELECT {neighborhood_key("neighborhood_id")} AS neighborhood_key, count(*) AS n,
               count(*) FILTER (bicycle_ind > 0) AS bicycle,
               count(*) FILTER (pedestrian_ind > 0) AS pedestrian
        FROM traffic_accidents WHERE neighborhood_id IS NOT NULL GROUP BY ALL),
    r AS (
        SELECT {neighborhood_key("neighborhood")} AS neighborhood_key, count(*) AS n,
               count(*) - count(case_closed_dttm) AS still_open,
               sum({RESPONSE_DAYS}) / count({RESPONSE_DAYS}) AS mean
        FROM service_requests WHERE neighborhood IS NOT NULL GROUP BY ALL)
    SELECT neighborhood_key, rank() OVER (ORDER BY coalesce(a.n, 0) DESC)::INT AS accident_rank,
           coalesce(a.n, 0) AS accidents, coalesce(bicycle, 0) AS bicycle_accidents,
           coalesce(pedestrian, 0) AS pedestrian_accidents, coalesce(r.n, 0) AS requests,
           coalesce(still_open, 0) AS open_requests, mean AS average_response_time
    FROM a FULL JOIN r USING (neighborhood_key)"""

FREQUENT_CASE_SUMMARIES = """
    SELECT case_summary, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
    FROM service_requests WHERE case_summary IS NOT NULL GROUP BY case_summary
    QUALIFY estimated_rows * 200 >= total_rows"""

CONSOLIDATED_INCIDENTS = f"""
    WITH chosen AS (
        SELECT incident_id, incident_address, geo_lon, geo_lat, neighborhood_id
        FROM traffic_accidents
        QUALIFY row_number() OVER (
            PARTITION BY incident_id
            ORDER BY coalesce({is_valid_position("geo_lon", "geo_lat")}, false) DESC,
                     reported_date DESC NULLS LAST, incident_address NULLS LAST,
                     geo_lon NULLS LAST, geo_lat NULLS LAST, neighborhood_id NULLS LAST) = 1),
    folded AS (
        SELECT incident_id, count(*) AS row_count,
               list_sort(list_distinct(list(offense_type_id))) AS offense_types,
               min(first_occurrence_date) AS first_occurred, min(reported_date) AS first_reported,
               max(bicycle_ind) AS cyclists, max(pedestrian_ind) AS pedestrians,
               count(DISTINCT (incident_address, geo_lon, geo_lat, neighborhood_id)) AS places
        FROM traffic_accidents GROUP BY incident_id)
    SELECT * FROM folded JOIN chosen USING (incident_id)"""

LONG_TERM_TRENDS = f"""
    WITH counted AS (
        SELECT source, neighborhood_key, year(moment) AS y, month(moment) AS m, count(*) AS n
        FROM {BOTH_SOURCES} WHERE name IS NOT NULL AND moment IS NOT NULL GROUP BY ALL),
    filled AS (
        SELECT source, neighborhood_key, y, m, coalesce(n, 0) AS n
        FROM (SELECT DISTINCT source, neighborhood_key FROM counted)
        JOIN (SELECT DISTINCT source, y, m FROM counted) USING (source)
        LEFT JOIN counted USING (source, neighborhood_key, y, m)),
    ties AS (SELECT source, neighborhood_key, m, n, count(*) AS t FROM filled GROUP BY ALL),
    seasons AS (
        SELECT source, neighborhood_key, m, sum(n * t) AS n,
               (sum(t) * (sum(t) - 1) * (2 * sum(t) + 5) - sum(t * (t - 1) * (2 * t + 5))) / 18 AS v
        FROM ties GROUP BY ALL),
    series AS (
        SELECT source, neighborhood_key, sum(n)::BIGINT AS row_count, sum(v) AS variance
        FROM seasons GROUP BY ALL),
    slopes AS (
        SELECT source, neighborhood_key, (b.n - a.n) / (b.y - a.y) AS slope
        FROM filled a JOIN filled b USING (source, neighborhood_key, m) WHERE b.y > a.y)
    SELECT source, neighborhood_key, row_count, count(slope) AS pairs,
           count(*) FILTER (slope > 0) AS rises, count(*) FILTER (slope < 0) AS falls,
           median(slope) AS yearly_change,
           sum(sign(slope)) / sqrt(nullif(max(variance), 0)) AS z_score
    FROM series LEFT JOIN slopes USING (source, neighborhood_key) GROUP BY ALL"""
