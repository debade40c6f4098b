"""Brute-force DuckDB SQL equivalents of the spatial analyses, over views named after the tables."""

from wardwatch.functions.sql import (
    normalize_address,
    haversine_meters,
    is_valid_position,
)
from wardwatch.operators.sql import connected_components

_ACCIDENTS = f"""(
    SELECT row_number() OVER () AS id, * FROM traffic_accidents
    WHERE {is_valid_position("geo_lon", "geo_lat")} AND first_occurrence_date IS NOT NULL)"""
_REQUESTS = f"""(
    SELECT row_number() OVER () AS id, * FROM service_requests
    WHERE {is_valid_position("longitude", "latitude")} AND case_created_dttm IS NOT NULL)"""
_LOCATED_CTES = f"a AS MATERIALIZED {_ACCIDENTS}, r AS MATERIALIZED {_REQUESTS}"
_DISTANCE_METERS = haversine_meters("geo_lon", "geo_lat", "longitude", "latitude")
_FOLLOW_UP_CONDITION = f"""{_DISTANCE_METERS} <= 100 AND
    case_created_dttm BETWEEN first_occurrence_date AND first_occurrence_date + INTERVAL 24 HOUR"""

REQUESTS_AFTER_ACCIDENTS = f"""
    WITH {_LOCATED_CTES},
    followed AS (
        SELECT a.id, count(*) AS n, min(case_created_dttm) AS first_request_dttm
        FROM a JOIN r ON {_FOLLOW_UP_CONDITION} GROUP BY a.id)
    SELECT incident_id, offense_type_id, first_occurrence_date, coalesce(n, 0) AS nearby_requests,
           first_request_dttm
    FROM a LEFT JOIN followed USING (id)"""

ACCIDENT_REQUEST_PAIRS = f"""
    WITH {_LOCATED_CTES}
    SELECT incident_id, offense_type_id, first_occurrence_date,
           case_summary, case_created_dttm, topic
    FROM a JOIN r ON {_FOLLOW_UP_CONDITION}"""

ACCIDENTS_NEAR_OPEN_REQUESTS = f"""
    WITH {_LOCATED_CTES},
    hit AS (
        SELECT r.id, count(*) FILTER (first_occurrence_date >= case_created_dttm
                   AND first_occurrence_date < coalesce(case_closed_dttm, 'infinity')
                   AND {_DISTANCE_METERS} <= 30) AS n
        FROM r JOIN a ON geo_lat BETWEEN latitude - 0.0003 AND latitude + 0.0003 GROUP BY r.id)
    SELECT topic, count(*) AS requests, count(*) FILTER (n > 0) AS requests_with_accident,
           coalesce(sum(n), 0)::BIGINT AS pairs
    FROM r LEFT JOIN hit USING (id) GROUP BY topic"""

ACCIDENT_CORRIDORS = f"""
    WITH cells AS (
        SELECT floor(geo_lon * 1000)::INT AS x, floor(geo_lat * 1000)::INT AS y, count(*) AS n
        FROM traffic_accidents WHERE {is_valid_position("geo_lon", "geo_lat")} GROUP BY ALL),
    dense AS (
        SELECT row_number() OVER (ORDER BY x, y) AS id, * FROM cells
        WHERE n > (SELECT avg(n) FROM cells)),
    touching AS MATERIALIZED (
        SELECT p.id AS a, q.id AS b
        FROM dense p JOIN dense q ON q.x BETWEEN p.x - 1 AND p.x + 1 AND abs(p.y - q.y) <= 1)
    SELECT arg_min(x, id) AS cell_x, arg_min(y, id) AS cell_y, count(*) AS cells,
           sum(n)::BIGINT AS accidents
    FROM dense JOIN {connected_components("dense", "touching")} USING (id) GROUP BY component"""

DUPLICATE_REQUEST_GROUPS = f"""
    WITH r AS MATERIALIZED {_REQUESTS},
    linked AS MATERIALIZED (
        SELECT p.id AS a, q.id AS b FROM r p JOIN r q ON p.topic = q.topic
            AND q.case_created_dttm BETWEEN p.case_created_dttm - INTERVAL 24 HOUR
                                        AND p.case_created_dttm + INTERVAL 24 HOUR
        WHERE {haversine_meters("p.longitude", "p.latitude", "q.longitude", "q.latitude")} <= 50)
    SELECT topic, count(*) AS requests, min(case_created_dttm) AS first_created,
           max(case_created_dttm) AS last_created, min(longitude) AS min_longitude,
           min(latitude) AS min_latitude
    FROM r JOIN {connected_components("r", "linked")} USING (id)
    GROUP BY component, topic HAVING count(*) > 1"""

GEOCODED_REQUESTS = f"""
    WITH texts AS (
        SELECT *, {normalize_address("incident_address_1")} AS line,
               {normalize_address("incident_intersection_1")} AS one,
               {normalize_address("incident_intersection_2")} AS other,
               coalesce({is_valid_position("longitude", "latitude")}, false) AS located,
               coalesce(regexp_full_match(line, '(?s)[0-9]{{1,9}} .+'), false) AS is_house
        FROM service_requests),
    placed AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id,
               CASE WHEN is_house THEN 'house' WHEN one || other NOTNULL THEN 'corner' END AS kind,
               if(is_house, [line[instr(line, ' ') + 1:]], list_sort([one, other])) AS street,
               if(is_house, try_cast(split_part(line, ' ', 1) AS INT), 0) AS number
        FROM texts),
    known AS (
        SELECT kind, street, number, median(longitude) AS lon, median(latitude) AS lat
        FROM placed WHERE located GROUP BY ALL),
    flanked AS (
        SELECT id, case_summary, case_created_dttm, incident_address_1, p.kind, p.number,
               arg_max(k, k.number) FILTER (k.number <= p.number) AS low,
               arg_min(k, k.number) FILTER (k.number >= p.number) AS high
        FROM placed p LEFT JOIN known k ON k.kind = p.kind AND k.street = p.street
        WHERE NOT located GROUP BY ALL)
    SELECT case_summary, case_created_dttm, incident_address_1,
           CASE WHEN way = 0 THEN kind WHEN way > 0 THEN 'between' ELSE 'none' END AS method,
           low.lon + way * (high.lon - low.lon) AS filled_longitude,
           low.lat + way * (high.lat - low.lat) AS filled_latitude
    FROM (SELECT *, (number - low.number) / if(low.number = number, 1, high.number - low.number)
                    AS way
          FROM flanked)"""
