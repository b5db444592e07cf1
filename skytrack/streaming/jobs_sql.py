"""Reference SQL of the final tables the streaming jobs maintain, run by the tests."""

from __future__ import annotations

from skytrack.plans.lookups_sql import AIRLINE_LOOKUP_SQL
from skytrack.plans.reports_sql import LATEST_OBSERVATION_SQL, ZONE_CHANGES_SQL
from skytrack.plans.sql_parts import AIRBORNE, AP, LOOKUP, NF, nulled, num, route_km, zone_of

# The live positions table ends equal to the latest report per flight.
CURRENT_POSITIONS_SQL = LATEST_OBSERVATION_SQL

# Zone changes over all landed points, whatever order they streamed in.
STREAM_ZONE_CHANGES_SQL = ZONE_CHANGES_SQL

AIRLINE_WINDOWS_SQL = f"""
WITH {NF},
r AS (SELECT airline_icao, id, time - ((time % 600) + 600) % 600 AS ws FROM nf
      WHERE {AIRBORNE} AND id IS NOT NULL AND time IS NOT NULL AND airline_icao IS NOT NULL)
SELECT airline_icao, make_timestamp(CAST(ws AS BIGINT) * 1000000) AS window_start,
       make_timestamp(CAST(ws + 600 AS BIGINT) * 1000000) AS window_end,
       CAST(count(DISTINCT id) AS BIGINT) AS airborne_flights
FROM r GROUP BY ALL
"""

RETRY_FREE_MESSAGES_SQL = """
WITH m AS (SELECT kafka_partition, kafka_offset, CAST(kafka_ts AS TIMESTAMP) AS kafka_ts, value
           FROM feed_msgs WHERE topic = 'flights')
SELECT * FROM m a WHERE NOT EXISTS (
  SELECT 1 FROM m b WHERE b.value = a.value
    AND (b.kafka_partition < a.kafka_partition
         OR (b.kafka_partition = a.kafka_partition AND b.kafka_offset < a.kafka_offset))
    AND abs(date_diff('microsecond', b.kafka_ts, a.kafka_ts)) <= 600000000)
"""

_TEXTS = ("id", "latitude", "longitude", "airline_icao", "origin_airport_iata", "destination_airport_iata")
_DATA = ", ".join(f"CASE WHEN json_type(j, '$.data.{c}') <> 'NULL' THEN json_extract_string(j, '$.data.{c}') END AS {c}" for c in _TEXTS)
ENRICHED_FLIGHTS_SQL = f"""
WITH {AP}, {LOOKUP}, al AS ({AIRLINE_LOOKUP_SQL}),
v AS (SELECT kafka_partition, kafka_offset, CASE WHEN json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS j
      FROM feed_msgs WHERE topic = 'flights'),
d AS (SELECT kafka_partition, kafka_offset, {_DATA},
             CASE WHEN json_type(j, '$.data.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.data.time') AS INTEGER) END AS time FROM v),
n AS (SELECT kafka_partition, kafka_offset, {nulled('id')} AS id, time, {num('latitude')} AS latitude, {num('longitude')} AS longitude,
             {nulled('airline_icao')} AS airline_icao, {nulled('origin_airport_iata')} AS origin_iata,
             {nulled('destination_airport_iata')} AS destination_iata FROM d)
SELECT kafka_partition, kafka_offset, n.id, n.time, n.latitude, n.longitude, {zone_of('n.latitude', 'n.longitude')} AS zone, n.airline_icao,
       al.name AS airline_name, n.origin_iata, o.continent AS origin_continent, n.destination_iata, e.continent AS destination_continent,
       {route_km('o.latitude', 'o.longitude', 'e.latitude', 'e.longitude')} AS distance
FROM n LEFT JOIN al ON al.icao = n.airline_icao LEFT JOIN lookup o ON o.known AND o.iata = n.origin_iata
LEFT JOIN lookup e ON e.known AND e.iata = n.destination_iata
"""
