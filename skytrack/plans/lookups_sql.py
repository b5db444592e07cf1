"""Reference SQL for the lookup jobs, run by the tests."""

from __future__ import annotations

from skytrack.plans.sql_parts import nulled
from skytrack.schemas import AIRPORT_FIELDS

AIRLINE_LOOKUP_SQL = f"""
WITH a AS (SELECT {nulled('icao')} AS icao, {nulled('name')} AS name, {nulled('code')} AS code FROM airlines),
n AS (SELECT icao, name, count(*) AS n FROM a WHERE name IS NOT NULL GROUP BY icao, name
      QUALIFY row_number() OVER (PARTITION BY icao ORDER BY n DESC, name) = 1),
g AS (SELECT icao, count(DISTINCT (coalesce(name, '<none>'), coalesce(code, '<none>'))) = 1 AS agree FROM a WHERE icao IS NOT NULL GROUP BY icao)
SELECT g.icao, n.name, agree FROM g LEFT JOIN n ON g.icao = n.icao
"""

_FIELDS = ", ".join(f"{nulled(f'''json_extract_string(j, '$.data.{c}')''')} AS {c}" for c in AIRPORT_FIELDS)
AIRPORT_HISTORY_SQL = f"""
WITH v AS (SELECT kafka_partition, kafka_offset, CASE WHEN json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS j
           FROM feed_msgs WHERE topic = 'airports'),
d AS (SELECT kafka_partition, kafka_offset, TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMP) AS sent, {_FIELDS} FROM v),
s AS (SELECT sent, row_number() OVER (ORDER BY sent) AS send, lead(sent) OVER (ORDER BY sent) AS next_sent
      FROM (SELECT DISTINCT sent FROM d WHERE sent IS NOT NULL)),
h AS (SELECT d.*, send, next_sent FROM d JOIN s ON d.sent = s.sent WHERE iata IS NOT NULL OR icao IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY iata, icao, d.sent ORDER BY kafka_offset DESC, kafka_partition DESC) = 1),
r AS (SELECT *, send - row_number() OVER (PARTITION BY iata, icao, name, altitude, latitude, longitude ORDER BY send) AS run FROM h)
SELECT iata, icao, name, altitude, latitude, longitude, min(sent) AS valid_from, last(next_sent ORDER BY send) AS valid_to
FROM r GROUP BY iata, icao, name, altitude, latitude, longitude, run
"""
