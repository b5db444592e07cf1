"""Reference SQL for the feed jobs and the flight ingest, run by the tests."""

from __future__ import annotations

from skytrack.schemas import AIRPORT_FIELDS, FLIGHT_FIELDS, ZONE_CORNERS

_INTS = "('BIGINT', 'UBIGINT')"
_NUMS = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _text(j: str, path: str) -> str:
    """A JSON string as is, any other non-null JSON value as its JSON text."""
    return (f"CASE json_type({j}, '{path}') WHEN 'VARCHAR' THEN json_extract_string({j}, '{path}') "
            f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({j}, '{path}') AS VARCHAR) END")


def _int(j: str, path: str, to: str) -> str:
    return (f"CASE WHEN json_type({j}, '{path}') IN {_INTS} "
            f"THEN TRY_CAST(json_extract({j}, '{path}') AS {to}) END")


def _double(j: str, path: str) -> str:
    return (f"CASE WHEN json_type({j}, '{path}') IN {_NUMS} "
            f"THEN CAST(json_extract({j}, '{path}') AS DOUBLE) END")


def _records(kind: str) -> str:
    """CTE ``e``: one row per element of the valid, all-object arrays of a payload kind."""
    return f"""
p AS (SELECT fetch_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, payload FROM feed_payloads
      WHERE kind = '{kind}' AND json_valid(payload) AND json_type(payload) = 'ARRAY'),
e0 AS (SELECT fetch_id, fetched_at, unnest(json_extract(payload, '$[*]')) AS rec,
              generate_subscripts(json_extract(payload, '$[*]'), 1) - 1 AS record_ord FROM p),
bad AS (SELECT DISTINCT fetch_id FROM e0 WHERE json_type(rec) <> 'OBJECT'),
e AS (SELECT * FROM e0 WHERE fetch_id NOT IN (SELECT fetch_id FROM bad))"""


NORMALIZE_FLIGHTS_SQL = f"""
WITH {_records('flights')}
SELECT fetch_id, CAST(record_ord AS INTEGER) AS record_ord, fetched_at,
       {', '.join((_int('rec', '$.time', 'BIGINT') if c == 'time' else _text('rec', '$.' + c)) + ' AS ' + c
                  for c in FLIGHT_FIELDS)}
FROM e
"""

NORMALIZE_AIRLINES_SQL = f"""
WITH {_records('airlines')}
SELECT fetch_id, CAST(record_ord AS INTEGER) AS record_ord, fetched_at,
       {_text('rec', '$.Name')} AS name, {_text('rec', '$.Code')} AS code,
       {_text('rec', '$.ICAO')} AS icao
FROM e
"""

NORMALIZE_AIRPORTS_SQL = f"""
WITH {_records('airports')}
SELECT fetch_id, CAST(record_ord AS INTEGER) AS record_ord, fetched_at,
       {', '.join(_text('rec', '$.' + c) + ' AS ' + c for c in AIRPORT_FIELDS)}
FROM e
"""

FLATTEN_ZONES_SQL = f"""
WITH p AS (SELECT fetch_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, CAST(payload AS JSON) AS j
           FROM feed_payloads WHERE kind = 'zones' AND json_valid(payload)
           AND json_type(payload) = 'OBJECT'),
z AS (SELECT fetch_id, fetched_at, j, unnest(json_keys(j)) AS zone,
             generate_subscripts(json_keys(j), 1) AS zpos FROM p),
zb AS (SELECT fetch_id, fetched_at, zone, zpos, json_extract(j, '$."' || zone || '"') AS box FROM z),
subs AS (SELECT fetch_id, fetched_at, zone, zpos, box,
                unnest(json_keys(json_extract(box, '$.subzones'))) AS subzone,
                generate_subscripts(json_keys(json_extract(box, '$.subzones')), 1) AS spos
         FROM zb WHERE json_type(box, '$.subzones') = 'OBJECT'),
r AS (SELECT fetch_id, fetched_at, zone, zpos, 0 AS spos, CAST(NULL AS VARCHAR) AS subzone, box AS b
      FROM zb WHERE coalesce(json_type(box, '$.subzones'), 'NULL') = 'NULL'
      UNION ALL
      SELECT fetch_id, fetched_at, zone, zpos, spos, subzone,
             json_extract(box, '$.subzones."' || subzone || '"') FROM subs)
SELECT fetch_id, CAST(row_number() OVER (PARTITION BY fetch_id ORDER BY zpos, spos) - 1 AS INTEGER)
       AS zone_ord, fetched_at, zone, subzone,
       {', '.join(_double('b', '$.' + c) + ' AS ' + c for c in ZONE_CORNERS)}
FROM r
"""

# m: flight messages decoded as the ingest decodes them.
_FLIGHT_MESSAGES = f"""
m AS (SELECT decode(value) AS s FROM feed_msgs WHERE topic = 'flights'),
v AS (SELECT CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN CAST(s AS JSON) END AS j FROM m),
d AS (SELECT CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN json_extract(j, '$.data') END AS data,
             TRY_CAST({_text('j', '$.timestamp')} AS TIMESTAMP) AS fetched_at FROM v)"""

INGEST_FLIGHT_STREAM_SQL = f"""
WITH {_FLIGHT_MESSAGES}
SELECT {', '.join((_int('data', '$.time', 'INTEGER') if c == 'time' else _text('data', '$.' + c)) + ' AS ' + c
                  for c in FLIGHT_FIELDS)},
       fetched_at, year(fetched_at) AS year, month(fetched_at) AS month, day(fetched_at) AS day,
       hour(fetched_at) AS hour
FROM d
"""

DEDUPE_FLIGHT_MSGS_SQL = """
SELECT first(kafka_partition ORDER BY kafka_partition, kafka_offset) AS kafka_partition,
       first(kafka_offset ORDER BY kafka_partition, kafka_offset) AS kafka_offset,
       first(CAST(kafka_ts AS TIMESTAMP) ORDER BY kafka_partition, kafka_offset) AS kafka_ts,
       CAST(count(*) AS BIGINT) AS copies, value
FROM feed_msgs WHERE topic = 'flights' GROUP BY value
"""

QUARANTINE_FLIGHT_MSGS_SQL = f"""
WITH m AS (SELECT kafka_partition, kafka_offset, decode(value) AS s FROM feed_msgs
           WHERE topic = 'flights'),
v AS (SELECT kafka_partition, kafka_offset,
             CASE WHEN json_valid(s) THEN CAST(s AS JSON) END AS j FROM m)
SELECT kafka_partition, kafka_offset,
  CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' OR coalesce(json_type(j, '$.data'), '') <> 'OBJECT'
         THEN 'malformed'
       WHEN coalesce(json_type(j, '$.data.id'), '') <> 'VARCHAR'
            OR json_extract_string(j, '$.data.id') IN ('N/A', 'NaN', '') THEN 'no_id'
       WHEN coalesce(json_type(j, '$.data.time'), '') NOT IN {_INTS}
            OR NOT coalesce(TRY_CAST(json_extract(j, '$.data.time') AS BIGINT) BETWEEN 0 AND 2147483647, false)
         THEN 'bad_time'
       WHEN coalesce(json_type(j, '$.data.latitude'), '') NOT IN {_NUMS}
            OR coalesce(json_type(j, '$.data.longitude'), '') NOT IN {_NUMS}
            OR NOT coalesce(CAST(json_extract(j, '$.data.latitude') AS DOUBLE) BETWEEN -90 AND 90, false)
            OR NOT coalesce(CAST(json_extract(j, '$.data.longitude') AS DOUBLE) BETWEEN -180 AND 180, false)
         THEN 'bad_position'
       ELSE 'ok' END AS status
FROM v
"""


def _newest_send(topic: str, fields: str) -> str:
    return f"""
WITH m AS (SELECT kafka_partition, kafka_offset, decode(value) AS s FROM feed_msgs WHERE topic = '{topic}'),
v AS (SELECT kafka_partition, kafka_offset, CAST(s AS JSON) AS j FROM m WHERE json_valid(s)),
d AS (SELECT kafka_partition, kafka_offset, {fields},
             TRY_CAST({_text('j', '$.timestamp')} AS TIMESTAMP) AS fetched_at FROM v),
k AS (SELECT * FROM d WHERE fetched_at IS NOT NULL AND fetched_at = (SELECT max(fetched_at) FROM d))"""


SNAPSHOT_AIRLINES_SQL = _newest_send(
    "airlines", ", ".join(_text("j", f"$.data.{c}") + f" AS {c}" for c in ("name", "code", "icao"))
) + "\nSELECT name, code, icao, fetched_at FROM k\n"

SNAPSHOT_AIRPORTS_SQL = _newest_send(
    "airports", ", ".join(_text("j", f"$.data.{c}") + f" AS {c}" for c in AIRPORT_FIELDS)
) + f"\nSELECT {', '.join(AIRPORT_FIELDS)}, fetched_at FROM k\n"

SNAPSHOT_ZONES_SQL = _newest_send(
    "zones", ", ".join([_text("j", "$.data.zone") + " AS zone", _text("j", "$.data.subzone") + " AS subzone"]
                       + [_double("j", f"$.data.{c}") + f" AS {c}" for c in ZONE_CORNERS])
) + ("\nSELECT zone, subzone, tl_y, tl_x, br_y, br_x, "
     "CAST(row_number() OVER (ORDER BY kafka_partition, kafka_offset) - 1 AS INTEGER) AS zone_ord, "
     "fetched_at FROM k\n")

# Landed reports re-encoded with the poll clock 2026-03-04 00:00:00 UTC.
ENCODE_FLIGHT_MSGS_2026_03_04_SQL = f"""
SELECT 'flights' AS topic,
       encode(CAST(json_object('timestamp', '2026-03-04T00:00:00.000000',
                               'data', json_object({', '.join(f"'{c}', {c}" for c in FLIGHT_FIELDS)}))
                   AS VARCHAR)) AS value
FROM flights
"""
