"""Reference SQL for the landed-table, traffic, track and quality jobs, run by the tests."""

from __future__ import annotations

from skytrack.functions.cleaning import SENTINELS
from skytrack.plans.sql_parts import (AIRBORNE, AP, FIELDS, GROUNDED, LATEST, LOOKUP, NF,
                                      haversine, int_of, nulled, num, route_km, zone_of)
from skytrack.schemas import (FLIGHT_DOUBLE_MEASURES, FLIGHT_FIELDS, FLIGHT_INT_MEASURES,
                              FLIGHT_TEXT_FIELDS)

_HOUR = "make_timestamp(CAST((time - ((time % 3600) + 3600) % 3600) AS BIGINT) * 1000000)"

_CLEAN_COLS = ", ".join(
    (f"{num(c)} AS {c}" if c in FLIGHT_DOUBLE_MEASURES else
     f"{int_of(c)} AS {c}" if c in FLIGHT_INT_MEASURES else
     "CAST(time AS BIGINT) AS time" if c == "time" else
     f"{nulled(c)} AS {c}") for c in FLIGHT_FIELDS)

CLEAN_FLIGHTS_SQL = f"SELECT {_CLEAN_COLS}, year, month, day, hour FROM flights"

LATEST_OBSERVATION_SQL = f"WITH {NF}, {LATEST} SELECT * FROM latest"

DISTINCT_OBSERVATIONS_SQL = f"SELECT DISTINCT {FIELDS} FROM flights"

# Reports landed from 2026-03-02 06:00 up to (not including) 18:00 UTC.
FLIGHTS_2026_03_02_DAYTIME_SQL = """
SELECT * FROM flights
WHERE make_timestamp(year, month, day, hour, 0, 0) >= TIMESTAMP '2026-03-02 06:00:00'
  AND make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2026-03-02 18:00:00'
"""

AIRPORT_LOOKUP_SQL = f"WITH {AP}, {LOOKUP} SELECT iata, known, latitude, longitude, continent, rows FROM lookup"

TAG_ZONE_POSITIONS_SQL = f"""
WITH p AS (SELECT {nulled('id')} AS id, time, {num('latitude')} AS latitude,
                  {num('longitude')} AS longitude FROM flights)
SELECT id, time, latitude, longitude, {zone_of('latitude', 'longitude')} AS zone FROM p
"""

ROUTE_TRAFFIC_SQL = f"""
WITH {NF}, {AP}, {LOOKUP},
p AS (SELECT origin_airport_iata AS o, destination_airport_iata AS d,
             CAST(count(DISTINCT id) AS BIGINT) AS flights FROM nf
      WHERE origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
      GROUP BY origin_airport_iata, destination_airport_iata)
SELECT p.o AS origin_iata, p.d AS destination_iata,
       {route_km('lo.latitude', 'lo.longitude', 'ld.latitude', 'ld.longitude')} AS distance, p.flights
FROM p LEFT JOIN lookup lo ON p.o = lo.iata LEFT JOIN lookup ld ON p.d = ld.iata
"""

REMAINING_DISTANCE_SQL = f"""
WITH {NF}, {LATEST}, {AP}, {LOOKUP},
r AS (SELECT l.id, d.iata AS destination_iata,
             {route_km(num('l.latitude'), num('l.longitude'), 'd.latitude', 'd.longitude')} AS remaining_km,
             {int_of('l.ground_speed')} AS ground_speed
      FROM latest l JOIN lookup d ON l.destination_airport_iata = d.iata AND d.known
      WHERE {num('l.on_ground')} = 0 AND {num('l.latitude')} IS NOT NULL
        AND {num('l.longitude')} IS NOT NULL)
SELECT id, destination_iata, remaining_km, ground_speed,
       CASE WHEN ground_speed > 0 THEN remaining_km / (ground_speed * 1.852) * 60 END AS eta_minutes
FROM r
"""

NEAREST_AIRPORT_GROUNDED_SQL = f"""
WITH {NF}, {LATEST}, {AP}, {LOOKUP},
g AS (SELECT id, destination_airport_iata AS dst, {num('latitude')} AS lat,
             {num('longitude')} AS lon FROM latest WHERE {GROUNDED}),
c AS (SELECT g.id, g.dst, a.iata, {haversine('g.lat', 'g.lon', 'a.latitude', 'a.longitude')} AS km
      FROM g JOIN lookup a ON a.known WHERE g.lat IS NOT NULL AND g.lon IS NOT NULL)
SELECT id, iata, km AS distance_km, coalesce(iata = dst, false) AS at_destination FROM c
QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, iata) = 1
"""

GRID_DENSITY_SQL = f"""
WITH r AS (SELECT {nulled('id')} AS id, time, {num('latitude')} AS lat, {num('longitude')} AS lon
           FROM flights)
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon,
       {_HOUR} AS hour_start, CAST(count(DISTINCT id) AS BIGINT) AS flights,
       CAST(count(*) AS BIGINT) AS reports
FROM r WHERE id IS NOT NULL AND time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY ALL
"""

ZONE_HOURLY_TRAFFIC_SQL = f"""
WITH {NF},
r AS (SELECT id, time, {zone_of(num('latitude'), num('longitude'))} AS zone FROM nf
      WHERE {AIRBORNE} AND id IS NOT NULL AND time IS NOT NULL)
SELECT zone, {_HOUR} AS hour_start, CAST(count(DISTINCT id) AS BIGINT) AS airborne_flights
FROM r WHERE zone IS NOT NULL GROUP BY ALL
"""

AIRLINE_HOURLY_AIRBORNE_SQL = f"""
WITH {NF}
SELECT airline_icao, {_HOUR} AS hour_start, CAST(count(DISTINCT id) AS BIGINT) AS airborne_flights
FROM nf WHERE {AIRBORNE} AND id IS NOT NULL AND time IS NOT NULL AND airline_icao IS NOT NULL
GROUP BY ALL
"""

BUSIEST_AIRPORTS_PER_ZONE_SQL = f"""
WITH {NF}, {AP}, {LOOKUP},
deps AS (SELECT origin_airport_iata AS iata, CAST(count(DISTINCT id) AS BIGINT) AS departures
         FROM nf WHERE origin_airport_iata IS NOT NULL GROUP BY origin_airport_iata),
c AS (SELECT l.continent AS zone, d.iata, d.departures FROM deps d
      JOIN lookup l ON d.iata = l.iata AND l.known AND l.continent IS NOT NULL
      WHERE d.departures > 0),
r AS (SELECT zone, CAST(row_number() OVER (PARTITION BY zone ORDER BY departures DESC, iata)
                        AS INTEGER) AS rank, iata, departures FROM c)
SELECT * FROM r WHERE rank <= 5
"""

REGIONAL_SHARE_BY_AIRLINE_SQL = f"""
WITH {NF}, {LATEST}, {AP}, {LOOKUP},
r AS (SELECT l.airline_iata, o.continent AS oc, d.continent AS dc FROM latest l
      LEFT JOIN lookup o ON l.origin_airport_iata = o.iata
      LEFT JOIN lookup d ON l.destination_airport_iata = d.iata
      WHERE l.airline_iata IS NOT NULL),
a AS (SELECT airline_iata, CAST(count(*) AS BIGINT) AS flights,
             CAST(count(*) FILTER (WHERE oc IS NOT NULL AND dc IS NOT NULL) AS BIGINT) AS classified,
             CAST(count(*) FILTER (WHERE oc = dc) AS BIGINT) AS regional
      FROM r GROUP BY airline_iata)
SELECT *, CASE WHEN classified = 0 THEN NULL ELSE regional / classified END AS regional_share FROM a
"""

DISTANCE_HISTOGRAM_SQL = f"""
WITH {NF}, {LATEST}, {AP}, {LOOKUP},
r AS (SELECT {route_km('o.latitude', 'o.longitude', 'd.latitude', 'd.longitude')} AS distance
      FROM latest l JOIN lookup o ON l.origin_airport_iata = o.iata AND o.known
      JOIN lookup d ON l.destination_airport_iata = d.iata AND d.known)
SELECT CAST(floor(distance / 500) * 500 AS INTEGER) AS bin_start_km,
       CAST(count(*) AS BIGINT) AS flights FROM r GROUP BY ALL
"""

AIRPORT_DEPARTURES_ARRIVALS_SQL = f"""
WITH {NF}, {AP}, {LOOKUP},
dep AS (SELECT origin_airport_iata AS iata, count(DISTINCT id) AS n FROM nf
        WHERE origin_airport_iata IS NOT NULL GROUP BY 1),
arr AS (SELECT destination_airport_iata AS iata, count(DISTINCT id) AS n FROM nf
        WHERE destination_airport_iata IS NOT NULL GROUP BY 1),
codes AS (SELECT iata FROM dep UNION SELECT iata FROM arr)
SELECT c.iata, CAST(coalesce(dep.n, 0) AS BIGINT) AS departures,
       CAST(coalesce(arr.n, 0) AS BIGINT) AS arrivals, coalesce(l.known, false) AS known
FROM codes c LEFT JOIN dep USING (iata) LEFT JOIN arr USING (iata) LEFT JOIN lookup l USING (iata)
"""

AIRLINE_NETWORK_SIZE_SQL = f"""
WITH {NF},
a AS (SELECT airline_iata, count(DISTINCT id) AS flights, count(DISTINCT icao_24bit) AS aircraft
      FROM nf WHERE airline_iata IS NOT NULL GROUP BY 1),
r AS (SELECT airline_iata, count(*) AS routes FROM (
        SELECT DISTINCT airline_iata, origin_airport_iata, destination_airport_iata FROM nf
        WHERE airline_iata IS NOT NULL AND origin_airport_iata IS NOT NULL
          AND destination_airport_iata IS NOT NULL) GROUP BY 1),
p AS (SELECT airline_iata, count(DISTINCT code) AS airports FROM (
        SELECT airline_iata, origin_airport_iata AS code FROM nf
        UNION ALL SELECT airline_iata, destination_airport_iata FROM nf)
      WHERE airline_iata IS NOT NULL AND code IS NOT NULL GROUP BY 1)
SELECT a.airline_iata, CAST(a.flights AS BIGINT) AS flights, CAST(a.aircraft AS BIGINT) AS aircraft,
       CAST(coalesce(r.routes, 0) AS BIGINT) AS routes, CAST(coalesce(p.airports, 0) AS BIGINT) AS airports
FROM a LEFT JOIN r USING (airline_iata) LEFT JOIN p USING (airline_iata)
"""

_POINTS = (f"p AS (SELECT DISTINCT {nulled('id')} AS id, time, {num('latitude')} AS latitude, "
           f"{num('longitude')} AS longitude FROM flights), "
           "q AS (SELECT * FROM p WHERE id IS NOT NULL AND time IS NOT NULL "
           "AND latitude IS NOT NULL AND longitude IS NOT NULL)")
_LAGGED = ("l AS (SELECT *, lag(time) OVER w AS ptime, lag(latitude) OVER w AS plat, "
           "lag(longitude) OVER w AS plon FROM q "
           "WINDOW w AS (PARTITION BY id ORDER BY time, latitude, longitude))")

FLOWN_DISTANCE_SQL = f"""
WITH {_POINTS}, {_LAGGED}
SELECT id, CAST(count(*) AS BIGINT) AS reports,
       CAST(coalesce(sum({haversine('plat', 'plon', 'latitude', 'longitude')}), 0) AS DOUBLE) AS flown_km
FROM l GROUP BY id
"""

IMPLIED_SPEED_OUTLIERS_SQL = f"""
WITH {_POINTS}, {_LAGGED},
s AS (SELECT id, ptime AS from_time, time AS to_time,
             {haversine('plat', 'plon', 'latitude', 'longitude')} AS leg_km FROM l
      WHERE ptime IS NOT NULL AND ptime <> time)
SELECT id, from_time, to_time, leg_km, leg_km / ((to_time - from_time) / 3600.0) AS speed_kmh
FROM s WHERE leg_km / ((to_time - from_time) / 3600.0) > 1500
"""

REPORT_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT {nulled('id')} AS id, time FROM flights),
l AS (SELECT id, time, lag(time) OVER (PARTITION BY id ORDER BY time) AS prev FROM t
      WHERE id IS NOT NULL AND time IS NOT NULL)
SELECT id, prev AS gap_start, time AS gap_end, CAST(time - prev AS INTEGER) AS gap_seconds
FROM l WHERE time - prev > 600
"""

TAKEOFFS_LANDINGS_SQL = f"""
WITH r AS (SELECT {nulled('id')} AS id, time, {num('on_ground')} AS g FROM flights),
s AS (SELECT id, time, bool_and(g = 0) AS air FROM r
      WHERE id IS NOT NULL AND time IS NOT NULL AND g IS NOT NULL GROUP BY id, time),
l AS (SELECT id, time, air, lag(air) OVER (PARTITION BY id ORDER BY time) AS prev FROM s)
SELECT id, time, CASE WHEN air THEN 'takeoff' ELSE 'landing' END AS event FROM l
WHERE prev IS NOT NULL AND air <> prev
"""

ZONE_CHANGES_SQL = f"""
WITH {_POINTS},
z AS (SELECT *, {zone_of('latitude', 'longitude')} AS zone FROM q),
l AS (SELECT *, lag(zone) OVER w AS from_zone, row_number() OVER w AS rn FROM z
      WINDOW w AS (PARTITION BY id ORDER BY time, latitude, longitude))
SELECT id, time, latitude, longitude, from_zone, zone AS to_zone FROM l
WHERE rn > 1 AND from_zone IS DISTINCT FROM zone
"""

FLIGHT_TRACK_SUMMARY_SQL = f"""
WITH {NF}, {LATEST},
d AS (SELECT DISTINCT {FIELDS} FROM nf WHERE id IS NOT NULL),
a AS (SELECT id, min(time) AS first_time, max(time) AS last_time,
             CAST(count(*) AS BIGINT) AS reports,
             CAST(count(*) FILTER (WHERE {AIRBORNE}) AS BIGINT) AS airborne_reports,
             max({int_of('altitude')}) AS max_altitude FROM d GROUP BY id)
SELECT a.*, l.airline_icao, l.aircraft_code, l.origin_airport_iata, l.destination_airport_iata
FROM a JOIN latest l USING (id)
"""

AIRCRAFT_IDENTITY_CONFLICTS_SQL = f"""
WITH {NF},
a AS (SELECT icao_24bit, CAST(count(DISTINCT registration) AS BIGINT) AS registrations,
             CAST(count(DISTINCT aircraft_code) AS BIGINT) AS models,
             CAST(count(DISTINCT id) AS BIGINT) AS flights
      FROM nf WHERE icao_24bit IS NOT NULL GROUP BY icao_24bit)
SELECT * FROM a WHERE registrations > 1 OR models > 1
"""

UNKNOWN_CODES_REPORT_SQL = f"""
WITH {NF},
ac AS (SELECT DISTINCT {nulled('iata')} AS code FROM airports),
lc AS (SELECT DISTINCT {nulled('icao')} AS code FROM airlines),
ua AS (SELECT id, origin_airport_iata AS code FROM nf WHERE origin_airport_iata IS NOT NULL
       UNION ALL
       SELECT id, destination_airport_iata FROM nf WHERE destination_airport_iata IS NOT NULL
         AND destination_airport_iata IS DISTINCT FROM origin_airport_iata)
SELECT 'airport' AS kind, code, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT id) AS BIGINT) AS flights
FROM ua WHERE code NOT IN (SELECT code FROM ac WHERE code IS NOT NULL) GROUP BY code
UNION ALL
SELECT 'airline', airline_icao, CAST(count(*) AS BIGINT), CAST(count(DISTINCT id) AS BIGINT)
FROM nf WHERE airline_icao IS NOT NULL
  AND airline_icao NOT IN (SELECT code FROM lc WHERE code IS NOT NULL) GROUP BY airline_icao
"""

CRUISE_ALTITUDE_BY_MODEL_SQL = f"""
WITH {NF},
d AS (SELECT DISTINCT {FIELDS} FROM nf),
c AS (SELECT aircraft_code, id, {int_of('altitude')} AS alt, {int_of('vertical_speed')} AS vs
      FROM d WHERE {AIRBORNE} AND aircraft_code IS NOT NULL)
SELECT aircraft_code, CAST(count(*) AS BIGINT) AS cruise_reports,
       CAST(avg(alt) AS DOUBLE) AS mean_cruise_altitude, max(alt) AS max_altitude,
       CAST(count(DISTINCT id) AS BIGINT) AS flights
FROM c WHERE alt >= 10000 AND vs BETWEEN -64 AND 64 GROUP BY aircraft_code
"""

_SENTINEL_LIST = ", ".join(f"'{s}'" for s in SENTINELS)


def _profile_select(col: str) -> str:
    if col in FLIGHT_TEXT_FIELDS:
        sentinel = f"{col} IN ({_SENTINEL_LIST})"
        unreadable = (f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT ({sentinel}) AND NOT "
                      f"regexp_full_match({col}, '[+-]?[0-9]+(\\.[0-9]+)?'))"
                      if col in FLIGHT_DOUBLE_MEASURES + FLIGHT_INT_MEASURES else "0")
        return (f"SELECT '{col}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
                f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS nulls, "
                f"CAST(count(*) FILTER (WHERE {sentinel}) AS BIGINT) AS sentinels, "
                f"CAST({unreadable} AS BIGINT) AS unreadable, "
                f"CAST(count(DISTINCT CASE WHEN NOT ({sentinel}) THEN {col} END) AS BIGINT) "
                f"AS distinct_values FROM flights")
    return (f"SELECT '{col}', CAST(count(*) AS BIGINT), "
            f"CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT), CAST(0 AS BIGINT), "
            f"CAST(0 AS BIGINT), CAST(count(DISTINCT {col}) AS BIGINT) FROM flights")


DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_select(c) for c in FLIGHT_FIELDS + ["year", "month", "day", "hour"])

LATE_REPORT_AUDIT_SQL = """
SELECT CAST((epoch(make_timestamp(year, month, day, hour, 0, 0))
             - (time - ((time % 3600) + 3600) % 3600)) / 3600 AS INTEGER) AS lag_hours,
       CAST(count(*) AS BIGINT) AS rows
FROM flights WHERE time IS NOT NULL GROUP BY ALL
"""

REPORT_TIME_PARTITIONS_SQL = f"""
SELECT {FIELDS}, year(make_timestamp(CAST(time AS BIGINT) * 1000000)) AS year,
       month(make_timestamp(CAST(time AS BIGINT) * 1000000)) AS month,
       day(make_timestamp(CAST(time AS BIGINT) * 1000000)) AS day,
       hour(make_timestamp(CAST(time AS BIGINT) * 1000000)) AS hour
FROM flights
"""

# Compaction keeps every row and column.
COMPACTED_FLIGHTS_SQL = "SELECT * FROM flights"

DAILY_TRAFFIC_REPORT_SQL = f"""
WITH r AS (SELECT CAST(make_timestamp(CAST(time AS BIGINT) * 1000000) AS DATE) AS day, {nulled('id')} AS id, {nulled('icao_24bit')} AS icao_24bit,
                  {nulled('airline_icao')} AS airline_icao, {num('latitude')} AS latitude, {num('longitude')} AS longitude FROM flights WHERE {AIRBORNE}),
z AS (SELECT *, {zone_of('latitude', 'longitude')} AS zone FROM r WHERE id IS NOT NULL AND day IS NOT NULL)
SELECT 'day' AS level, day, NULL AS zone, NULL AS airline_icao, count(DISTINCT id) AS flights, count(DISTINCT icao_24bit) AS aircraft FROM z GROUP BY day
UNION ALL SELECT 'zone', day, zone, NULL, count(DISTINCT id), count(DISTINCT icao_24bit) FROM z GROUP BY day, zone
UNION ALL SELECT 'airline', day, NULL, airline_icao, count(DISTINCT id), count(DISTINCT icao_24bit) FROM z GROUP BY day, airline_icao
UNION ALL SELECT 'zone_airline', day, zone, airline_icao, count(DISTINCT id), count(DISTINCT icao_24bit) FROM z GROUP BY day, zone, airline_icao
"""
