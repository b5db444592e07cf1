"""Reference SQL for the eight questions (both variants), run by the tests."""

from __future__ import annotations

from skytrack.plans.sql_parts import (AIRBORNE, AP, APX, AWZ, GROUNDED, LATEST, LOOKUP,
                                      NF, ROUTE_OUT, route_km, zone_as_written, zone_of,
                                      num)

_KNOWN_ROUTES = (
    "SELECT l.*, o.iata AS origin_iata, o.latitude AS origin_latitude, "
    "o.longitude AS origin_longitude, o.continent AS origin_continent, "
    "d.iata AS destination_iata, d.latitude AS destination_latitude, "
    "d.longitude AS destination_longitude, d.continent AS destination_continent, "
    + route_km("o.latitude", "o.longitude", "d.latitude", "d.longitude") + " AS distance "
    "FROM latest l JOIN lookup o ON l.origin_airport_iata = o.iata AND o.known "
    "JOIN lookup d ON l.destination_airport_iata = d.iata AND d.known")

_ROUTES_AS_WRITTEN = (
    "SELECT f.*, o.iata AS origin_iata, o.latitude AS origin_latitude, "
    "o.longitude AS origin_longitude, d.iata AS destination_iata, "
    "d.latitude AS destination_latitude, d.longitude AS destination_longitude, "
    + route_km("o.latitude", "o.longitude", "d.latitude", "d.longitude") + " AS distance "
    "FROM (SELECT DISTINCT * EXCLUDE (year, month, day, hour) FROM nf) f "
    "JOIN apx o ON f.origin_airport_iata = o.iata "
    "JOIN apx d ON f.destination_airport_iata = d.iata")

TOP_AIRLINE_SQL = f"""
WITH {NF}, {LATEST},
c AS (SELECT airline_icao, CAST(count(*) AS BIGINT) AS count FROM latest
      WHERE {AIRBORNE} AND airline_icao IS NOT NULL GROUP BY airline_icao)
SELECT airline_icao, count FROM c WHERE count = (SELECT max(count) FROM c)
"""

TOP_AIRLINE_AS_WRITTEN_SQL = f"""
WITH {NF},
c AS (SELECT airline_icao, CAST(count(id) AS BIGINT) AS count FROM nf
      WHERE {AIRBORNE} AND airline_icao IS NOT NULL GROUP BY airline_icao)
SELECT airline_icao, count FROM c WHERE count = (SELECT max(count) FROM c)
"""

REGIONAL_LEADER_SQL = f"""
WITH {NF}, {LATEST}, {AP}, {LOOKUP},
r AS ({_KNOWN_ROUTES}),
c AS (SELECT origin_continent, airline_iata, CAST(count(*) AS BIGINT) AS flight_count FROM r
      WHERE {AIRBORNE} AND airline_iata IS NOT NULL AND origin_continent = destination_continent
      GROUP BY origin_continent, airline_iata)
SELECT origin_continent, airline_iata, flight_count FROM c
QUALIFY row_number() OVER (PARTITION BY origin_continent
                           ORDER BY flight_count DESC, airline_iata ASC) = 1
"""

REGIONAL_LEADER_AS_WRITTEN_SQL = f"""
WITH {NF}, {AP}, {AWZ},
apc AS (SELECT iata, {zone_as_written('latitude', 'longitude')} AS continent FROM ap),
j AS (SELECT f.airline_iata, o.continent AS oc, d.continent AS dc FROM nf f
      LEFT JOIN apc o ON f.origin_airport_iata = o.iata
      LEFT JOIN apc d ON f.destination_airport_iata = d.iata),
c AS (SELECT oc AS origin_continent, airline_iata, CAST(count(*) AS BIGINT) AS flight_count
      FROM j WHERE oc = dc GROUP BY oc, airline_iata)
SELECT origin_continent, airline_iata, flight_count, CAST(1 AS INTEGER) AS max_count FROM c
QUALIFY row_number() OVER (PARTITION BY origin_continent
                           ORDER BY flight_count DESC, airline_iata ASC NULLS LAST) = 1
"""

LONGEST_ROUTE_SQL = f"""
WITH {NF}, {LATEST}, {AP}, {LOOKUP},
r AS ({_KNOWN_ROUTES})
SELECT {ROUTE_OUT} FROM r WHERE {AIRBORNE}
ORDER BY distance DESC NULLS LAST, id ASC LIMIT 1
"""

LATEST_REPORT_SQL = f"""
WITH {NF}, {LATEST}, {AP}, {LOOKUP},
r AS ({_KNOWN_ROUTES})
SELECT {ROUTE_OUT} FROM r WHERE {AIRBORNE}
ORDER BY time DESC NULLS LAST, id ASC LIMIT 1
"""

LONGEST_ROUTE_AS_WRITTEN_SQL = f"""
WITH {NF}, {AP}, {APX},
r AS ({_ROUTES_AS_WRITTEN})
SELECT {ROUTE_OUT} FROM r WHERE {GROUNDED}
ORDER BY distance DESC NULLS LAST, id ASC NULLS LAST, time ASC NULLS LAST LIMIT 1
"""

LATEST_REPORT_AS_WRITTEN_SQL = f"""
WITH {NF}, {AP}, {APX},
r AS ({_ROUTES_AS_WRITTEN})
SELECT {ROUTE_OUT} FROM r WHERE {GROUNDED} AND distance IS NOT NULL
ORDER BY time DESC NULLS LAST, id ASC NULLS LAST LIMIT 1
"""

MEAN_DISTANCE_SQL = f"""
WITH {NF}, {LATEST}, {AP}, {LOOKUP},
r AS ({_KNOWN_ROUTES})
SELECT origin_continent, CAST(avg(distance) AS DOUBLE) AS avg_distance_km FROM r
GROUP BY origin_continent ORDER BY origin_continent ASC NULLS FIRST
"""

MEAN_DISTANCE_AS_WRITTEN_SQL = f"""
WITH {NF}, {AP}, {APX}, {AWZ},
routes AS ({_ROUTES_AS_WRITTEN}),
apc AS (SELECT iata, {zone_as_written('latitude', 'longitude')} AS continent FROM ap),
tagged AS (SELECT f.id, o.continent AS origin_continent FROM nf f
           LEFT JOIN apc o ON f.origin_airport_iata = o.iata
           LEFT JOIN ap d ON f.destination_airport_iata = d.iata)
SELECT t.origin_continent, CAST(avg(r.distance) AS DOUBLE) AS avg_distance_km
FROM routes r JOIN tagged t ON r.id = t.id
GROUP BY t.origin_continent ORDER BY t.origin_continent ASC NULLS FIRST
"""

MEAN_TIME_SQL = f"""
WITH {NF}, {LATEST},
t AS (SELECT {zone_of(num('latitude'), num('longitude'))} AS continent, time FROM latest)
SELECT continent, CAST(avg(time) AS DOUBLE) AS average_time FROM t GROUP BY continent
"""

MEAN_TIME_AS_WRITTEN_SQL = f"""
WITH {NF}, {AWZ},
t AS (SELECT {zone_as_written(num('latitude'), num('longitude'))} AS continent, time FROM nf)
SELECT continent, CAST(avg(time) AS DOUBLE) AS average_time FROM t GROUP BY continent
"""

TOP_AIRCRAFT_SQL = f"""
WITH {NF}, {LATEST}
SELECT aircraft_code, CAST(count(*) AS BIGINT) AS count FROM latest
WHERE {AIRBORNE} AND aircraft_code IS NOT NULL
GROUP BY aircraft_code ORDER BY count DESC, aircraft_code ASC LIMIT 1
"""

TOP_AIRCRAFT_AS_WRITTEN_SQL = f"""
WITH {NF}
SELECT aircraft_code, CAST(count(id) AS BIGINT) AS count FROM nf WHERE {AIRBORNE}
GROUP BY aircraft_code ORDER BY count DESC, aircraft_code ASC NULLS LAST LIMIT 1
"""

TOP_MODELS_SQL = f"""
WITH {NF}, {LATEST},
c AS (SELECT airline_iata, aircraft_code, CAST(count(*) AS BIGINT) AS count FROM latest
      WHERE airline_iata IS NOT NULL AND aircraft_code IS NOT NULL
      GROUP BY airline_iata, aircraft_code)
SELECT airline_iata, aircraft_code, count FROM c
QUALIFY row_number() OVER (PARTITION BY airline_iata ORDER BY count DESC, aircraft_code ASC) <= 3
ORDER BY airline_iata DESC, count DESC, aircraft_code ASC
"""

TOP_MODELS_AS_WRITTEN_SQL = f"""
WITH {NF},
c AS (SELECT airline_iata, aircraft_code, CAST(count(id) AS BIGINT) AS count FROM nf
      WHERE airline_iata IS NOT NULL AND aircraft_code IS NOT NULL
      GROUP BY airline_iata, aircraft_code)
SELECT airline_iata, aircraft_code, count FROM c
QUALIFY row_number() OVER (PARTITION BY airline_iata ORDER BY count DESC, aircraft_code ASC) <= 3
ORDER BY airline_iata DESC, count DESC, aircraft_code ASC
"""
