"""Reference SQL for the movement jobs, run by the tests."""

from __future__ import annotations

from skytrack.plans.sql_parts import AIRBORNE, AP, LATEST, LOOKUP, NF, haversine, nulled, num

_PLACES = f"""
q AS (SELECT DISTINCT {nulled('id')} AS id, time, {num('latitude')} AS latitude, {num('longitude')} AS longitude FROM flights),
t AS (SELECT * FROM q WHERE id IS NOT NULL AND time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)"""
_EARTH = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
_STATES = f"""
r AS (SELECT {nulled('id')} AS id, time, {num('on_ground')} AS g FROM flights),
s AS (SELECT id, time, bool_and(g = 0) AS air FROM r WHERE id IS NOT NULL AND time IS NOT NULL AND g IS NOT NULL GROUP BY id, time),
c AS (SELECT *, lag(air) OVER w AS before, lag(time) OVER w AS since FROM s WINDOW w AS (PARTITION BY id ORDER BY time))"""

CLOSE_ENCOUNTERS_SQL = f"""
WITH a AS (SELECT DISTINCT {nulled('id')} AS id, time // 60 AS minute, {num('latitude')} AS latitude,
                  {num('longitude')} AS longitude, {num('altitude')} AS altitude FROM flights WHERE {AIRBORNE}),
b AS (SELECT * FROM a WHERE id IS NOT NULL AND minute IS NOT NULL AND altitude IS NOT NULL AND {_EARTH}),
m AS (SELECT x.id AS id_a, y.id AS id_b, x.minute, {haversine('x.latitude', 'x.longitude', 'y.latitude', 'y.longitude')} AS km
      FROM b x JOIN b y ON x.minute = y.minute AND x.id < y.id AND abs(x.altitude - y.altitude) < 1000)
SELECT id_a, id_b, make_timestamp(CAST(minute AS BIGINT) * 60000000) AS minute_start, min(km) AS distance_km
FROM m WHERE km < 9.26 GROUP BY id_a, id_b, minute
"""

RESAMPLE_TRACKS_SQL = f"""
WITH {_PLACES},
p AS (SELECT id, time, latitude, longitude FROM t WHERE {_EARTH}
      QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY latitude, longitude) = 1),
l AS (SELECT *, lead(time) OVER w AS t2, lead(latitude) OVER w AS lat2, lead(longitude) OVER w AS lon2 FROM p
      WINDOW w AS (PARTITION BY id ORDER BY time)),
m AS (SELECT *, unnest(generate_series(CAST(ceil(time / 60) AS BIGINT) * 60, CASE WHEN t2 - time <= 600 THEN t2 - 1 ELSE time END, 60)) AS s FROM l),
i AS (SELECT id, s, CASE WHEN s = time THEN latitude ELSE latitude + (lat2 - latitude) * (s - time) / (t2 - time) END AS latitude,
             CASE WHEN s = time THEN longitude ELSE longitude + (CASE WHEN lon2 - longitude > 180 THEN lon2 - longitude - 360
                  WHEN lon2 - longitude < -180 THEN lon2 - longitude + 360 ELSE lon2 - longitude END) * (s - time) / (t2 - time) END AS longitude FROM m)
SELECT id, make_timestamp(s * 1000000) AS minute_start, latitude,
       CASE WHEN longitude > 180 THEN longitude - 360 WHEN longitude < -180 THEN longitude + 360 ELSE longitude END AS longitude FROM i
"""

_LEGS = f"""{_STATES},
n AS (SELECT *, sum(CASE WHEN air AND before IS DISTINCT FROM true THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY time) AS leg FROM c),
g AS (SELECT id, leg, min(time) FILTER (WHERE air) AS first, max(time) FILTER (WHERE air) AS last_air,
             min(time) FILTER (WHERE air AND before IS NOT NULL AND NOT before) AS departure_time,
             min(time) FILTER (WHERE NOT air) AS arrival_time FROM n WHERE leg > 0 GROUP BY id, leg)"""

FLIGHT_LEGS_SQL = f"""
WITH {_PLACES}, {_LEGS},
f AS (SELECT g.id, g.leg, t.latitude, t.longitude, lag(t.latitude) OVER w AS plat, lag(t.longitude) OVER w AS plon
      FROM g JOIN t ON g.id = t.id AND t.time BETWEEN g.first AND coalesce(g.arrival_time, g.last_air)
      WINDOW w AS (PARTITION BY g.id, g.leg ORDER BY t.time, t.latitude, t.longitude)),
k AS (SELECT id, leg, coalesce(sum({haversine('plat', 'plon', 'latitude', 'longitude')}), 0) AS flown_km FROM f GROUP BY id, leg)
SELECT g.id, CAST(g.leg AS INTEGER) AS leg, departure_time, arrival_time, CAST(flown_km AS DOUBLE) AS flown_km
FROM g LEFT JOIN k ON g.id = k.id AND g.leg = k.leg
"""

AIRPORT_HOURLY_MOVEMENTS_SQL = f"""
WITH {AP}, {LOOKUP}, {_PLACES}, {_STATES},
e AS (SELECT id, time, air, CASE WHEN air THEN since ELSE time END AS place FROM c WHERE before IS NOT NULL AND air <> before),
p AS (SELECT e.*, latitude, longitude FROM e JOIN t ON e.id = t.id AND e.place = t.time
      QUALIFY row_number() OVER (PARTITION BY e.id, e.time ORDER BY latitude, longitude) = 1),
d AS (SELECT p.*, k.iata, {haversine('p.latitude', 'p.longitude', 'k.latitude', 'k.longitude')} AS km FROM p, lookup k WHERE k.known),
n AS (SELECT * FROM d WHERE km <= 10 QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY km, iata) = 1)
SELECT iata, make_timestamp(CAST(time // 3600 AS BIGINT) * 3600000000) AS hour_start, count(*) FILTER (WHERE air) AS departures,
       count(*) FILTER (WHERE NOT air) AS arrivals FROM n GROUP BY ALL
"""

AIRCRAFT_ROTATIONS_SQL = f"""
WITH {NF}, {LATEST},
f AS (SELECT icao_24bit, id, min(time) AS a, max(time) AS b FROM nf
      WHERE icao_24bit <> '000000' AND id IS NOT NULL AND time IS NOT NULL GROUP BY icao_24bit, id),
o AS (SELECT *, lead(id) OVER w AS next_id, lead(a) OVER w AS next_a FROM f WINDOW w AS (PARTITION BY icao_24bit ORDER BY a, b, id))
SELECT o.icao_24bit, o.id, next_id, CAST(next_a - b AS BIGINT) AS gap_seconds,
       y.origin_airport_iata = x.destination_airport_iata AS connected
FROM o JOIN latest x ON x.id = o.id JOIN latest y ON y.id = next_id
"""
