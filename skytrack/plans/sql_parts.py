"""Shared SQL fragments for the reference SQL of the jobs.

The reference SQL states what a job returns in plain SQL over the landed
tables registered as views (``flights``, ``airports``, ``airlines``, ``zones``,
``feed_msgs``, ``feed_payloads``); the test suite runs it in DuckDB and compares
it with the Spark plan. Fragments here are plain text assembled into the
per-job constants.
"""

from __future__ import annotations

from skytrack.schemas import FLIGHT_FIELDS, FLIGHT_TEXT_FIELDS


def nulled(col: str) -> str:
    """Sentinel texts as NULL."""
    return f"CASE WHEN {col} IN ('N/A', 'NaN', '') THEN NULL ELSE {col} END"


def num(col: str) -> str:
    """Text read as a plain decimal number, else NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST({col} AS DOUBLE) END")


def int_of(col: str) -> str:
    """Decimal text truncated toward zero, NULL outside int range."""
    v = num(col)
    return (f"CASE WHEN ({v}) > -2147483649 AND ({v}) < 2147483648 "
            f"THEN CAST(trunc({v}) AS INTEGER) END")


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Untruncated great-circle km with h capped at 1."""
    h = (f"(pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2))")
    hc = f"(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)"
    return f"(6371.0 * 2 * atan2(sqrt({hc}), sqrt(1 - {hc})))"


def route_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle km truncated to int."""
    return f"CAST(floor({haversine(lat1, lon1, lat2, lon2)}) AS INTEGER)"


def zone_of(lat: str, lon: str) -> str:
    """Feed rule: zone of the lowest (zone_ord, zone) box holding the point."""
    return (f"(SELECT zz.zone FROM zones zz WHERE zz.br_y <= {lat} AND {lat} <= zz.tl_y "
            f"AND zz.tl_x <= {lon} AND {lon} <= zz.br_x ORDER BY zz.zone_ord, zz.zone LIMIT 1)")


def zone_as_written(lat: str, lon: str) -> str:
    """As-written rule over the ``awz`` boxes: latitude against x, longitude against y."""
    return (f"(SELECT aw.zone FROM awz aw WHERE aw.tl_x <= {lat} AND {lat} <= aw.br_x "
            f"AND aw.br_y <= {lon} AND {lon} <= aw.tl_y ORDER BY aw.zone_ord, aw.zone LIMIT 1)")


FIELDS = ", ".join(FLIGHT_FIELDS)
NULLED_FIELDS = ", ".join(nulled(c) + f" AS {c}" if c in FLIGHT_TEXT_FIELDS else c
                          for c in FLIGHT_FIELDS)

# nf: flights with sentinels as NULL (partition columns kept).
NF = f"nf AS (SELECT {NULLED_FIELDS}, year, month, day, hour FROM flights)"

_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in FLIGHT_FIELDS if c not in ("id", "time"))
# latest: latest report per non-NULL id (needs nf).
LATEST = (f"latest AS (SELECT {FIELDS} FROM nf WHERE id IS NOT NULL QUALIFY row_number() OVER "
          f"(PARTITION BY id ORDER BY time DESC NULLS LAST, {_TIE_ORDER}) = 1)")

# ap: every airports row, code nulled and coordinates read.
AP = (f"ap AS (SELECT {nulled('iata')} AS iata, {num('latitude')} AS latitude, "
      f"{num('longitude')} AS longitude FROM airports)")
# apx: airports rows with a code and both coordinates.
APX = ("apx AS (SELECT iata, latitude, longitude FROM ap WHERE iata IS NOT NULL "
       "AND latitude IS NOT NULL AND longitude IS NOT NULL)")
# lookup: airport lookup (needs ap).
LOOKUP = ("lk AS (SELECT iata, count(*) AS nrows, "
          "(count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) = 0 "
          "AND min(latitude) = max(latitude) AND min(longitude) = max(longitude)) AS known, "
          "min(latitude) AS lat0, min(longitude) AS lon0 FROM ap WHERE iata IS NOT NULL GROUP BY iata), "
          "lookup AS (SELECT iata, coalesce(known, false) AS known, "
          "CASE WHEN known THEN lat0 END AS latitude, CASE WHEN known THEN lon0 END AS longitude, "
          f"CASE WHEN known THEN {zone_of('lat0', 'lon0')} END AS continent, "
          "CAST(nrows AS BIGINT) AS rows FROM lk)")
# awz: one box per zone as the original dictionary kept it.
AWZ = ("awz AS (SELECT zone, min(zone_ord) AS zone_ord, "
       "first(tl_y ORDER BY zone_ord DESC, tl_y DESC NULLS LAST, tl_x DESC NULLS LAST, "
       "br_y DESC NULLS LAST, br_x DESC NULLS LAST) AS tl_y, "
       "first(tl_x ORDER BY zone_ord DESC, tl_y DESC NULLS LAST, tl_x DESC NULLS LAST, "
       "br_y DESC NULLS LAST, br_x DESC NULLS LAST) AS tl_x, "
       "first(br_y ORDER BY zone_ord DESC, tl_y DESC NULLS LAST, tl_x DESC NULLS LAST, "
       "br_y DESC NULLS LAST, br_x DESC NULLS LAST) AS br_y, "
       "first(br_x ORDER BY zone_ord DESC, tl_y DESC NULLS LAST, tl_x DESC NULLS LAST, "
       "br_y DESC NULLS LAST, br_x DESC NULLS LAST) AS br_x FROM zones GROUP BY zone)")

AIRBORNE = num("on_ground") + " = 0"
GROUNDED = num("on_ground") + " <> 0"

ROUTE_OUT = ", ".join(["CAST(time AS VARCHAR) AS time" if c == "time" else c for c in FLIGHT_FIELDS]
                      + ["origin_iata", "origin_latitude", "origin_longitude", "destination_iata",
                         "destination_latitude", "destination_longitude", "distance"])
