"""Great-circle distance and bounding-box tests as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for every distance.
EARTH_RADIUS_KM = 6371.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Untruncated great-circle distance in km; NULL when any input is NULL.

    ``h`` can round above 1 near antipodes, which would make ``sqrt(1 - h)``
    fail; it is capped with ``when`` (not ``least``, which would turn a NULL
    into 1 and a missing coordinate into half the circumference).
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    d_phi = F.radians(lat2 - lat1)
    d_lambda = F.radians(lon2 - lon1)
    h = (F.pow(F.sin(d_phi / 2), 2)
         + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(d_lambda / 2), 2))
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(h), F.sqrt(1 - h))


def route_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance truncated to whole km, as int."""
    return F.floor(haversine_km(lat1, lon1, lat2, lon2)).cast("int")


def box_holds(lat, lon, tl_y, tl_x, br_y, br_x) -> Column:
    """Edge-inclusive box test; y is latitude, x is longitude, no wrap at 180.

    Any NULL corner or coordinate makes the test NULL, i.e. not held.
    """
    lat, lon = _col(lat), _col(lon)
    return ((_col(br_y) <= lat) & (lat <= _col(tl_y))
            & (_col(tl_x) <= lon) & (lon <= _col(br_x)))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Point on the unit sphere; chord length is monotone in great-circle distance."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))
