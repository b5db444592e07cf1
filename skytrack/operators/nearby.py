"""Joins of points that lie within a short distance of each other.

Points are placed on the unit sphere, so neither the poles nor longitude 180
need care. Space is cut into cubes four times as wide as the distance reaches.
Points of one side stand in their own cube, those of the other in every cube
that their reach touches (three or four on average), so each near pair meets
in exactly one cube and no other pairs but those within it are compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector

_AXES = ("__x", "__y", "__z")


def near_join(one: DataFrame, other: DataFrame, km: float, one_at: tuple[str, str], other_at: tuple[str, str],
              on: Sequence[str] = ()) -> DataFrame:
    """Pairs of rows at most ``km`` apart and equal in the columns ``on``, with their ``distance_km``.

    ``one_at`` and ``other_at`` name the latitude and longitude of either side;
    apart from ``on`` the two share no column name. Points without a position have no pair.
    """
    reach = 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9) + 1e-12
    size = 4 * reach
    homes = one.select("*", *[F.floor(p / size).alias(a) for a, p in zip(_AXES, unit_vector(*one_at))])
    touched = other
    for axis, p in zip(_AXES, unit_vector(*other_at)):
        touched = touched.select("*", F.explode(F.sequence(F.floor((p - reach) / size), F.floor((p + reach) / size))).alias(axis))
    return (homes.join(touched, [*on, *_AXES]).drop(*_AXES)
            .withColumn("distance_km", haversine_km(*one_at, *other_at)).where(F.col("distance_km") <= km))
