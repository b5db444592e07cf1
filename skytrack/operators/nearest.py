"""Exact nearest-airport search without comparing every point with every airport.

Points and airports are placed on the unit sphere, where the straight-line
(chord) distance grows with the great-circle distance. At a level with cell
size ``s``, a point is compared only with airports in the 27 cells around its
own cell; any airport within chord ``s`` of the point lies in those cells, so
when the best candidate is within ``s`` the answer is exact. Points not
settled at a level move on to the next, coarser one; the last level's cells
span the whole sphere, so every point is settled. Each level is an equi-join
on cell ids. The points still pending after a level are checkpointed to the
shared checkpoint folder, so each level's plan starts from a stored table
rather than repeating the levels before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.functions.geo import haversine_km, unit_vector
from skytrack.session import checkpoint_root

# Cell sizes (chord units; 0.005 is about 32 km) from fine to whole-sphere.
LEVEL_CELL_SIZES = (0.005, 0.04, 0.3, 2.5)
_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _cells(x, y, z, s):
    return F.floor(x / s), F.floor(y / s), F.floor(z / s)


def nearest_airport(points: DataFrame, airports: DataFrame, key: str = "id") -> DataFrame:
    """For each point (key, lat, lon) the nearest airport (iata, lat, lon).

    Returns ``key, iata, distance_km``; ties on distance go to the smallest
    iata. Points with a NULL coordinate, or when there are no airports, get
    no row.
    """
    px, py, pz = unit_vector("lat", "lon")
    pts = (points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
           .select(key, "lat", "lon", px.alias("px"), py.alias("py"), pz.alias("pz")))
    ax, ay, az = unit_vector("a_lat", "a_lon")
    aps = (airports.select(F.col("iata").alias("a_iata"), F.col("latitude").alias("a_lat"),
                           F.col("longitude").alias("a_lon"))
           .where(F.col("a_lat").isNotNull() & F.col("a_lon").isNotNull())
           .select("a_iata", "a_lat", "a_lon", ax.alias("ax"), ay.alias("ay"), az.alias("az")))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"),
                                 F.lit(dz).alias("dz")) for dx, dy, dz in _OFFSETS])

    checkpoint_root(points.sparkSession)
    pending = pts.checkpoint(eager=True)
    settled = []
    for level, s in enumerate(LEVEL_CELL_SIZES):
        cx, cy, cz = _cells(F.col("px"), F.col("py"), F.col("pz"), s)
        probes = (pending.withColumn("o", F.explode(offsets))
                  .withColumn("cx", cx + F.col("o.dx")).withColumn("cy", cy + F.col("o.dy"))
                  .withColumn("cz", cz + F.col("o.dz")).drop("o"))
        acx, acy, acz = _cells(F.col("ax"), F.col("ay"), F.col("az"), s)
        cells = aps.select("a_iata", "a_lat", "a_lon", "ax", "ay", "az",
                           acx.alias("cx"), acy.alias("cy"), acz.alias("cz"))
        chord = F.sqrt(F.pow(F.col("px") - F.col("ax"), 2) + F.pow(F.col("py") - F.col("ay"), 2)
                       + F.pow(F.col("pz") - F.col("az"), 2))
        cand = (probes.join(cells, ["cx", "cy", "cz"])
                .select(key, chord.alias("chord"), F.col("a_iata"),
                        haversine_km("lat", "lon", "a_lat", "a_lon").alias("km")))
        best = cand.groupBy(key).agg(F.min(F.struct("km", "a_iata")).alias("b"),
                                     F.min("chord").alias("chord")).checkpoint(eager=True)
        last = level == len(LEVEL_CELL_SIZES) - 1
        ok = best if last else best.where(F.col("chord") <= s * (1 - 1e-9))
        settled.append(ok.select(key, F.col("b.a_iata").alias("iata"),
                                 F.col("b.km").alias("distance_km")))
        if not last:
            pending = pending.join(ok.select(key), key, "left_anti").checkpoint(eager=True)
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result
