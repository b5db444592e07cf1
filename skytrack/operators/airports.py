"""Airport lookup: one usable row per IATA code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.functions.cleaning import null_sentinel, read_double
from skytrack.operators.zones import tag_zone


def airport_points(airports: DataFrame) -> DataFrame:
    """Every airports row as (iata, latitude, longitude), sentinels NULL, numbers read."""
    return airports.select(null_sentinel("iata").alias("iata"),
                           read_double("latitude").alias("latitude"),
                           read_double("longitude").alias("longitude"))


def airport_lookup(airports: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per non-NULL code: whether its rows agree on one position, and its continent.

    The snapshot is re-sent at every feed restart, so a code repeats; a code
    is ``known`` only when all of its rows carry the same non-NULL
    (latitude, longitude). Other codes keep their row count but no position,
    so the questions treat them like codes missing from the table.
    """
    points = airport_points(airports).where(F.col("iata").isNotNull())
    stats = points.groupBy("iata").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing"),
        F.min("latitude").alias("lat_lo"), F.max("latitude").alias("lat_hi"),
        F.min("longitude").alias("lon_lo"), F.max("longitude").alias("lon_hi"))
    known = ((F.col("missing") == 0) & (F.col("lat_lo") == F.col("lat_hi"))
             & (F.col("lon_lo") == F.col("lon_hi")))
    typed = stats.select(
        "iata", known.alias("known"),
        F.when(known, F.col("lat_lo")).alias("latitude"),
        F.when(known, F.col("lon_lo")).alias("longitude"),
        "rows")
    tagged = tag_zone(typed, F.col("latitude"), F.col("longitude"), zones, out="continent")
    return tagged.select("iata", "known", "latitude", "longitude", "continent", "rows")


def known_airports(lookup: DataFrame) -> DataFrame:
    """Codes with one agreed position: iata, latitude, longitude, continent."""
    return lookup.where(F.col("known")).select("iata", "latitude", "longitude", "continent")
