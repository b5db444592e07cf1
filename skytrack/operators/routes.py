"""Routes between airports: endpoint enrichment and route traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.functions.cleaning import null_sentinel
from skytrack.functions.geo import route_km
from skytrack.operators.airports import known_airports


def endpoint_roles(lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Known airports renamed for the origin and the destination role.

    Renaming per role (instead of joining one DataFrame twice) keeps the two
    joins unambiguous.
    """
    known = known_airports(lookup)
    roles = []
    for role in ("origin", "destination"):
        roles.append(known.select(*[F.col(c).alias(f"{role}_{c}") for c in known.columns]))
    return roles[0], roles[1]


def attach_endpoints(df: DataFrame, lookup: DataFrame, how: str = "inner",
                     origin_col: str = "origin_airport_iata",
                     destination_col: str = "destination_airport_iata") -> DataFrame:
    """Add both airports' code, coordinates and continent plus the route ``distance``.

    ``how='inner'`` keeps rows whose two codes are known airports; ``'left'``
    keeps every row with NULL endpoint columns for unknown codes. The lookup
    holds one row per code, so neither join multiplies rows.
    """
    origin, destination = endpoint_roles(lookup)
    joined = (df.join(origin, F.col(origin_col) == F.col("origin_iata"), how)
              .join(destination, F.col(destination_col) == F.col("destination_iata"), how))
    return joined.withColumn("distance", route_km("origin_latitude", "origin_longitude",
                                                  "destination_latitude", "destination_longitude"))


def route_traffic(flights: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every (origin, destination) code pair seen, its distance and distinct flights on it.

    Flights are reduced to distinct (pair, id) before counting, and only the
    small per-pair result meets the lookup.
    """
    pairs = (flights.select(null_sentinel("origin_airport_iata").alias("origin_airport_iata"),
                            null_sentinel("destination_airport_iata").alias("destination_airport_iata"),
                            null_sentinel("id").alias("id"))
             .where(F.col("origin_airport_iata").isNotNull()
                    & F.col("destination_airport_iata").isNotNull()))
    counts = pairs.groupBy("origin_airport_iata", "destination_airport_iata").agg(
        F.count_distinct("id").alias("flights"))
    with_ends = attach_endpoints(counts, lookup, how="left")
    return with_ends.select(F.col("origin_airport_iata").alias("origin_iata"),
                            F.col("destination_airport_iata").alias("destination_iata"),
                            "distance", "flights")
