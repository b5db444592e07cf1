"""Models learned from the position reports with Spark ML.

* ``position_clusters`` - k-means hot spots of airborne positions, clustered on
  the unit sphere so distances do not break at the antimeridian or poles
* ``eta_model``         - minutes to landing learned from a flight's report
  (distance to destination, speed, altitude, climb), scored on held-out flights
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.functions.cleaning import read_double, read_int
from skytrack.functions.geo import route_km, unit_vector
from skytrack.operators.airports import airport_lookup
from skytrack.operators.observations import flight_fields_nulled, is_airborne
from skytrack.operators.routes import endpoint_roles
from skytrack.operators.tracks import consecutive_pairs
from skytrack.sources.tables import read_airports, read_flights, read_zones

CLUSTERS = 16
SEED = 42
# Share of flights (by a hash of the id) held out for scoring.
HOLDOUT_BUCKETS = 5


def airborne_points(flights: DataFrame) -> DataFrame:
    """Airborne report positions with their unit-sphere coordinates."""
    rows = flight_fields_nulled(flights).where(is_airborne() & F.col("id").isNotNull())
    pts = rows.select("id", read_double("latitude").alias("lat"), read_double("longitude").alias("lon"))
    pts = pts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    x, y, z = unit_vector("lat", "lon")
    return pts.select("id", "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))


def position_clusters(spark: SparkSession, folder: str, k: int = CLUSTERS) -> DataFrame:
    """Traffic hot spots: k-means over airborne report positions on the unit sphere."""
    pts = airborne_points(read_flights(spark, folder))
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster",
                   maxIter=50).fit(features)
    assigned = model.transform(features)
    summary = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("id").alias("flights"),
        F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.avg("z").alias("cz"))
    return summary.select(
        F.col("cluster").cast("int").alias("cluster"),
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_latitude"),
        F.degrees(F.atan2("cy", F.col("cx"))).alias("center_longitude"),
        "reports", "flights")


def eta_examples(flights: DataFrame, airports: DataFrame, zones: DataFrame) -> DataFrame:
    """Airborne reports of flights later seen landing, labelled with minutes to that landing.

    Landings are air-to-ground changes between consecutive report times of a
    flight; a report is labelled by the first landing after it.
    """
    rows = flight_fields_nulled(flights).where(F.col("id").isNotNull() & F.col("time").isNotNull())
    states = (rows.select("id", "time", read_double("on_ground").alias("g"))
              .where(F.col("g").isNotNull())
              .groupBy("id", "time").agg(F.bool_and(F.col("g") == 0).alias("air")))
    pairs = consecutive_pairs(states, "id", ["time"], carry=["air"])
    landings = (pairs.where(F.col("prev_air") & ~F.col("air"))
                .select("id", F.col("time").alias("landed_at")))
    _, destination = endpoint_roles(airport_lookup(airports, zones))
    reports = (rows.where(is_airborne())
               .select("id", "time", "destination_airport_iata",
                       read_double("latitude").alias("lat"), read_double("longitude").alias("lon"),
                       read_int("ground_speed").alias("speed"), read_int("altitude").alias("alt"),
                       read_int("vertical_speed").alias("climb"))
               .join(destination, F.col("destination_airport_iata") == F.col("destination_iata")))
    labelled = (reports.join(landings, "id").where(F.col("landed_at") > F.col("time"))
                .groupBy("id", "time", "lat", "lon", "speed", "alt", "climb",
                         "destination_latitude", "destination_longitude")
                .agg(F.min("landed_at").alias("landed_at")))
    return labelled.select(
        "id", route_km("lat", "lon", "destination_latitude", "destination_longitude")
        .cast("double").alias("remaining_km"),
        F.col("speed").cast("double").alias("speed"), F.col("alt").cast("double").alias("alt"),
        F.col("climb").cast("double").alias("climb"),
        ((F.col("landed_at") - F.col("time")) / 60.0).alias("minutes_to_landing")) \
        .na.drop()


def eta_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a gradient-boosted ETA model on 4/5 of the flights; score the held-out fifth.

    Returns one row per split with example count and mean absolute error in
    minutes, next to the naive distance / speed estimate for comparison.
    """
    data = eta_examples(read_flights(spark, folder), read_airports(spark, folder),
                        read_zones(spark, folder))
    bucket = F.pmod(F.xxhash64("id"), F.lit(HOLDOUT_BUCKETS))
    data = data.withColumn("holdout", bucket == 0)
    train, test = data.where(~F.col("holdout")), data.where(F.col("holdout"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["remaining_km", "speed", "alt", "climb"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="minutes_to_landing", maxIter=30, seed=SEED)])
    model = pipeline.fit(train)
    naive = F.when(F.col("speed") > 0, F.col("remaining_km") / (F.col("speed") * 1.852) * 60)
    scored = model.transform(data).withColumn("naive", naive)
    return scored.groupBy(F.when(F.col("holdout"), "held_out").otherwise("train").alias("split")) \
        .agg(F.count(F.lit(1)).alias("examples"),
             F.avg(F.abs(F.col("prediction") - F.col("minutes_to_landing"))).alias("mae_minutes"),
             F.avg(F.abs(F.col("naive") - F.col("minutes_to_landing"))).alias("naive_mae_minutes"))
