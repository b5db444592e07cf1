"""Per-flight track analyses: flown distance, summaries, state changes, gaps, jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.functions.cleaning import null_sentinel, read_double, read_int
from skytrack.functions.geo import haversine_km
from skytrack.operators.observations import flight_fields_nulled, is_airborne
from skytrack.operators.tracks import consecutive_pairs
from skytrack.operators.zones import tag_zone
from skytrack.schemas import FLIGHT_FIELDS
from skytrack.sources.tables import read_flights, read_zones

# Report gaps longer than this many seconds are coverage holes.
GAP_SECONDS = 600
# Implied ground speeds above this many km/h are impossible jumps.
MAX_SPEED_KMH = 1500.0


def report_points(flights: DataFrame) -> DataFrame:
    """(id, time, latitude, longitude) of every report with all four non-NULL (repeats kept)."""
    return (flights.select(null_sentinel("id").alias("id"), "time",
                           read_double("latitude").alias("latitude"),
                           read_double("longitude").alias("longitude"))
            .where(F.col("id").isNotNull() & F.col("time").isNotNull()
                   & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def track_points(flights: DataFrame) -> DataFrame:
    """Distinct (id, time, latitude, longitude) with all four non-NULL."""
    return report_points(flights).distinct()


def _legs(points: DataFrame, carry=(), distinct: bool = False) -> DataFrame:
    pairs = consecutive_pairs(points, "id", ["time", "latitude", "longitude"], carry,
                              distinct=distinct)
    return pairs.withColumn("leg_km", haversine_km("prev_latitude", "prev_longitude",
                                                   "latitude", "longitude"))


def flown_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each flight's track: sum of legs between consecutive distinct positions.

    A track of n distinct points has n - 1 legs, so the per-flight sums come
    from the legs (partially aggregated before their shuffle) and flights
    with a single point are added from the distinct ids.
    """
    points = report_points(read_flights(spark, folder))
    per_flight = _legs(points, distinct=True).groupBy("id").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("leg_km").alias("km"))
    ids = points.select("id").distinct()
    return (ids.join(per_flight, "id", "left")
            .select("id", (F.coalesce("legs", F.lit(0)) + 1).cast("bigint").alias("reports"),
                    F.coalesce("km", F.lit(0.0)).alias("flown_km")))


def implied_speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive reports whose positions imply more than 1,500 km/h."""
    legs = _legs(report_points(read_flights(spark, folder)), distinct=True).where(
        F.col("time") != F.col("prev_time"))
    speed = F.col("leg_km") / ((F.col("time") - F.col("prev_time")) / F.lit(3600.0))
    return (legs.select("id", F.col("prev_time").alias("from_time"), F.col("time").alias("to_time"),
                        "leg_km", speed.alias("speed_kmh"))
            .where(F.col("speed_kmh") > MAX_SPEED_KMH))


def report_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods longer than ten minutes without a report from a flight."""
    times = (read_flights(spark, folder)
             .select(null_sentinel("id").alias("id"), "time")
             .where(F.col("id").isNotNull() & F.col("time").isNotNull()))
    pairs = consecutive_pairs(times, "id", ["time"], distinct=True)
    gap = F.col("time") - F.col("prev_time")
    return (pairs.where(gap > GAP_SECONDS)
            .select("id", F.col("prev_time").alias("gap_start"), F.col("time").alias("gap_end"),
                    gap.cast("int").alias("gap_seconds")))


def flight_states(flights: DataFrame) -> DataFrame:
    """(id, time, air): whether a flight was in the air; one report on the ground at a time decides."""
    rows = (flights
            .select(null_sentinel("id").alias("id"), "time",
                    read_double(null_sentinel("on_ground")).alias("g"))
            .where(F.col("id").isNotNull() & F.col("time").isNotNull() & F.col("g").isNotNull()))
    return rows.groupBy("id", "time").agg(F.bool_and(F.col("g") == 0).alias("air"))


def takeoffs_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of a flight between ground and air, in time order."""
    states = flight_states(read_flights(spark, folder))
    pairs = consecutive_pairs(states, "id", ["time"], carry=["air"])
    changed = pairs.where(F.col("air") != F.col("prev_air"))
    return changed.select("id", "time", F.when(F.col("air"), F.lit("takeoff"))
                          .otherwise(F.lit("landing")).alias("event"))


def zone_changes(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Consecutive distinct points of a flight whose zones differ (NULL is a zone of its own)."""
    points = report_points(flights)
    tagged = tag_zone(points, F.col("latitude"), F.col("longitude"), zones, out="zone")
    pairs = consecutive_pairs(tagged, "id", ["time", "latitude", "longitude"], carry=["zone"],
                              distinct=True)
    return (pairs.where(~F.col("zone").eqNullSafe(F.col("prev_zone")))
            .select("id", "time", "latitude", "longitude",
                    F.col("prev_zone").alias("from_zone"), F.col("zone").alias("to_zone")))


def zone_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Zone (continent) changes between consecutive reports, over the landed table."""
    return zone_changes(read_flights(spark, folder), read_zones(spark, folder))


def flight_track_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per flight: first/last report, report counts, peak altitude, current identity.

    Repeats count once, so the distinct rows are aggregated; the latest report
    is taken in the same aggregation with the latest-report order.
    """
    others = [c for c in FLIGHT_FIELDS if c not in ("id", "time")]
    rows = flight_fields_nulled(read_flights(spark, folder)).where(F.col("id").isNotNull()).distinct()
    agg = rows.groupBy("id").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("reports"),
        F.count_if(is_airborne()).alias("airborne_reports"),
        F.max(read_int("altitude")).alias("max_altitude"),
        F.max(F.struct("time", *others)).alias("latest"))
    return agg.select("id", "first_time", "last_time", "reports", "airborne_reports",
                      "max_altitude",
                      *[F.col(f"latest.{c}").alias(c) for c in
                        ("airline_icao", "aircraft_code", "origin_airport_iata",
                         "destination_airport_iata")])
