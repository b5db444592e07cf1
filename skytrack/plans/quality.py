"""Data quality and fleet reports over the landed flight reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrack.functions.cleaning import (SENTINELS, is_decimal_text, null_sentinel,
                                         read_int)
from skytrack.functions.timecols import floor_seconds, partition_hour
from skytrack.operators.observations import flight_fields_nulled, is_airborne
from skytrack.sources.tables import read_airlines, read_airports, read_flights

# Text columns that carry numbers and are expected to read as decimals.
MEASURE_COLUMNS = ["latitude", "longitude", "heading", "altitude", "ground_speed",
                   "vertical_speed", "on_ground"]
# Relative standard deviation of the distinct-count sketch.
SKETCH_RSD = 0.02
# Rank accuracy of the approximate percentiles (error about n / accuracy).
PERCENTILE_ACCURACY = 10000


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: rows, true NULLs, sentinels, unreadable measures and distinct values.

    The table is unpivoted to (column, value) and reduced to one row per
    distinct pair with its multiplicity (combined map-side), then folded per
    column; one pass covers all 22 columns.
    """
    flights = read_flights(spark, folder)
    fields = flights.schema.fields
    pairs = flights.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.col(f.name).cast("string").alias("value"),
                 F.lit(isinstance(f.dataType, T.StringType)).alias("text"))
        for f in fields])).alias("p")).select("p.*")
    values = pairs.groupBy("column_name", "value", "text").agg(F.count(F.lit(1)).alias("n"))
    sentinel = F.col("text") & F.col("value").isin(*SENTINELS)
    unreadable = (F.col("column_name").isin(*MEASURE_COLUMNS) & F.col("value").isNotNull()
                  & ~F.coalesce(sentinel, F.lit(False)) & ~is_decimal_text("value"))
    real = F.col("value").isNotNull() & ~F.coalesce(sentinel, F.lit(False))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(sentinel, F.col("n")).otherwise(0)).alias("sentinels"),
        F.sum(F.when(unreadable, F.col("n")).otherwise(0)).alias("unreadable"),
        F.count_if(real).alias("distinct_values"))


def late_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per whole-hour lag between a report's own hour and its landing partition."""
    rows = read_flights(spark, folder).where(F.col("time").isNotNull())
    landed = F.unix_seconds(partition_hour())
    lag = ((landed - floor_seconds("time", 3600)) / 3600).cast("int")
    return rows.groupBy(lag.alias("lag_hours")).agg(F.count(F.lit(1)).alias("rows"))


def aircraft_identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Transponder addresses reported with more than one registration or model."""
    rows = flight_fields_nulled(read_flights(spark, folder)).where(F.col("icao_24bit").isNotNull())
    agg = rows.groupBy("icao_24bit").agg(
        F.count_distinct("registration").alias("registrations"),
        F.count_distinct("aircraft_code").alias("models"),
        F.count_distinct("id").alias("flights"))
    return agg.where((F.col("registrations") > 1) | (F.col("models") > 1))


def unknown_codes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Airport and airline codes used by reports that no lookup row carries."""
    flights = flight_fields_nulled(read_flights(spark, folder))
    airport_codes = (read_airports(spark, folder).select(null_sentinel("iata").alias("code"))
                     .where(F.col("code").isNotNull()).distinct())
    airline_codes = (read_airlines(spark, folder).select(null_sentinel("icao").alias("code"))
                     .where(F.col("code").isNotNull()).distinct())
    used_airports = (flights.select("id", F.explode(F.array_distinct(F.array(
        "origin_airport_iata", "destination_airport_iata"))).alias("code"))
        .where(F.col("code").isNotNull()))
    used_airlines = flights.select("id", F.col("airline_icao").alias("code")).where(
        F.col("code").isNotNull())
    parts = []
    for kind, used, known in (("airport", used_airports, airport_codes),
                              ("airline", used_airlines, airline_codes)):
        unknown = used.join(known, "code", "left_anti")
        parts.append(unknown.groupBy("code").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.count_distinct("id").alias("flights"))
                     .select(F.lit(kind).alias("kind"), "code", "rows", "flights"))
    return parts[0].unionByName(parts[1])


def cruise_altitude_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Typical (mean) and peak cruise altitude per aircraft model."""
    rows = flight_fields_nulled(read_flights(spark, folder)).distinct()
    alt, vs = read_int("altitude"), read_int("vertical_speed")
    cruise = (rows.where(is_airborne() & F.col("aircraft_code").isNotNull())
              .select("aircraft_code", "id", alt.alias("alt"), vs.alias("vs"))
              .where((F.col("alt") >= 10000) & F.col("vs").between(-64, 64)))
    return cruise.groupBy("aircraft_code").agg(
        F.count(F.lit(1)).alias("cruise_reports"),
        F.try_divide(F.sum(F.col("alt").cast("long")).cast("double"),
                     F.count("alt").cast("double")).alias("mean_cruise_altitude"),
        F.max("alt").alias("max_altitude"),
        F.count_distinct("id").alias("flights"))


def approx_distinct_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline: exact report count and a HyperLogLog++ estimate of distinct aircraft."""
    rows = flight_fields_nulled(read_flights(spark, folder)).where(F.col("airline_icao").isNotNull())
    return rows.groupBy("airline_icao").agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("icao_24bit", rsd=SKETCH_RSD).alias("approx_aircraft"))


def approx_altitude_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th-percentile airborne altitude per model."""
    rows = (flight_fields_nulled(read_flights(spark, folder))
            .where(is_airborne() & F.col("aircraft_code").isNotNull())
            .select("aircraft_code", read_int("altitude").alias("alt"))
            .where(F.col("alt").isNotNull()))
    q = F.percentile_approx("alt", [0.5, 0.95], PERCENTILE_ACCURACY)
    agg = rows.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
    return agg.select("aircraft_code", "reports", F.col("q")[0].alias("p50_altitude"),
                      F.col("q")[1].alias("p95_altitude"))
