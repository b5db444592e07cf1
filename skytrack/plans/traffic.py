"""Traffic reports: zones, airports, routes, airlines and time series.

Each plan first reduces the flight reports to the keys it needs (distinct ids
per key, or the latest report per flight) and joins the small airport and
zone lookups only to those reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.functions.cleaning import null_sentinel, read_double, read_int
from skytrack.functions.geo import route_km
from skytrack.functions.timecols import hour_start
from skytrack.operators.airports import airport_lookup, known_airports
from skytrack.operators.nearest import nearest_airport
from skytrack.operators.observations import (flight_fields_nulled, is_airborne,
                                             is_grounded, latest_observation)
from skytrack.operators.ranking import top_n_per_group
from skytrack.operators.routes import attach_endpoints, endpoint_roles, route_traffic
from skytrack.operators.zones import tag_zone
from skytrack.sources.tables import read_airports, read_flights, read_zones


def _lookup(spark: SparkSession, folder: str) -> DataFrame:
    return airport_lookup(read_airports(spark, folder), read_zones(spark, folder))


def airport_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """One usable row per airport code, with its continent when its rows agree."""
    return _lookup(spark, folder)


def tag_zone_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every report with the zone (continent) holding its position."""
    flights = read_flights(spark, folder).select(
        null_sentinel("id").alias("id"), "time",
        read_double("latitude").alias("latitude"), read_double("longitude").alias("longitude"))
    return tag_zone(flights, F.col("latitude"), F.col("longitude"),
                    read_zones(spark, folder), out="zone")


def route_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every origin-destination pair with its distance and distinct flights."""
    return route_traffic(read_flights(spark, folder), _lookup(spark, folder))


def remaining_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance to destination and time-to-go of every flight now in the air."""
    latest = latest_observation(read_flights(spark, folder)).where(is_airborne())
    _, destination = endpoint_roles(_lookup(spark, folder))
    pos = latest.select("id", "destination_airport_iata",
                        read_double("latitude").alias("lat"), read_double("longitude").alias("lon"),
                        read_int("ground_speed").alias("ground_speed"))
    joined = (pos.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .join(destination, F.col("destination_airport_iata") == F.col("destination_iata")))
    km = route_km("lat", "lon", "destination_latitude", "destination_longitude")
    return joined.select(
        "id", "destination_iata", km.alias("remaining_km"), "ground_speed",
        F.when(F.col("ground_speed") > 0,
               km / (F.col("ground_speed") * F.lit(1.852)) * 60).alias("eta_minutes"))


def nearest_airport_grounded(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest known airport of every flight now on the ground, and whether it is the destination."""
    latest = latest_observation(read_flights(spark, folder)).where(is_grounded())
    points = latest.select("id", "destination_airport_iata",
                           read_double("latitude").alias("lat"),
                           read_double("longitude").alias("lon"))
    near = nearest_airport(points, known_airports(_lookup(spark, folder)))
    return (near.join(points.select("id", "destination_airport_iata"), "id")
            .select("id", "iata", "distance_km",
                    F.coalesce(F.col("iata") == F.col("destination_airport_iata"),
                               F.lit(False)).alias("at_destination")))


def grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights and reports per one-degree cell and report hour."""
    rows = (read_flights(spark, folder)
            .select(null_sentinel("id").alias("id"), "time",
                    read_double("latitude").alias("lat"), read_double("longitude").alias("lon"))
            .where(F.col("id").isNotNull() & F.col("time").isNotNull()
                   & F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("id", F.floor("lat").cast("int").alias("cell_lat"),
                    F.floor("lon").cast("int").alias("cell_lon"),
                    hour_start("time").alias("hour_start")))
    return rows.groupBy("cell_lat", "cell_lon", "hour_start").agg(
        F.count_distinct("id").alias("flights"), F.count(F.lit(1)).alias("reports"))


def zone_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct airborne flights per zone and report hour."""
    rows = (flight_fields_nulled(read_flights(spark, folder))
            .where(is_airborne() & F.col("id").isNotNull() & F.col("time").isNotNull())
            .select("id", "time", read_double("latitude").alias("lat"),
                    read_double("longitude").alias("lon")))
    tagged = tag_zone(rows, F.col("lat"), F.col("lon"), read_zones(spark, folder), out="zone")
    # Points in no box are dropped through an aggregate flag. A filter on the
    # zone key itself would be pushed below the aggregation and the projection,
    # inlining the coordinate parsing into the per-box test of every row.
    counts = (tagged.groupBy("zone", hour_start("time").alias("hour_start"))
              .agg(F.count_distinct("id").alias("airborne_flights"),
                   F.max(F.col("zone").isNotNull()).alias("in_zone")))
    return counts.where(F.col("in_zone")).drop("in_zone")


def airline_hourly_airborne(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct airborne flights per airline and report hour."""
    rows = (flight_fields_nulled(read_flights(spark, folder))
            .where(is_airborne() & F.col("id").isNotNull() & F.col("time").isNotNull()
                   & F.col("airline_icao").isNotNull()))
    return (rows.groupBy("airline_icao", hour_start("time").alias("hour_start"))
            .agg(F.count_distinct("id").alias("airborne_flights")))


def _departures(flights: DataFrame) -> DataFrame:
    """Distinct non-NULL flight ids per origin code."""
    rows = flights.select(null_sentinel("origin_airport_iata").alias("iata"),
                          null_sentinel("id").alias("id"))
    return (rows.where(F.col("iata").isNotNull())
            .groupBy("iata").agg(F.count_distinct("id").alias("departures")))


def busiest_airports_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Per continent, the five known airports with the most departing flights."""
    deps = _departures(read_flights(spark, folder)).where(F.col("departures") > 0)
    known = known_airports(_lookup(spark, folder)).where(F.col("continent").isNotNull())
    cand = deps.join(known.select("iata", F.col("continent").alias("zone")), "iata")
    ranked = top_n_per_group(cand, ["zone"], [F.desc("departures"), F.asc("iata")], 5,
                             rank_col="rank")
    return ranked.select("zone", F.col("rank").cast("int").alias("rank"), "iata", "departures")


def regional_share_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline, how many of its flights stay within one continent."""
    latest = latest_observation(read_flights(spark, folder)).where(F.col("airline_iata").isNotNull())
    per_route = latest.groupBy("airline_iata", "origin_airport_iata",
                               "destination_airport_iata").agg(F.count(F.lit(1)).alias("n"))
    routed = attach_endpoints(per_route, _lookup(spark, folder), how="left")
    both = F.col("origin_continent").isNotNull() & F.col("destination_continent").isNotNull()
    same = both & (F.col("origin_continent") == F.col("destination_continent"))
    agg = routed.groupBy("airline_iata").agg(
        F.sum("n").alias("flights"),
        F.sum(F.when(both, F.col("n")).otherwise(0)).alias("classified"),
        F.sum(F.when(same, F.col("n")).otherwise(0)).alias("regional"))
    return agg.withColumn("regional_share", F.try_divide(F.col("regional").cast("double"),
                                                         F.col("classified").cast("double")))


def distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per 500-km band of route distance (one vote per flight)."""
    latest = latest_observation(read_flights(spark, folder))
    per_route = latest.groupBy("origin_airport_iata", "destination_airport_iata").agg(
        F.count(F.lit(1)).alias("n"))
    routed = attach_endpoints(per_route, _lookup(spark, folder), how="inner")
    return (routed.groupBy((F.floor(F.col("distance") / 500) * 500).cast("int").alias("bin_start_km"))
            .agg(F.sum("n").alias("flights")))


def airport_departures_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and arrivals per code as distinct flights, with whether the code is known."""
    flights = read_flights(spark, folder).select(
        null_sentinel("id").alias("id"),
        null_sentinel("origin_airport_iata").alias("o"),
        null_sentinel("destination_airport_iata").alias("d"))
    roles = (flights.select("id", F.explode(F.array(
        F.struct(F.lit("dep").alias("role"), F.col("o").alias("iata")),
        F.struct(F.lit("arr").alias("role"), F.col("d").alias("iata")))).alias("r"))
        .select("id", "r.role", "r.iata").where(F.col("iata").isNotNull()).distinct())
    counts = roles.groupBy("iata").agg(
        F.count_if((F.col("role") == "dep") & F.col("id").isNotNull()).alias("departures"),
        F.count_if((F.col("role") == "arr") & F.col("id").isNotNull()).alias("arrivals"))
    lookup = _lookup(spark, folder).select("iata", "known")
    return (counts.join(lookup, "iata", "left")
            .select("iata", "departures", "arrivals",
                    F.coalesce("known", F.lit(False)).alias("known")))


def airline_network_size(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline: distinct flights, aircraft, routes and airports served."""
    rows = flight_fields_nulled(read_flights(spark, folder)).where(F.col("airline_iata").isNotNull())
    route = F.when(F.col("origin_airport_iata").isNotNull()
                   & F.col("destination_airport_iata").isNotNull(),
                   F.struct("origin_airport_iata", "destination_airport_iata"))
    ends = rows.select("airline_iata", F.explode(F.array("origin_airport_iata",
                                                         "destination_airport_iata")).alias("code"))
    airports = (ends.where(F.col("code").isNotNull()).groupBy("airline_iata")
                .agg(F.count_distinct("code").alias("airports")))
    main = rows.groupBy("airline_iata").agg(
        F.count_distinct("id").alias("flights"),
        F.count_distinct("icao_24bit").alias("aircraft"),
        F.count_distinct(route).alias("routes"))
    return (main.join(airports, "airline_iata", "left")
            .select("airline_iata", "flights", "aircraft", "routes",
                    F.coalesce("airports", F.lit(0).cast("bigint")).alias("airports")))


def daily_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights and aircraft in the air per day, by zone and airline, with subtotals and the day's total.

    Reports are first reduced to the different combinations of day, zone,
    airline, flight and aircraft, which the four levels then count.
    """
    rows = read_flights(spark, folder).where(is_airborne()).select(
        F.date_from_unix_date(F.floor(F.col("time") / 86400).cast("int")).alias("day"), null_sentinel("id").alias("id"),
        null_sentinel("icao_24bit").alias("icao_24bit"), null_sentinel("airline_icao").alias("airline_icao"),
        read_double("latitude").alias("latitude"), read_double("longitude").alias("longitude")).where("id is not null and day is not null")
    tagged = tag_zone(rows, F.col("latitude"), F.col("longitude"), read_zones(spark, folder)).drop("latitude", "longitude").distinct()
    day, zone, airline = (F.col(c) for c in ("day", "zone", "airline_icao"))
    counted = tagged.groupingSets([[day], [day, zone], [day, airline], [day, zone, airline]], day, zone, airline).agg(
        F.grouping_id().alias("unused"), F.count_distinct("id").alias("flights"), F.count_distinct("icao_24bit").alias("aircraft"))
    # A bit is set for each column that a level does not use.
    level = F.element_at(F.array(*map(F.lit, ("zone_airline", "zone", "airline", "day"))), F.col("unused").cast("int") + 1)
    return counted.select(level.alias("level"), "day", "zone", "airline_icao", "flights", "aircraft")
