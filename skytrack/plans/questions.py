"""The eight analysis questions, each in two variants.

``<name>`` answers what the question asks: every flight counted once by its
latest report, airborne meaning ``on_ground`` reads as 0, continents from the
airport lookup. ``<name>_as_written`` reproduces what the original notebook
computed (every observation, its swapped-axis zone test, its fan-out joins)
with deterministic tie-breaking, so the two can be compared.

Plans aggregate the large flight table first (map-side partial aggregation)
and only then meet the small lookups; the as-written fan-out joins are
computed exactly from per-key multiplicities instead of materialising the
multiplied rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.functions.cleaning import null_sentinel, read_double
from skytrack.functions.geo import route_km
from skytrack.operators.airports import airport_lookup, airport_points
from skytrack.operators.observations import (flight_fields_nulled, is_airborne,
                                             is_grounded, latest_observation)
from skytrack.operators.ranking import keep_max_ties, top1, top_n_per_group
from skytrack.operators.routes import attach_endpoints
from skytrack.operators.zones import tag_zone, tag_zone_as_written
from skytrack.schemas import FLIGHT_FIELDS
from skytrack.sources.tables import read_airports, read_flights, read_zones

ROUTE_COLUMNS = ["origin_iata", "origin_latitude", "origin_longitude",
                 "destination_iata", "destination_latitude", "destination_longitude",
                 "distance"]


def _route_row(df: DataFrame) -> DataFrame:
    """18 report fields (``time`` as text) followed by the route columns."""
    cols = [F.col(c).cast("string").alias(c) if c == "time" else F.col(c) for c in FLIGHT_FIELDS]
    return df.select(*cols, *ROUTE_COLUMNS)


def _exact_mean(values) -> F.Column:
    """Mean as an exact integer sum over the count (NULL for no values)."""
    return exact_ratio(F.sum(values.cast("decimal(38,0)")), F.count(values))


def exact_ratio(numerator, denominator) -> F.Column:
    """Exact integer totals divided once in double precision (NULL for a zero count)."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _latest(flights: DataFrame, latest: DataFrame | None) -> DataFrame:
    """The latest report per flight, unless the caller computed it already."""
    return latest if latest is not None else latest_observation(flights)


def _lookup(airports: DataFrame, zones: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """The airport lookup, unless the caller computed it already."""
    return lookup if lookup is not None else airport_lookup(airports, zones)


# Q1 -----------------------------------------------------------------------

def top_airline(flights: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Airlines with the most airborne flights by latest report (all tied leaders)."""
    airborne = _latest(flights, latest).where(is_airborne() & F.col("airline_icao").isNotNull())
    counts = airborne.groupBy("airline_icao").agg(F.count(F.lit(1)).alias("count"))
    return keep_max_ties(counts, "count")


def top_airline_as_written(flights: DataFrame) -> DataFrame:
    """Airlines with the most airborne observations with an id (all tied leaders)."""
    rows = flight_fields_nulled(flights).where(is_airborne() & F.col("airline_icao").isNotNull())
    counts = rows.groupBy("airline_icao").agg(F.count("id").alias("count"))
    return keep_max_ties(counts, "count")


# Q2 -----------------------------------------------------------------------

def regional_leader(flights: DataFrame, airports: DataFrame, zones: DataFrame,
                    latest: DataFrame | None = None, lookup: DataFrame | None = None) -> DataFrame:
    """Per continent, the airline with most airborne flights between two airports of that continent."""
    lookup = _lookup(airports, zones, lookup)
    airborne = _latest(flights, latest).where(is_airborne() & F.col("airline_iata").isNotNull())
    per_route = airborne.groupBy("origin_airport_iata", "destination_airport_iata",
                                 "airline_iata").agg(F.count(F.lit(1)).alias("n"))
    routed = attach_endpoints(per_route, lookup, how="inner")
    regional = routed.where(F.col("origin_continent") == F.col("destination_continent"))
    counts = regional.groupBy("origin_continent", "airline_iata").agg(
        F.sum("n").alias("flight_count"))
    return top_n_per_group(counts, ["origin_continent"],
                           [F.desc("flight_count"), F.asc("airline_iata")], 1)


def regional_leader_as_written(flights: DataFrame, airports: DataFrame,
                               zones: DataFrame) -> DataFrame:
    """Same-continent observations per airline, via the as-written zone test.

    The original joined every flights row to every airports row of its origin
    code and again of its destination code. The count of joined rows for a
    route is therefore rows x (origin rows on the continent) x (destination
    rows on the same continent), which is computed from per-code counts.
    """
    tagged = tag_zone_as_written(airport_points(airports), F.col("latitude"),
                                 F.col("longitude"), zones, out="continent")
    per_code = (tagged.where(F.col("iata").isNotNull() & F.col("continent").isNotNull())
                .groupBy("iata", "continent").agg(F.count(F.lit(1)).alias("n")))
    origin = per_code.select(F.col("iata").alias("o_iata"), F.col("continent").alias("origin_continent"),
                             F.col("n").alias("n_o"))
    destination = per_code.select(F.col("iata").alias("d_iata"), F.col("continent").alias("d_cont"),
                                  F.col("n").alias("n_d"))
    rows = (flight_fields_nulled(flights)
            .groupBy("origin_airport_iata", "destination_airport_iata", "airline_iata")
            .agg(F.count(F.lit(1)).alias("rows")))
    joined = (rows.join(origin, F.col("origin_airport_iata") == F.col("o_iata"))
              .join(destination, (F.col("destination_airport_iata") == F.col("d_iata"))
                    & (F.col("d_cont") == F.col("origin_continent"))))
    counts = joined.groupBy("origin_continent", "airline_iata").agg(
        F.sum(F.col("rows") * F.col("n_o") * F.col("n_d")).alias("flight_count"))
    best = top_n_per_group(counts, ["origin_continent"],
                           [F.desc("flight_count"), F.asc_nulls_last("airline_iata")], 1)
    return best.withColumn("max_count", F.lit(1).cast("int"))


# Q3 / Q4 ------------------------------------------------------------------

def _airborne_routes(flights: DataFrame, airports: DataFrame, zones: DataFrame,
                     latest: DataFrame | None = None, lookup: DataFrame | None = None) -> DataFrame:
    lookup = _lookup(airports, zones, lookup)
    airborne = _latest(flights, latest).where(is_airborne())
    return attach_endpoints(airborne, lookup, how="inner")


def longest_route(flights: DataFrame, airports: DataFrame, zones: DataFrame,
                  latest: DataFrame | None = None, lookup: DataFrame | None = None) -> DataFrame:
    """The airborne flight with the longest known route (ties: smallest id)."""
    routes = _airborne_routes(flights, airports, zones, latest, lookup)
    return _route_row(top1(routes, [F.desc_nulls_last("distance"), F.asc("id")]))


def latest_report(flights: DataFrame, airports: DataFrame, zones: DataFrame,
                  latest: DataFrame | None = None, lookup: DataFrame | None = None) -> DataFrame:
    """The airborne flight with a known route and the latest report time (ties: smallest id)."""
    routes = _airborne_routes(flights, airports, zones, latest, lookup)
    return _route_row(top1(routes, [F.desc_nulls_last("time"), F.asc("id")]))


def _airport_roles_as_written(airports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every position of every code with the number of airports rows giving it, renamed per role."""
    points = (airport_points(airports).where(F.col("iata").isNotNull() & F.col("latitude").isNotNull()
                                             & F.col("longitude").isNotNull())
              .groupBy("iata", "latitude", "longitude").agg(F.count(F.lit(1)).alias("rows")))
    return tuple(points.select(*[F.col(c).alias(f"{role}_{c}") for c in points.columns])
                 for role in ("origin", "destination"))


def _route_rows_as_written(observations: DataFrame, airports: DataFrame) -> DataFrame:
    """Observations joined to every position of their origin and destination.

    The notebook joined every airports row; repeats of a position cannot change
    which row comes first, so each position is joined once.
    """
    origin, destination = _airport_roles_as_written(airports)
    joined = (observations.join(origin, F.col("origin_airport_iata") == F.col("origin_iata"))
              .join(destination, F.col("destination_airport_iata") == F.col("destination_iata")))
    return joined.withColumn("distance", route_km("origin_latitude", "origin_longitude",
                                                  "destination_latitude", "destination_longitude"))


def longest_route_as_written(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Grounded observation with the longest route (the notebook's inverted filter).

    The notebook took distinct observations first; exact repeats cannot change
    which row is first, so the top-1 runs on the rows directly and needs no
    shuffle.
    """
    grounded = flight_fields_nulled(flights).where(is_grounded())
    routes = _route_rows_as_written(grounded, airports)
    return _route_row(top1(routes, [F.desc_nulls_last("distance"), F.asc_nulls_last("id"),
                                    F.asc_nulls_last("time")]))


def latest_report_as_written(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """The grounded observation with a distance and the greatest report time."""
    grounded = flight_fields_nulled(flights).where(is_grounded())
    routes = _route_rows_as_written(grounded, airports).where(F.col("distance").isNotNull())
    return _route_row(top1(routes, [F.desc_nulls_last("time"), F.asc_nulls_last("id")]))


# Q5 -----------------------------------------------------------------------

def mean_distance(flights: DataFrame, airports: DataFrame, zones: DataFrame,
                  latest: DataFrame | None = None, lookup: DataFrame | None = None) -> DataFrame:
    """Mean route distance per origin continent, one flight one vote, NULL continent first."""
    lookup = _lookup(airports, zones, lookup)
    latest = _latest(flights, latest)
    per_route = latest.groupBy("origin_airport_iata", "destination_airport_iata").agg(
        F.count(F.lit(1)).alias("n"))
    routed = attach_endpoints(per_route, lookup, how="inner")
    means = routed.groupBy("origin_continent").agg(
        exact_ratio(F.sum((F.col("distance") * F.col("n")).cast("decimal(38,0)")),
                    F.sum("n")).alias("avg_distance_km"))
    return means.orderBy(F.asc_nulls_first("origin_continent"))


def mean_distance_as_written(flights: DataFrame, airports: DataFrame,
                             zones: DataFrame) -> DataFrame:
    """Mean distance over the notebook's many-to-many join on flight id, without the pairs.

    The notebook paired every route row of a flight (distinct observation x
    origin airports rows x destination airports rows) with every tagged row
    of the same flight (observation x origin rows x destination rows). For a
    flight with N route rows summing to S km and T(c) tagged rows on origin
    continent c, its pairs add N*T(c) to the count and S*T(c) to the sum of
    continent c. Those per-flight figures are aggregated separately and joined
    on id, so no pair is ever produced.
    """
    nulled = flight_fields_nulled(flights).where(F.col("id").isNotNull())
    # Route rows: distinct observations x every matching airports row per end.
    origin, destination = _airport_roles_as_written(airports)
    obs = (nulled.distinct()
           .groupBy("id", "origin_airport_iata", "destination_airport_iata")
           .agg(F.count(F.lit(1)).alias("n_obs")))
    pair_dist = (obs.select("origin_airport_iata", "destination_airport_iata").distinct()
                 .join(origin, F.col("origin_airport_iata") == F.col("origin_iata"))
                 .join(destination, F.col("destination_airport_iata") == F.col("destination_iata"))
                 .withColumn("distance", route_km("origin_latitude", "origin_longitude",
                                                  "destination_latitude", "destination_longitude"))
                 .withColumn("pairs", F.col("origin_rows") * F.col("destination_rows"))
                 .groupBy("origin_airport_iata", "destination_airport_iata")
                 .agg(F.sum("pairs").alias("r_n"), F.sum(F.col("distance") * F.col("pairs")).alias("r_sum")))
    per_flight_routes = (obs.join(pair_dist, ["origin_airport_iata", "destination_airport_iata"])
                         .groupBy("id").agg(F.sum(F.col("n_obs") * F.col("r_n")).alias("N"),
                                            F.sum(F.col("n_obs") * F.col("r_sum")).alias("S")))
    # Tagged rows: every observation x origin airports rows (continent) x destination rows.
    points = airport_points(airports).where(F.col("iata").isNotNull())
    tagged = tag_zone_as_written(points, F.col("latitude"), F.col("longitude"), zones,
                                 out="origin_continent")
    origin_conts = tagged.groupBy(F.col("iata").alias("o_code"), "origin_continent").agg(
        F.count(F.lit(1)).alias("n_o"))
    dest_counts = points.groupBy(F.col("iata").alias("d_code")).agg(F.count(F.lit(1)).alias("n_d"))
    rows = nulled.groupBy("id", "origin_airport_iata", "destination_airport_iata").agg(
        F.count(F.lit(1)).alias("n_rows"))
    weighted = (rows.join(origin_conts, F.col("origin_airport_iata") == F.col("o_code"), "left")
                .join(dest_counts, F.col("destination_airport_iata") == F.col("d_code"), "left")
                .withColumn("t", F.col("n_rows") * F.coalesce("n_o", F.lit(1))
                            * F.coalesce("n_d", F.lit(1))))
    per_flight_tags = weighted.groupBy("id", "origin_continent").agg(F.sum("t").alias("T"))
    paired = per_flight_routes.join(per_flight_tags, "id")
    # A busy flight id's products are too large for a long.
    routes, km, tags = (F.col(c).cast("decimal(19,0)") for c in ("N", "S", "T"))
    means = paired.groupBy("origin_continent").agg(
        exact_ratio(F.sum(km * tags), F.sum(routes * tags))
        .alias("avg_distance_km"))
    return means.orderBy(F.asc_nulls_first("origin_continent"))


# Q6 -----------------------------------------------------------------------

def mean_time(flights: DataFrame, zones: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Mean report time per continent of each flight's latest position."""
    latest = _latest(flights, latest)
    tagged = tag_zone(latest, read_double("latitude"), read_double("longitude"), zones,
                      out="continent")
    return tagged.groupBy("continent").agg(_exact_mean(F.col("time")).alias("average_time"))


def mean_time_as_written(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean report time per as-written continent of every observation."""
    rows = flights.select(read_double(null_sentinel("latitude")).alias("lat"),
                          read_double(null_sentinel("longitude")).alias("lon"), "time")
    tagged = tag_zone_as_written(rows, F.col("lat"), F.col("lon"), zones, out="continent")
    return tagged.groupBy("continent").agg(_exact_mean(F.col("time")).alias("average_time"))


# Q7 -----------------------------------------------------------------------

def top_aircraft(flights: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """The model with most airborne flights by latest report (ties: smallest code)."""
    airborne = _latest(flights, latest).where(is_airborne() & F.col("aircraft_code").isNotNull())
    counts = airborne.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("count"))
    return top1(counts, [F.desc("count"), F.asc("aircraft_code")])


def top_aircraft_as_written(flights: DataFrame) -> DataFrame:
    """The model with most airborne observations; a NULL model may win."""
    rows = flight_fields_nulled(flights).where(is_airborne())
    counts = rows.groupBy("aircraft_code").agg(F.count("id").alias("count"))
    return top1(counts, [F.desc("count"), F.asc_nulls_last("aircraft_code")])


# Q8 -----------------------------------------------------------------------

def _top_models(counts: DataFrame) -> DataFrame:
    best = top_n_per_group(counts, ["airline_iata"],
                           [F.desc("count"), F.asc("aircraft_code")], 3)
    return best.orderBy(F.desc("airline_iata"), F.desc("count"), F.asc("aircraft_code"))


def top_models(flights: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Per airline, its three most flown models by latest report, airline descending."""
    latest = _latest(flights, latest).where(
        F.col("airline_iata").isNotNull() & F.col("aircraft_code").isNotNull())
    return _top_models(latest.groupBy("airline_iata", "aircraft_code").agg(
        F.count(F.lit(1)).alias("count")))


def top_models_as_written(flights: DataFrame) -> DataFrame:
    """Per airline, its three models with most observations, airline descending."""
    rows = flight_fields_nulled(flights).where(
        F.col("airline_iata").isNotNull() & F.col("aircraft_code").isNotNull())
    return _top_models(rows.groupBy("airline_iata", "aircraft_code").agg(
        F.count("id").alias("count")))


# Jobs over a dataset folder ------------------------------------------------

def q1_top_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Airline with the most flights in the air (latest report per flight); ties kept."""
    return top_airline(read_flights(spark, folder))


def q1_top_airline_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Airline with the most airborne observations over all history; ties kept."""
    return top_airline_as_written(read_flights(spark, folder))


def q2_regional_leader(spark: SparkSession, folder: str) -> DataFrame:
    """Per continent, the airline with the most airborne same-continent flights."""
    return regional_leader(read_flights(spark, folder), read_airports(spark, folder),
                           read_zones(spark, folder))


def q2_regional_leader_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Per continent, the airline with most same-continent observations (swapped axes)."""
    return regional_leader_as_written(read_flights(spark, folder), read_airports(spark, folder),
                                      read_zones(spark, folder))


def q3_longest_route(spark: SparkSession, folder: str) -> DataFrame:
    """Airborne flight whose airport-to-airport route is the longest."""
    return longest_route(read_flights(spark, folder), read_airports(spark, folder),
                         read_zones(spark, folder))


def q3_longest_route_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Grounded observation with the longest airport-to-airport route."""
    return longest_route_as_written(read_flights(spark, folder), read_airports(spark, folder))


def q4_latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Airborne flight with a known route and the most recent report."""
    return latest_report(read_flights(spark, folder), read_airports(spark, folder),
                         read_zones(spark, folder))


def q4_latest_report_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Grounded observation with a distance and the greatest report time."""
    return latest_report_as_written(read_flights(spark, folder), read_airports(spark, folder))


def q5_mean_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean route distance per origin continent, one vote per flight."""
    return mean_distance(read_flights(spark, folder), read_airports(spark, folder),
                         read_zones(spark, folder))


def q5_mean_distance_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance per origin continent over the many-to-many join on flight id."""
    return mean_distance_as_written(read_flights(spark, folder), read_airports(spark, folder),
                                    read_zones(spark, folder))


def q6_mean_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean report time per continent of each flight's current position."""
    return mean_time(read_flights(spark, folder), read_zones(spark, folder))


def q6_mean_time_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Mean report time per as-written continent of every observation."""
    return mean_time_as_written(read_flights(spark, folder), read_zones(spark, folder))


def q7_top_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft model with the most flights in the air."""
    return top_aircraft(read_flights(spark, folder))


def q7_top_aircraft_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft model with the most airborne observations, NULL model allowed."""
    return top_aircraft_as_written(read_flights(spark, folder))


def q8_top_models(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline, its three most flown models (one vote per flight)."""
    return top_models(read_flights(spark, folder))


def q8_top_models_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline, its three models with most observations."""
    return top_models_as_written(read_flights(spark, folder))
