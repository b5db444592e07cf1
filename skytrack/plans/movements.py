"""Movements of flights: legs, minute-by-minute tracks, encounters, and what airports and aircraft saw of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrack.functions.cleaning import null_sentinel, read_double
from skytrack.functions.geo import haversine_km
from skytrack.functions.timecols import hour_start
from skytrack.operators.airports import airport_lookup, known_airports
from skytrack.operators.nearby import near_join
from skytrack.operators.observations import is_airborne, latest_observation
from skytrack.operators.tracks import BUCKET_SECONDS, consecutive_pairs
from skytrack.plans.tracks import flight_states, report_points, track_points
from skytrack.sources.tables import read_airports, read_flights, read_zones

# Usual separation of aircraft: 5 nautical miles sideways or 1,000 feet in height.
SEPARATION_KM = 9.26
SEPARATION_FEET = 1000
# Longest silence across which a position is interpolated.
MAX_GAP_SECONDS = 600
# An aircraft is at an airport up to this distance.
AIRPORT_KM = 10.0
# Sent in place of a transponder address.
NO_AIRCRAFT = "000000"


def _on_earth(points: DataFrame) -> DataFrame:
    return points.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def _one_place(points: DataFrame) -> DataFrame:
    """One point per id and time: the smallest latitude, then the smallest longitude."""
    return (points.groupBy("id", "time").agg(F.min(F.struct("latitude", "longitude")).alias("p"))
            .select("id", "time", "p.*"))


# --- encounters ------------------------------------------------------------------

def close_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of airborne flights that came closer than the usual separation, per minute.

    Reports meet in the same minute, cube of space and height band; see ``near_join``.
    Either side holds every report several times, which Spark's estimate of its
    size leaves out, so the sides are shuffled and never broadcast.
    """
    rows = read_flights(spark, folder).where(is_airborne())
    points = _on_earth(rows.select(
        null_sentinel("id").alias("id"), F.floor(F.col("time") / 60).alias("minute"), read_double("latitude").alias("latitude"),
        read_double("longitude").alias("longitude"), read_double("altitude").alias("altitude")).dropna()).distinct()
    band = 2 * SEPARATION_FEET
    one = points.select("minute", *(F.col(c).alias(f"{c}_a") for c in ("id", "latitude", "longitude", "altitude")),
                        F.floor(F.col("altitude") / band).alias("band"))
    other = points.select("minute", *(F.col(c).alias(f"{c}_b") for c in ("id", "latitude", "longitude", "altitude")), F.explode(
        F.sequence(F.floor((F.col("altitude") - SEPARATION_FEET) / band), F.floor((F.col("altitude") + SEPARATION_FEET) / band))).alias("band"))
    met = near_join(one, other.hint("merge"), SEPARATION_KM, ("latitude_a", "longitude_a"), ("latitude_b", "longitude_b"), ["minute", "band"]).where(
        (F.col("id_a") < F.col("id_b")) & (F.abs(F.col("altitude_a") - F.col("altitude_b")) < SEPARATION_FEET)
        & (F.col("distance_km") < SEPARATION_KM))
    return (met.groupBy("id_a", "id_b", "minute").agg(F.min("distance_km").alias("distance_km"))
            .select("id_a", "id_b", F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"), "distance_km"))


# --- tracks by the minute ---------------------------------------------------------

def resample_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Each flight's position at every whole minute, interpolated between points at most ten minutes apart."""
    points = _one_place(_on_earth(report_points(read_flights(spark, folder))))
    pairs = consecutive_pairs(points, "id", ["time"], carry=["latitude", "longitude"]).where(
        F.col("time") - F.col("prev_time") <= MAX_GAP_SECONDS)
    first = F.floor(F.col("prev_time") / 60) + 1
    last = F.ceil(F.col("time") / 60) - 1
    between = pairs.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("minute"))
    passed, whole = F.col("minute") * 60 - F.col("prev_time"), F.col("time") - F.col("prev_time")
    east = F.col("longitude") - F.col("prev_longitude")
    east = F.when(east > 180, east - 360).when(east < -180, east + 360).otherwise(east)
    longitude = F.col("prev_longitude") + east * passed / whole
    rows = between.select(
        "id", "minute", (F.col("prev_latitude") + (F.col("latitude") - F.col("prev_latitude")) * passed / whole).alias("latitude"),
        F.when(longitude > 180, longitude - 360).when(longitude < -180, longitude + 360).otherwise(longitude).alias("longitude"))
    exact = points.where(F.col("time") % 60 == 0).select("id", F.floor(F.col("time") / 60).alias("minute"), "latitude", "longitude")
    return rows.unionByName(exact).select("id", F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"), "latitude", "longitude")


# --- legs --------------------------------------------------------------------------

def leg_spans(states: DataFrame) -> DataFrame:
    """(id, leg, departure_time, arrival_time, first, last) of every run of states in the air.

    Only changes of state and each id's first and last state are put in order,
    never all reports of an id.
    """
    changes = consecutive_pairs(states, "id", ["time"], carry=["air"]).where(F.col("air") != F.col("prev_air"))
    ends = states.groupBy("id").agg(F.min(F.struct("time", "air")).alias("first"), F.max(F.struct("time", "air")).alias("last"))
    marks = (changes.select("id", "time", (~F.col("air")).alias("closes"), F.lit(True).alias("seen"))
             .unionByName(ends.where("first.air").select("id", "first.time", F.lit(False).alias("closes"), F.lit(False).alias("seen")))
             .unionByName(ends.where("last.air").select("id", "last.time", F.lit(True).alias("closes"), F.lit(False).alias("seen"))))
    order = Window.partitionBy("id").orderBy("time", "closes")
    return (marks.select("*", F.lead("time").over(order).alias("last"), F.lead("seen").over(order).alias("landed"),
                         F.row_number().over(order).alias("n"))
            .where("not closes")
            .select("id", ((F.col("n") + 1) / 2).cast("int").alias("leg"), F.when(F.col("seen"), F.col("time")).alias("departure_time"),
                    F.when(F.col("landed"), F.col("last")).alias("arrival_time"), F.col("time").alias("first"), "last"))


def flight_legs_of(flights: DataFrame) -> DataFrame:
    """Legs of every flight id between landings, with the length of the track flown on each.

    Track and legs meet per id and hour, so a busy id is spread over its hours.
    """
    spans = leg_spans(flight_states(flights))
    points = track_points(flights)
    steps = consecutive_pairs(points, "id", ["time", "latitude", "longitude"]).select(
        "id", F.col("prev_time").alias("since"), "time",
        haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude").alias("km"))
    # A single point is a track of length 0.
    steps = steps.unionByName(points.select("id", F.col("time").alias("since"), "time", F.lit(0.0).alias("km")).distinct())
    hour = F.floor(F.col("time") / BUCKET_SECONDS)
    hours = spans.select("id", "leg", "first", "last", F.explode(F.sequence(
        F.floor(F.col("first") / BUCKET_SECONDS), F.floor(F.col("last") / BUCKET_SECONDS))).alias("hour"))
    flown = (steps.withColumn("hour", hour).join(hours, ["id", "hour"])
             .where((F.col("since") >= F.col("first")) & (F.col("time") <= F.col("last")))
             .groupBy("id", "leg").agg(F.sum("km").alias("flown_km")))
    return spans.join(flown, ["id", "leg"], "left").select("id", "leg", "departure_time", "arrival_time", "flown_km")


def flight_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Legs of every flight: departure, arrival and flown distance."""
    return flight_legs_of(read_flights(spark, folder))


# --- airports and aircraft -----------------------------------------------------------

def airport_hourly_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and arrivals per airport and hour, from take-offs and landings seen within 10 km of it.

    A take-off is placed where the flight was last seen on the ground.
    """
    flights = read_flights(spark, folder)
    pairs = consecutive_pairs(flight_states(flights), "id", ["time"], carry=["air"]).where(F.col("air") != F.col("prev_air"))
    events = pairs.select("id", F.col("time").alias("event_time"), "air", F.when(F.col("air"), F.col("prev_time")).otherwise(F.col("time")).alias("time"))
    placed = events.join(_one_place(report_points(flights)), ["id", "time"])
    airports = known_airports(airport_lookup(read_airports(spark, folder), read_zones(spark, folder))).select(
        "iata", F.col("latitude").alias("airport_latitude"), F.col("longitude").alias("airport_longitude"))
    near = near_join(placed, airports, AIRPORT_KM, ("latitude", "longitude"), ("airport_latitude", "airport_longitude"))
    nearest = near.groupBy("id", "event_time", "air").agg(F.min(F.struct("distance_km", "iata"))["iata"].alias("iata"))
    return (nearest.groupBy("iata", hour_start("event_time").alias("hour_start"))
            .agg(F.count_if("air").alias("departures"), F.count_if(~F.col("air")).alias("arrivals")))


def aircraft_rotations(spark: SparkSession, folder: str) -> DataFrame:
    """Each aircraft's flights in order: the time between two, and whether the next starts where the last ended."""
    flights = read_flights(spark, folder)
    rows = flights.select(null_sentinel("icao_24bit").alias("icao_24bit"), null_sentinel("id").alias("id"), "time").dropna()
    spans = rows.where(F.col("icao_24bit") != NO_AIRCRAFT).groupBy("icao_24bit", "id").agg(
        F.min("time").alias("first"), F.max("time").alias("last"))
    pairs = consecutive_pairs(spans, "icao_24bit", ["first", "last", "id"], time_col="first")
    latest = latest_observation(flights)
    ended = latest.select(F.col("id").alias("prev_id"), "destination_airport_iata")
    started = latest.select("id", "origin_airport_iata")
    return (pairs.join(ended, "prev_id").join(started, "id")
            .select("icao_24bit", F.col("prev_id").alias("id"), F.col("id").alias("next_id"),
                    (F.col("first").cast("bigint") - F.col("prev_last")).alias("gap_seconds"),
                    (F.col("origin_airport_iata") == F.col("destination_airport_iata")).alias("connected")))
