"""Lookup jobs: airline names, and how airports changed from one full send of the feed to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrack.functions.cleaning import null_sentinel
from skytrack.schemas import AIRPORT_FIELDS
from skytrack.sources import feed
from skytrack.sources.tables import read_airlines, read_table


def airline_names(airlines: DataFrame) -> DataFrame:
    """One row per ICAO code: its most frequent name, and whether all its rows agree on name and code."""
    rows = airlines.select(*(null_sentinel(c).alias(c) for c in ("icao", "name", "code"))).where(F.col("icao").isNotNull())
    names = (rows.groupBy("icao", "name", "code").agg(F.count("*").alias("n"))
             .groupBy("icao", "name").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("n"), "name")))
    return names.groupBy("icao").agg(best["name"].alias("name"), (F.sum("kinds") == 1).alias("agree"))


def airline_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Name of every airline, from the list as the feed repeated it."""
    return airline_names(read_airlines(spark, folder))


def versions_of_airports(messages: DataFrame) -> DataFrame:
    """Versions of each airport with the time they were valid, from all sends in the message log.

    A version ends with the first send that changes the airport or lacks it.
    """
    decoded = (feed.decode_messages(messages.where(F.col("topic") == "airports"), dict.fromkeys(AIRPORT_FIELDS, "string"),
                                    ["kafka_partition", "kafka_offset"])
               .withColumn("sent", feed.envelope_time(F.col("timestamp"))).where(F.col("sent").isNotNull()))
    # One row a send, so one window over them all is small.
    order = Window.orderBy("sent")
    sends = decoded.select("sent").distinct().select("sent", F.row_number().over(order).alias("send"), F.lead("sent").over(order).alias("next_sent"))
    record = [c for c in AIRPORT_FIELDS if c not in ("iata", "icao")]
    clean = decoded.select("sent", "kafka_offset", "kafka_partition", *(null_sentinel(c).alias(c) for c in AIRPORT_FIELDS))
    held = (clean.where(F.col("iata").isNotNull() | F.col("icao").isNotNull()).groupBy("iata", "icao", "sent")
            .agg(F.max(F.struct("kafka_offset", "kafka_partition", *record)).alias("r"))
            .join(F.broadcast(sends), "sent").select("iata", "icao", "sent", "send", "next_sent", F.struct(*(F.col(f"r.{c}") for c in record)).alias("r")))
    airport = Window.partitionBy("iata", "icao").orderBy("send")
    same = (F.lag("r").over(airport) == F.col("r")) & (F.lag("send").over(airport) == F.col("send") - 1)
    numbered = held.withColumn("new", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("new").over(airport))
    return (numbered.groupBy("iata", "icao", "version").agg(
        F.first("r").alias("r"), F.min("sent").alias("valid_from"), F.max(F.struct("sent", "next_sent"))["next_sent"].alias("valid_to"))
        .select("iata", "icao", *(F.col(f"r.{c}") for c in record), "valid_from", "valid_to"))


def airport_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each airport's record, with the time it was valid."""
    return versions_of_airports(read_table(spark, folder, "feed_msgs"))
