"""Live flight messages with the names and places that dashboards show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytrack.functions.cleaning import null_sentinel, read_double
from skytrack.operators.airports import airport_lookup
from skytrack.operators.routes import attach_endpoints
from skytrack.operators.zones import tag_zone
from skytrack.plans.lookups import airline_names
from skytrack.schemas import FLIGHT_FIELDS
from skytrack.sources.feed import decode_messages


def enriched(messages: DataFrame, airlines: DataFrame, airports: DataFrame, zones: DataFrame) -> DataFrame:
    """Every flight message with its airline's name, zone, route continents and distance.

    ``airlines`` has one row per ``icao``, ``airports`` one per ``iata``, so no
    message is multiplied; what is missing or unknown is NULL and drops none.
    """
    decoded = decode_messages(messages, {c: "int" if c == "time" else "string" for c in FLIGHT_FIELDS}, ["kafka_partition", "kafka_offset"])
    rows = decoded.select(
        "kafka_partition", "kafka_offset", null_sentinel("id").alias("id"), "time", read_double("latitude").alias("latitude"),
        read_double("longitude").alias("longitude"),
        *(null_sentinel(c).alias(c) for c in ("airline_icao", "origin_airport_iata", "destination_airport_iata")))
    rows = tag_zone(rows, F.col("latitude"), F.col("longitude"), zones)
    names = airlines.select(F.col("icao").alias("airline_icao"), F.col("name").alias("airline_name"))
    rows = attach_endpoints(rows.join(names, "airline_icao", "left"), airports, how="left")
    return rows.select("kafka_partition", "kafka_offset", "id", "time", "latitude", "longitude", "zone", "airline_icao", "airline_name",
                       F.col("origin_airport_iata").alias("origin_iata"), "origin_continent",
                       F.col("destination_airport_iata").alias("destination_iata"), "destination_continent", "distance")


def store_lookups(spark: SparkSession, airlines: DataFrame, airports: DataFrame, zones: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Reduce both lookups to one row a code, once, so that no micro-batch does it again."""
    airline_names(airlines).write.parquet(f"{path}/airlines")
    airport_lookup(airports, zones).write.parquet(f"{path}/airports")
    return spark.read.parquet(f"{path}/airlines"), spark.read.parquet(f"{path}/airports")


def start_enrichment(messages: DataFrame, airlines: DataFrame, airports: DataFrame, zones: DataFrame, table_path: str,
                     checkpoint_path: str, available_now: bool = False) -> StreamingQuery:
    """Append enriched messages to a table; started again with the same checkpoint, it goes on where it stopped."""
    writer = (enriched(messages, airlines, airports, zones).writeStream.format("parquet").option("path", table_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
