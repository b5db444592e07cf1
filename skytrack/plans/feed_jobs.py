"""Feed jobs: normalise API responses, publish and replay messages, clean topics,
and take the lookup snapshots.

Jobs over a dataset folder read ``feed_payloads`` (raw API responses) and
``feed_msgs`` (the message log of the four topics).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.schemas import AIRLINE_FIELDS, AIRPORT_FIELDS, FLIGHT_FIELDS, ZONE_CORNERS, ZONE_FIELDS
from skytrack.session import scratch_path
from skytrack.sources import feed
from skytrack.sources.tables import read_flights, read_table, replace_table
from skytrack.sources.topics import Transport, publish, read_topic


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_payloads")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_msgs")


def feed_log(folder: str) -> Transport:
    """The message log of a dataset folder as a topic transport."""
    return Transport.log(f"{folder.rstrip('/')}/feed_msgs.parquet")


# --- normalisation ----------------------------------------------------------------

def normalize_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flight responses -> one row per flight record (18 fields)."""
    return feed.normalize_flights(_payloads(spark, folder))


def normalize_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw airline responses -> name, code, icao rows."""
    return feed.normalize_airlines(_payloads(spark, folder))


def normalize_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw airport responses -> rows of the six airport fields."""
    return feed.normalize_airports(_payloads(spark, folder))


def flatten_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Raw zone trees -> one bounding box per row in feed order."""
    return feed.flatten_zones(_payloads(spark, folder))


# --- publishing -----------------------------------------------------------------------

def feed_messages(payloads: DataFrame) -> DataFrame:
    """Envelope messages for every normalised record: fetch_id, record_ord, topic, value.

    Records keep the JSON types of the response; fields missing from a record
    are written as null and other fields are dropped.
    """
    stamp = feed.envelope_stamp(F.col("fetched_at"))

    def from_records(kind: str, fields: list[tuple[str, str]]) -> DataFrame:
        recs = feed.payload_records(payloads, kind, [src for src, _ in fields])
        data = F.struct(*[F.col(f"rec.{src}").alias(dst) for src, dst in fields])
        return recs.select("fetch_id", "record_ord", F.lit(kind).alias("topic"),
                           feed.encode_records(stamp, data).alias("value"))

    flights = from_records("flights", [(c, c) for c in FLIGHT_FIELDS])
    airlines = from_records("airlines", feed.AIRLINE_KEYS)
    airports = from_records("airports", [(c, c) for c in AIRPORT_FIELDS])
    zones = feed.flatten_zones(payloads)
    zone_msgs = zones.select("fetch_id", F.col("zone_ord").alias("record_ord"),
                             F.lit("zones").alias("topic"),
                             feed.encode_envelope(stamp, F.struct(*ZONE_FIELDS)).alias("value"))
    return flights.unionByName(airlines).unionByName(airports).unionByName(zone_msgs)


def publish_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope messages of every raw API response, addressed to the topic of its kind."""
    return feed_messages(_payloads(spark, folder))


def send_feed(spark: SparkSession, folder: str, transport: Transport) -> None:
    """Publish every raw API response of a folder to its topics."""
    publish(publish_feed(spark, folder), transport)


def _stamp(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%f"))


def encode_flight_msgs(spark: SparkSession, folder: str, stamp: dt.datetime | str) -> DataFrame:
    """Landed flight reports as flights-topic envelope messages, for replay."""
    return feed.encode_flight_rows(read_flights(spark, folder), _stamp(stamp))


def replay_flights(spark: SparkSession, folder: str, stamp: dt.datetime | str,
                   transport: Transport) -> None:
    """Send every landed report back to the flights topic."""
    publish(encode_flight_msgs(spark, folder, stamp), transport)


# --- topic cleaning -----------------------------------------------------------------

def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct value: its first copy by (partition, offset) and the copy count.

    Grouping by the value bytes is partially aggregated per map task, so a
    value sent a huge number of times is reduced before the shuffle.
    """
    agg = messages.groupBy("value").agg(
        F.min(F.struct("kafka_partition", "kafka_offset", "kafka_ts")).alias("first"),
        F.count(F.lit(1)).alias("copies"))
    return agg.select("first.kafka_partition", "first.kafka_offset", "first.kafka_ts",
                      "copies", "value")


def dedupe_flight_msgs(spark: SparkSession, folder: str) -> DataFrame:
    """Flight messages with re-sent copies dropped (earliest copy kept, copies counted)."""
    return dedupe_messages(_messages(spark, folder).where(F.col("topic") == "flights"))


def classify_flight_messages(messages: DataFrame) -> DataFrame:
    """Every flight message with its validation ``status`` (``ok`` or the first failed check)."""
    return messages.withColumn("status", feed.flight_message_status(F.col("value")))


def quarantine_flight_msgs(spark: SparkSession, folder: str) -> DataFrame:
    """Validation status of every flight message."""
    msgs = _messages(spark, folder).where(F.col("topic") == "flights")
    return classify_flight_messages(msgs).select("kafka_partition", "kafka_offset", "status")


def route_flight_messages(spark: SparkSession, messages: DataFrame, flights_path: str,
                          quarantine_path: str) -> None:
    """Append valid messages, decoded, to the flight table and the rest to a quarantine.

    The status is computed once and persisted for the two writes; the
    quarantine keeps the raw value and the reason.
    """
    from skytrack.streaming.ingest import landed_rows
    classified = classify_flight_messages(messages).persist()
    try:
        good = classified.where(F.col("status") == "ok").drop("status")
        landed_rows(good).write.mode("append").partitionBy("year", "month", "day", "hour") \
            .parquet(flights_path)
        (classified.where(F.col("status") != "ok")
         .select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "value",
                 F.col("status").alias("reason"))
         .write.mode("append").parquet(quarantine_path))
    finally:
        classified.unpersist()


# --- lookup snapshots ---------------------------------------------------------------

def newest_send(messages: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Decoded records of the newest complete send of a lookup topic.

    The feed re-sends a whole lookup under one envelope timestamp, so the
    newest send is the set of messages carrying the greatest timestamp.
    Undecodable messages and messages without a timestamp are skipped.
    """
    decoded = (feed.decode_messages(messages, fields, ["kafka_partition", "kafka_offset"])
               .withColumn("fetched_at", feed.envelope_time(F.col("timestamp"))).drop("timestamp")
               .where(F.col("fetched_at").isNotNull()))
    return decoded.where(F.col("fetched_at") == decoded.agg(F.max("fetched_at")).scalar())


def airline_snapshot(messages: DataFrame) -> DataFrame:
    """Newest complete send of the airlines topic: name, code, icao, fetched_at."""
    send = newest_send(messages.where(F.col("topic") == "airlines"), dict.fromkeys(AIRLINE_FIELDS, "string"))
    return send.select(*AIRLINE_FIELDS, "fetched_at")


def airport_snapshot(messages: DataFrame) -> DataFrame:
    """Newest complete send of the airports topic: the six fields and fetched_at."""
    send = newest_send(messages.where(F.col("topic") == "airports"), dict.fromkeys(AIRPORT_FIELDS, "string"))
    return send.select(*AIRPORT_FIELDS, "fetched_at")


def zone_snapshot(messages: DataFrame) -> DataFrame:
    """Newest zone send with ``zone_ord`` = message position by (partition, offset).

    Messages are numbered within their topic partition, and each partition
    starts after the message count of the partitions before it (a table of
    one row per topic partition), so no step gathers the whole send into one
    task.
    """
    from pyspark.sql import Window
    send = newest_send(messages.where(F.col("topic") == "zones"), {c: "double" if c in ZONE_CORNERS else "string" for c in ZONE_FIELDS})
    counts = send.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select(
        "kafka_partition",
        (F.sum("n").over(Window.orderBy("kafka_partition")) - F.col("n")).alias("start"))
    within = F.row_number().over(Window.partitionBy("kafka_partition").orderBy("kafka_offset"))
    numbered = send.withColumn("pos", within - 1).join(starts, "kafka_partition")
    return numbered.select("zone", "subzone",
                           *ZONE_CORNERS,
                           (F.col("start") + F.col("pos")).cast("int").alias("zone_ord"),
                           "fetched_at")


SNAPSHOTS = {"airlines": airline_snapshot, "airports": airport_snapshot, "zones": zone_snapshot}


def take_snapshot(spark: SparkSession, transport: Transport, topic: str, table_path: str) -> bool:
    """Replace a lookup table by the newest send of its topic.

    A bounded read of the topic is decoded, written whole and then put in the
    table's place; when the topic holds no usable message or the write fails,
    the existing table is left as it is. Returns whether the table was replaced.
    """
    snapshot = SNAPSHOTS[topic](read_topic(spark, transport, topic))
    if snapshot.isEmpty():
        return False
    replace_table(snapshot, table_path)
    return True


def _taken_lookup(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Take the snapshot of a lookup topic into a table of this run and read it; no rows without a usable message."""
    table = f"{scratch_path(spark, 'lookup')}/{topic}.parquet"
    if take_snapshot(spark, feed_log(folder), topic, table):
        return spark.read.parquet(table)
    return SNAPSHOTS[topic](_messages(spark, folder))


def snapshot_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """The airlines table as written from the newest complete send."""
    return _taken_lookup(spark, folder, "airlines")


def snapshot_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The airports table as written from the newest complete send."""
    return _taken_lookup(spark, folder, "airports")


def snapshot_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zones table, in feed box order, as written from the newest send."""
    return _taken_lookup(spark, folder, "zones")
