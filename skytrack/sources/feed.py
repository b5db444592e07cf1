"""The raw feed: API payloads, topic messages and their JSON envelopes.

Raw API responses (``feed_payloads``) and topic messages (``feed_msgs`` or a
Kafka topic) are read with their numbers as written (see ``json_text``). A
response that is not an array of objects is skipped; a message that is not
valid JSON gives a row of NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.schemas import AIRPORT_FIELDS, FLIGHT_FIELDS, ZONE_CORNERS
from skytrack.sources.json_text import (as_double, as_integer, as_text, is_string, marked,
                                        read_json, unmarked)

# Envelope timestamps are written with microseconds and no zone.
ENVELOPE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# API keys of an airline record and the lower-case names they are published under.
AIRLINE_KEYS = [("Name", "name"), ("Code", "code"), ("ICAO", "icao")]


# --- raw API payloads ----------------------------------------------------------

def _struct_of(fields: list[str]) -> str:
    return "struct<" + ",".join(f"`{f}`:string" for f in fields) + ">"


def payload_records(payloads: DataFrame, kind: str, fields: list[str]) -> DataFrame:
    """One row per element of each payload's JSON array: fetch_id, record_ord, fetched_at, rec.

    ``rec`` has the ``fields`` of the element as marked texts. A payload that is
    not valid JSON, not an array, or holds a non-object element yields no rows.
    """
    rows = payloads.where(F.col("kind") == kind).select(
        "fetch_id", "fetched_at", read_json(marked(F.col("payload")), f"array<{_struct_of(fields)}>").alias("items"))
    return (rows.where(F.forall("items", lambda e: e.isNotNull()))
            .select("fetch_id", "fetched_at", F.posexplode("items").alias("record_ord", "rec"))
            .withColumn("record_ord", F.col("record_ord").cast("int")))


def _normalized(payloads: DataFrame, kind: str, fields: list[tuple[str, str]]) -> DataFrame:
    recs = payload_records(payloads, kind, [source for source, _ in fields])
    return recs.select("fetch_id", "record_ord", "fetched_at", *[
        (as_integer(F.col(f"rec.{source}"), "bigint") if source == "time" else as_text(F.col(f"rec.{source}"))).alias(name)
        for source, name in fields])


def normalize_flights(payloads: DataFrame) -> DataFrame:
    """Flight API responses -> one row per flight record with the 18 feed fields."""
    return _normalized(payloads, "flights", [(c, c) for c in FLIGHT_FIELDS])


def normalize_airlines(payloads: DataFrame) -> DataFrame:
    """Airline API responses -> rows with lower-case fields name, code, icao."""
    return _normalized(payloads, "airlines", AIRLINE_KEYS)


def normalize_airports(payloads: DataFrame) -> DataFrame:
    """Airport API responses -> rows with the six airport fields as text."""
    return _normalized(payloads, "airports", [(c, c) for c in AIRPORT_FIELDS])


def flatten_zones(payloads: DataFrame) -> DataFrame:
    """Zone trees -> one box per subzone, or per zone without subzones, in feed order.

    A zone with a ``subzones`` key contributes only its subzones (none when
    that is empty or null); deeper levels are ignored; a missing or
    non-numeric corner is NULL and never inherited. ``zone_ord`` numbers the
    boxes of a payload from 0 in the key order of the text: each zone becomes
    its list of boxes, the lists are concatenated in order, and the position
    in the concatenation is the box's number, all within the payload's row.
    """
    objects = "map<string,map<string,string>>"

    def box(zone: Column, subzone: Column, corners: Column) -> Column:
        return F.struct(zone.alias("zone"), subzone.alias("subzone"),
                        *[as_double(corners[c]).alias(c) for c in ZONE_CORNERS])

    def zone_boxes(entry: Column) -> Column:
        own = F.array(box(entry["key"], F.lit(None).cast("string"), entry["value"]))
        below = F.map_entries(F.from_json(entry["value"]["subzones"], objects))
        subs = F.coalesce(F.transform(below, lambda sub: box(entry["key"], sub["key"], sub["value"])), F.slice(own, 1, 0))
        return F.when(F.map_contains_key(entry["value"], "subzones"), subs).otherwise(own)

    boxes = F.flatten(F.transform(F.map_entries("tree"), zone_boxes))
    rows = (payloads.where(F.col("kind") == "zones")
            .select("fetch_id", "fetched_at", read_json(marked(F.col("payload")), objects).alias("tree"))
            .select("fetch_id", "fetched_at", F.posexplode(boxes).alias("zone_ord", "b")))
    return rows.select("fetch_id", F.col("zone_ord").cast("int").alias("zone_ord"), "fetched_at", "b.*")


# --- envelopes -------------------------------------------------------------------

def envelope_stamp(ts: Column) -> Column:
    """Zone-less ISO text of a timestamp's UTC wall clock, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), ENVELOPE_TIME_FORMAT)


def stamp_batch(df: DataFrame, at: Column | None = None, column: str = "timestamp") -> DataFrame:
    """Give every row of a poll the same zone-less ISO stamp.

    ``at`` is the poll clock (a timestamp column or literal); by default the
    query's ``current_timestamp()``, which Spark evaluates once per query, so
    all rows of a batch share it.
    """
    return df.withColumn(column, envelope_stamp(at if at is not None else F.current_timestamp()))


def encode_envelope(stamp: Column, data: Column) -> Column:
    """UTF-8 JSON ``{"timestamp": stamp, "data": data}`` with NULLs written out, as binary."""
    env = F.struct(stamp.alias("timestamp"), data.alias("data"))
    return F.to_json(env, {"ignoreNullFields": "false"}).cast("binary")


def encode_records(stamp: Column, records: Column) -> Column:
    """An envelope whose data are marked texts, written with their JSON types and numbers as they came."""
    env = F.struct(stamp.alias("timestamp"), records.alias("data"))
    return unmarked(F.to_json(env, {"ignoreNullFields": "false"})).cast("binary")


def decode_messages(messages: DataFrame, fields: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep``, the envelope's ``timestamp`` text, and the ``fields`` of its data.

    ``fields`` maps names to string, int or double. A value that does not have
    the field's type is NULL; in a string field any value is its JSON text.
    """
    readers = {"string": as_text, "int": lambda c: as_integer(c, "int"), "double": as_double}
    schema = f"struct<timestamp:string,data:{_struct_of(list(fields))}>"
    env = messages.select(*(keep or []), read_json(marked(F.col("value").cast("string")), schema).alias("env"))
    return env.select(*(keep or []), as_text(F.col("env.timestamp")).alias("timestamp"),
                      *[readers[kind](F.col(f"env.data.{name}")).alias(name) for name, kind in fields.items()])


def envelope_wall_clock(text: Column) -> Column:
    """Envelope timestamp text as a zone-less wall clock (TIMESTAMP_NTZ); NULL when unreadable."""
    return text.try_cast("timestamp_ntz")


def envelope_time(text: Column) -> Column:
    """Envelope timestamp text read as a UTC instant, whatever the session zone."""
    return F.from_utc_timestamp(envelope_wall_clock(text).cast("timestamp"), F.current_timezone())


def decode_flight_messages(messages: DataFrame) -> DataFrame:
    """Flight messages -> 18 decoded fields plus ``fetched_at`` (the envelope time)."""
    decoded = decode_messages(messages, {c: "int" if c == "time" else "string" for c in FLIGHT_FIELDS})
    return decoded.select(*FLIGHT_FIELDS, envelope_time(F.col("timestamp")).alias("fetched_at"),
                          envelope_wall_clock(F.col("timestamp")).alias("fetched_utc"))


def encode_flight_rows(flights: DataFrame, stamp: Column) -> DataFrame:
    """Landed flight rows -> flights-topic messages (topic, value), fields as stored."""
    data = F.struct(*[F.col(c) for c in FLIGHT_FIELDS])
    return flights.select(F.lit("flights").alias("topic"), encode_envelope(stamp, data).alias("value"))


# --- validation -------------------------------------------------------------------

SENTINEL_TEXTS = ("N/A", "NaN", "")


def flight_message_status(value: Column) -> Column:
    """First failing check of a flight message, or ``'ok'``.

    ``malformed``: not a JSON object whose ``data`` is an object; ``no_id``:
    id missing, not a string or a sentinel; ``bad_time``: time not a JSON
    integer in 0..2^31-1; ``bad_position``: latitude/longitude not JSON
    numbers within -90..90 / -180..180.
    """
    data = F.get(F.transform(F.array(read_json(marked(value.cast("string")), "struct<data:map<string,string>>")),
                             lambda env: F.struct(env["data"].isNotNull().alias("there"), *[
                                 env["data"][c].alias(c) for c in ("id", "time", "latitude", "longitude")])), F.lit(0))

    def in_range(number: Column, most: float) -> Column:
        return F.coalesce(as_double(number).between(-most, most), F.lit(False))

    def status(d: Column) -> Column:
        time_ok = F.coalesce(as_integer(d["time"], "int") >= 0, F.lit(False))
        return (F.when(~F.coalesce(d["there"], F.lit(False)), F.lit("malformed"))
                .when(~is_string(d["id"]) | d["id"].isin(*SENTINEL_TEXTS), F.lit("no_id"))
                .when(~time_ok, F.lit("bad_time"))
                .when(~(in_range(d["latitude"], 90.0) & in_range(d["longitude"], 180.0)), F.lit("bad_position"))
                .otherwise(F.lit("ok")))

    return F.get(F.transform(F.array(data), status), F.lit(0))
