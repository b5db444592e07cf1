"""Ingest, snapshots and live tables on small made-up feeds and on the real message log."""

import datetime as dt
import json

from pyspark.sql import functions as F

from skytrack.operators.observations import latest_observation
from skytrack.plans import feed_jobs
from skytrack.schemas import FLIGHT_FIELDS
from skytrack.sources.feed import decode_flight_messages, flight_message_status
from skytrack.sources.tables import read_flights
from skytrack.streaming import enrich
from support import data_folder


def test_encode_then_decode_gives_back_the_rows(spark):
    flights = read_flights(spark, data_folder("odd")).select(*FLIGHT_FIELDS)
    msgs = feed_jobs.encode_flight_msgs(spark, data_folder("odd"), "2026-03-04T00:00:00")
    back = decode_flight_messages(msgs).select(*FLIGHT_FIELDS)
    assert back.exceptAll(flights).count() == 0 and flights.exceptAll(back).count() == 0
    stamps = decode_flight_messages(msgs).select("fetched_at").distinct().collect()
    assert [str(r[0]) for r in stamps] == ["2026-03-04 00:00:00"]


def test_decoding_rules(spark):
    # Made-up message values, including broken ones.
    values = [
        '{"timestamp": "2026-03-02T01:00:00.000001", "data": {"id": "a1", "latitude": 48.85, "time": 17, "extra": 1}}',
        '{"timestamp": "2026-03-02T01:00:00", "data": {"id": "a2", "latitude": "N/A", "time": "17"}}',
        '{"timestamp": "2026-03-02T01:00:00", "data": {"id": "a3", "time": 1.5}}',
        '{bad',
    ]
    msgs = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    rows = decode_flight_messages(msgs).select("id", "latitude", "time", "fetched_at").collect()
    assert (rows[0]["id"], rows[0]["latitude"], rows[0]["time"]) == ("a1", "48.85", 17)
    assert (rows[1]["latitude"], rows[1]["time"]) == ("N/A", None)
    assert rows[2]["time"] is None
    assert all(v is None for v in rows[3])


def test_validation_status_order(spark):
    # Made-up messages, one per failing check.
    cases = {
        "malformed": "[1, 2]",
        "no_id": '{"data": {"id": "N/A", "time": 1, "latitude": 1, "longitude": 1}}',
        "bad_time": '{"data": {"id": "x", "time": "1", "latitude": 1, "longitude": 1}}',
        "bad_position": '{"data": {"id": "x", "time": 1, "latitude": 91.5, "longitude": 1}}',
        "ok": '{"data": {"id": "x", "time": 1, "latitude": -90, "longitude": 180.0}}',
    }
    df = spark.createDataFrame([(k, v.encode()) for k, v in cases.items()], "want string, value binary")
    got = df.select("want", flight_message_status(F.col("value")).alias("s")).collect()
    assert all(r["want"] == r["s"] for r in got)


def test_zone_snapshot_numbers_across_topic_partitions(spark):
    import datetime as dt
    # Made-up zone messages of one send spread over two topic partitions, plus an older send.
    def msg(part, off, ts, zone):
        value = json.dumps({"timestamp": ts, "data": {"zone": zone, "subzone": None, "tl_y": 1.0,
                                                      "tl_x": "2", "br_y": 0, "br_x": None}})
        return ("zones", part, off, dt.datetime(2026, 3, 2), None, value.encode())
    rows = [msg(1, 0, "2026-03-02T00:00:00", "c"), msg(0, 5, "2026-03-02T00:00:00", "b"),
            msg(0, 2, "2026-03-02T00:00:00", "a"), msg(1, 7, "2026-03-02T00:00:00", "d"),
            msg(0, 0, "2026-03-01T00:00:00", "old")]
    msgs = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, "
                                 "kafka_ts timestamp, key binary, value binary")
    got = feed_jobs.zone_snapshot(msgs).orderBy("zone_ord").collect()
    assert [(r["zone_ord"], r["zone"]) for r in got] == [(0, "a"), (1, "b"), (2, "c"), (3, "d")]
    assert (got[0]["tl_y"], got[0]["tl_x"], got[0]["br_y"], got[0]["br_x"]) == (1.0, None, 0.0, None)


def test_number_with_a_line_break_is_not_a_number(spark):
    from skytrack.functions.cleaning import read_double
    row = spark.createDataFrame([("12\n", "12")], "a string, b string").select(read_double("a"), read_double("b")).first()
    assert tuple(row) == (None, 12.0)


def test_enrichment_goes_on_after_a_restart(spark, scratch):
    """Messages of two made-up sends; the stream is stopped in between."""
    lookups = (spark.createDataFrame([("AAA", "Alpha")], "icao string, name string"),
               spark.createDataFrame([("XXX", True, 1.0, 1.0, "z", 1)], "iata string, known boolean, latitude double, longitude double, continent string, rows int"),
               spark.createDataFrame([("z", None, 9.0, 0.0, 0.0, 9.0, 0)],
                                     "zone string, subzone string, tl_y double, tl_x double, br_y double, br_x double, zone_ord int"))
    value = '{"data": {"id": "%s", "latitude": 1, "longitude": 1, "airline_icao": "AAA", "origin_airport_iata": "XXX"}}'
    for i in range(2):
        spark.createDataFrame([(0, i, (value % i).encode()), (1, i, b"{bad")], "kafka_partition int, kafka_offset bigint, value binary"
                              ).write.mode("append").parquet(f"{scratch}/log")
        stream = spark.readStream.schema("kafka_partition int, kafka_offset bigint, value binary").parquet(f"{scratch}/log")
        enrich.start_enrichment(stream, *lookups, f"{scratch}/out", f"{scratch}/checkpoint", available_now=True).awaitTermination()
    rows = spark.read.parquet(f"{scratch}/out").orderBy("kafka_partition", "kafka_offset").collect()
    assert [(r.id, r.airline_name, r.zone, r.origin_continent, r.distance) for r in rows] == [
        ("0", "Alpha", "z", "z", None), ("1", "Alpha", "z", "z", None), (None,) * 5, (None,) * 5]
