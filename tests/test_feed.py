"""Raw API payloads: normalisation and zone-tree flattening on made-up responses."""

import datetime as dt
import json

from pyspark.sql import functions as F

from skytrack.plans import feed_jobs
from skytrack.sources import feed

WHEN = dt.datetime(2026, 3, 2, 12, 0, 0)


def _payloads(spark, rows):
    return spark.createDataFrame([(i, kind, WHEN, text) for i, (kind, text) in enumerate(rows)],
                                 "fetch_id long, kind string, fetched_at timestamp, payload string")


def test_flight_records_keep_text_and_typed_time(spark):
    # Made-up flight responses: a good one, an empty one, a non-array and a mixed array.
    good = json.dumps([
        {"id": "f1", "latitude": 48.85, "longitude": -24.0, "time": 1772409985, "squawk": "7000",
         "on_ground": 0, "airline_icao": "N/A"},
        {"id": "f2", "time": "1772409985", "altitude": None},
        {"id": "f3", "time": 17.5},
    ])
    rows = [("flights", good), ("flights", "[]"), ("flights", '{"id": "x"}'),
            ("flights", '[{"id": "y"}, 3]'), ("flights", "[{bad")]
    out = feed.normalize_flights(_payloads(spark, rows)).orderBy("fetch_id", "record_ord").collect()
    assert [(r["fetch_id"], r["record_ord"]) for r in out] == [(0, 0), (0, 1), (0, 2)]
    first = out[0]
    assert (first["latitude"], first["longitude"], first["time"]) == ("48.85", "-24.0", 1772409985)
    assert (first["on_ground"], first["airline_icao"]) == ("0", "N/A")
    assert out[1]["time"] is None and out[1]["altitude"] is None and out[1]["registration"] is None
    assert out[2]["time"] is None


def test_numbers_stay_as_written(spark):
    # Made-up responses with numbers that readers like to rewrite, a repeated key, and text after the array.
    texts = ["0.0005", "17.0", "-0.0", "1e5", "5E-4", "123456789012345678901234567890.10"]
    good = "[" + ",".join(f'{{"id":"a\\"1.5","id":"b","latitude":{t},"time":{t}}}' for t in texts) + "]"
    rows = [("flights", good), ("flights", good + " x"), ("flights", good + "]"), ("flights", '[{"latitude": 01}]')]
    out = feed.normalize_flights(_payloads(spark, rows)).orderBy("record_ord").collect()
    assert [(r.fetch_id, r.id, r.latitude, r.time) for r in out] == [(0, "b", t, None) for t in texts]


def test_one_large_response(spark):
    # Made-up response of 20 MB in one row.
    record = '{"id": "%s", "latitude": 0.50, "time": 1}' % ("x" * 1000)
    payload = F.concat(F.lit("["), F.repeat(F.lit(record + ","), 20_000), F.lit(record + "]"))
    table = _payloads(spark, [("flights", "")]).withColumn("payload", payload)
    assert feed.normalize_flights(table).where("latitude = '0.50'").count() == 20_001


def test_messages_must_be_whole_json(spark):
    # Made-up messages: text or a bracket after the object, and values of other types than the fields'.
    body = '{"timestamp": "2026-03-02T01:00:00", "data": {"id": 7, "latitude": 0.0005, "time": 99999999999, "number": true}}'
    msgs = spark.createDataFrame([(i, v.encode()) for i, v in enumerate([body, body + " xyz", body + "}", "", "5", body + "," + body])],
                                 "kafka_offset int, value binary")
    good, *bad = feed.decode_messages(msgs, {"id": "string", "latitude": "string", "time": "int", "number": "string"},
                                      ["kafka_offset"]).orderBy("kafka_offset").collect()
    assert tuple(good) == (0, "2026-03-02T01:00:00", "7", "0.0005", None, "true")
    assert all(tuple(r)[1:] == (None,) * 5 for r in bad)


def test_published_values_keep_their_types(spark):
    # Made-up response with a number, a number in quotes and a truth value.
    text = '[{"id": "5", "latitude": 0.0005, "altitude": 17.0, "number": true, "callsign": "a\\"b", "heading": null}]'
    value = feed_jobs.feed_messages(_payloads(spark, [("flights", text)])).first().value.decode()
    assert '"latitude":0.0005,' in value and '"altitude":17.0,' in value
    data = json.loads(value)["data"]
    assert (data["id"], data["number"], data["callsign"], data["heading"]) == ("5", True, 'a"b', None)


def test_airline_keys_are_case_exact(spark):
    # Made-up airline response.
    text = json.dumps([{"Name": "Alpha Air ", "Code": "AA", "ICAO": 123, "name": "ignored"}])
    row = feed.normalize_airlines(_payloads(spark, [("airlines", text)])).first()
    assert (row["name"], row["code"], row["icao"]) == ("Alpha Air ", "AA", "123")


def test_zone_tree_flattening_rules(spark):
    # Made-up zone tree covering each rule.
    null_subzones = '{"lost": {"tl_y": 1, "subzones": null}, "kept": {"tl_y": "Infinity", "tl_x": 2}}'
    rows = feed.flatten_zones(_payloads(spark, [("zones", null_subzones)])).collect()
    assert [(r.zone_ord, r.zone, r.tl_y, r.tl_x) for r in rows] == [(0, "kept", None, 2.0)]
    tree = ('{"europe": {"tl_y": 72, "tl_x": -25, "br_y": 33, "br_x": 45, '
            '"subzones": {"west": {"tl_y": 71.5, "tl_x": -24, "br_y": 34, "br_x": 12}, '
            '"east": {"tl_y": 71.5, "tl_x": 12, "br_y": "34", "subzones": {"deep": {"tl_y": 1}}}}}, '
            '"atlantic": {"tl_y": 66, "tl_x": -62, "br_y": -10, "br_x": -24}, '
            '"arctic": {"tl_y": 90, "subzones": {}}, '
            '"africa": {"tl_y": 38, "tl_x": -20, "br_y": -36, "br_x": 52}}')
    out = feed.flatten_zones(_payloads(spark, [("zones", tree)])).orderBy("zone_ord").collect()
    got = [(r["zone_ord"], r["zone"], r["subzone"], r["tl_y"], r["br_y"], r["br_x"]) for r in out]
    assert got == [
        (0, "europe", "west", 71.5, 34.0, 12.0),
        (1, "europe", "east", 71.5, None, None),
        (2, "atlantic", None, 66.0, -10.0, -24.0),
        (3, "africa", None, 38.0, -36.0, 52.0),
    ]


def test_poll_stamp_is_shared_by_a_batch(spark):
    df = spark.range(50).repartition(5)
    stamped = feed.stamp_batch(df)
    assert stamped.select("timestamp").distinct().count() == 1
    fixed = feed.stamp_batch(df, at=F.lit(WHEN))
    assert fixed.select("timestamp").distinct().first()[0] == "2026-03-02T12:00:00.000000"
