"""Column functions: sentinels, number reading, great-circle distance, zone boxes."""

import random

import pytest
from pyspark.sql import functions as F

from skytrack.functions.cleaning import null_sentinel, read_double, read_int, reads_as_zero
from skytrack.functions.geo import haversine_km, route_km
from skytrack.functions.sql import register_sql_functions
from skytrack.operators import zones as zone_ops


def test_sentinels_become_null_but_look_alikes_stay(spark):
    df = spark.createDataFrame([(v,) for v in ["N/A", "NaN", "", "n/a", " ", "x", None]], "v string")
    got = [r[0] for r in df.select(null_sentinel("v")).collect()]
    assert got == [None, None, None, "n/a", " ", "x", None]


def test_reading_numbers(spark):
    rows = [("12.9",), ("-12.9",), ("7",), ("+3",), ("1e5",), (" 1",), ("n/a",), ("NaN",),
            ("2147483647.5",), ("2147483648",), ("-2147483648.9",), ("99999999999999999999",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(read_double("v"), read_int("v"), reads_as_zero("v")).collect()
    assert [r[0] for r in got][:5] == [12.9, -12.9, 7.0, 3.0, None]
    assert [r[1] for r in got] == [12, -12, 7, 3, None, None, None, None, 2147483647, None,
                                   -2147483648, None]
    zero = spark.createDataFrame([("0",), ("0.0",), ("-0",), ("1",), ("N/A",)], "v string")
    assert [r[0] for r in zero.select(reads_as_zero("v")).collect()] == [True, True, True, False, None]


@pytest.mark.parametrize("lat1,lon1,lat2,lon2,km", [
    (0, 0, 0, 0, 0), (0, 0, 0, 1, 111), (0, 0, 0, 90, 10007), (0, 0, 0, 180, 20015),
    (0, 0, 0, 5, 555), (0, 179, 0, -179, 222),
])
def test_route_km_truncates(spark, lat1, lon1, lat2, lon2, km):
    df = spark.createDataFrame([(float(lat1), float(lon1), float(lat2), float(lon2))],
                               "a double, b double, c double, d double")
    assert df.select(route_km("a", "b", "c", "d")).first()[0] == km


def test_distance_null_and_symmetric(spark):
    df = spark.createDataFrame([(None, 0.0, 10.0, 10.0), (12.5, -40.0, -33.0, 151.0)],
                               "a double, b double, c double, d double")
    got = df.select(route_km("a", "b", "c", "d"), route_km("c", "d", "a", "b"),
                    haversine_km("a", "b", "c", "d")).collect()
    assert got[0][0] is None and got[0][2] is None
    assert got[1][0] == got[1][1] and 0 <= got[1][0] <= 20015


ZONES = [  # made-up boxes: (zone_ord, zone, subzone, tl_y, tl_x, br_y, br_x)
    (0, "europe", "west", 72.0, -15.0, 35.0, 15.0),
    (1, "europe", "east", 72.0, 15.0, 35.0, 45.0),
    (2, "northamerica", "north", 75.0, -170.0, 45.0, -50.0),
    (3, "northamerica", "south", 45.0, -130.0, 10.0, -60.0),
    (5, "africa", None, 38.0, -20.0, -36.0, 52.0),
    (6, "asia", None, 78.0, 40.0, -5.0, 180.0),
    (7, "pacific", None, 60.0, 150.0, 5.0, None),
    (1, "europe", "east", 72.0, 15.0, 35.0, 45.0),
]


def _zones(spark):
    return spark.createDataFrame(
        ZONES, "zone_ord int, zone string, subzone string, tl_y double, tl_x double, br_y double, br_x double")


POINTS = [((72.0, -15.0), "europe"), ((50.0, 15.0), "europe"), ((36.0, 10.0), "europe"),
          ((40.0, 42.0), "europe"), ((60.0, -100.0), "northamerica"),
          ((40.0, -100.0), "northamerica"), ((0.0, -150.0), None), ((None, 0.0), None),
          ((50.0, 170.0), "asia")]


def test_zone_tagging_first_box_wins(spark):
    pts = spark.createDataFrame([(i, p[0], p[1]) for i, (p, _) in enumerate(POINTS)],
                                "i int, lat double, lon double")
    tagged = zone_ops.tag_zone(pts, F.col("lat"), F.col("lon"), _zones(spark))
    got = {r["i"]: r["zone"] for r in tagged.collect()}
    assert tagged.count() == len(POINTS)
    assert got == {i: z for i, (_, z) in enumerate(POINTS)}


@pytest.mark.parametrize("more", [0, 300])
def test_zone_tagging_equals_testing_every_box(spark, more):
    # Made-up boxes: a few wide ones, one without end, and many small ones.
    rng = random.Random(7)
    boxes = [(900, "everywhere", None, 1e12, -1e12, -1e12, 1e12), (5, "north", None, 90.0, -180.0, 60.0, 180.0),
             (6, "upside down", None, -50.0, 0.0, 50.0, 10.0), (7, "line", None, 20.0, 30.0, 20.0, 60.0)]
    for i in range(more):
        y, x = rng.uniform(-90, 80), rng.uniform(-180, 170)
        boxes.append((10 + i % 100, f"z{i}", None, y + rng.uniform(0, 25), x, y, x + rng.uniform(0, 40)))
    points = [(rng.uniform(-95, 95), rng.uniform(-200, 200)) for _ in range(500)]
    points += [(20.0, 30.0), (20.0, 60.0), (90.0, 180.0), (-90.0, -180.0), (1e9, -1e9), (0.0, 180.0), (2e12, 0.0)]
    want = {}
    for i, (lat, lon) in enumerate(points):
        held = [b[:2] for b in boxes if b[5] <= lat <= b[3] and b[4] <= lon <= b[6]]
        want[i] = min(held)[1] if held else None
    zones = spark.createDataFrame(boxes, _zones(spark).schema)
    pts = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "i int, lat double, lon double")
    tagged = zone_ops.tag_zone(pts, F.col("lat"), F.col("lon"), zones)
    assert {r["i"]: r["zone"] for r in tagged.collect()} == want
    register_sql_functions(spark, zones)
    pts.createOrReplaceTempView("made_up_points")
    assert {r["i"]: r["z"] for r in spark.sql("SELECT i, zone_of(lat, lon) AS z FROM made_up_points").collect()} == want


def test_as_written_tagging_swaps_axes_and_keeps_last_box(spark):
    # As written, latitude is tested against x bounds and longitude against y bounds,
    # and each zone keeps only its last box.
    pts = spark.createDataFrame([(0, 20.0, 60.0), (1, 60.0, 20.0), (2, -100.0, 40.0)],
                                "i int, lat double, lon double")
    tagged = zone_ops.tag_zone_as_written(pts, F.col("lat"), F.col("lon"), _zones(spark))
    got = {r["i"]: r["zone"] for r in tagged.collect()}
    assert got == {0: "europe", 1: "asia", 2: "northamerica"}


def test_sql_functions(spark):
    register_sql_functions(spark, _zones(spark))
    pts = spark.createDataFrame([(i, p[0], p[1]) for i, (p, _) in enumerate(POINTS)],
                                "i int, lat double, lon double")
    pts.createOrReplaceTempView("made_up_points")
    got = {r["i"]: r["z"] for r in spark.sql("SELECT i, zone_of(lat, lon) AS z FROM made_up_points").collect()}
    assert got == {i: z for i, (_, z) in enumerate(POINTS)}
    row = spark.sql("SELECT route_km(0D, 0D, 0D, 5D) AS a, route_km(0D, 179D, 0D, -179D) AS b, "
                    "route_km(NULL, 0D, 0D, 1D) AS c").first()
    assert (row["a"], row["b"], row["c"]) == (555, 222, None)
