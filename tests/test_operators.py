"""Operators without reference SQL, checked against brute-force versions on made-up rows."""

import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from skytrack.operators.graph import bfs_hops, connected_components, weighted_pagerank
from skytrack.operators.nearest import nearest_airport
from skytrack.operators.tracks import consecutive_pairs


def test_consecutive_pairs_equal_one_ordered_pass(spark):
    rng = random.Random(7)
    # Made-up tracks: one busy id spread over many buckets, a few small ids, one single point.
    rows = [("busy", t, rng.random()) for t in rng.sample(range(0, 50_000), 3000)]
    rows += [(f"f{i}", t, rng.random()) for i in range(20) for t in rng.sample(range(0, 9000), 15)]
    rows += [("lonely", 5, 0.5)]
    df = spark.createDataFrame(rows, "id string, time int, v double")
    got = consecutive_pairs(df, "id", ["time"], carry=["v"], bucket_seconds=600)
    w = Window.partitionBy("id").orderBy("time")
    want = (df.select("id", F.lag("time").over(w).alias("prev_time"), F.lag("v").over(w).alias("prev_v"),
                      "time", "v").where(F.col("prev_time").isNotNull()))
    cols = ["id", "prev_time", "prev_v", "time", "v"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def _numpy_pagerank(names, edges, d=0.85):
    idx = {k: i for i, k in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] = x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r2 = (1 - d) / n + d * (r @ p + r[out == 0].sum() / n)
        if np.abs(r2 - r).max() < 1e-15:
            return dict(zip(names, r2))
        r = r2
    return dict(zip(names, r))


def test_pagerank_matches_power_iteration(spark):
    # Made-up route graph with a dangling node (E) and an isolated node (F).
    edges = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("A", "C", 1), ("D", "C", 5), ("B", "E", 2)]
    names = list("ABCDEF")
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    e = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r["node"]: r["rank"] for r in weighted_pagerank(nodes, e).collect()}
    want = _numpy_pagerank(names, edges)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in names:
        assert math.isclose(got[k], want[k], rel_tol=1e-8)


def test_components_and_hops(spark):
    edges = [("A", "B", 1), ("B", "C", 1), ("D", "E", 1), ("C", "A", 1), ("X", "D", 1)]
    nodes = spark.createDataFrame([(n,) for n in "ABCDEXZ"], "node string")
    e = spark.createDataFrame(edges, "src string, dst string, weight long")
    comp = {r["node"]: r["component"] for r in connected_components(nodes, e).collect()}
    assert comp == {"A": "A", "B": "A", "C": "A", "D": "D", "E": "D", "X": "D", "Z": "Z"}
    hub = spark.createDataFrame([("A",)], "node string")
    hops = {r["node"]: r["hops"] for r in bfs_hops(e, hub).collect()}
    assert hops == {"A": 0, "B": 1, "C": 2}


def test_nearest_airport_matches_brute_force(spark):
    rng = random.Random(3)
    airports = [(f"A{i:03d}", rng.uniform(-60, 70), rng.uniform(-180, 180)) for i in range(300)]
    airports += [("TWIN", 10.0, 10.0), ("AAAA", 10.0, 10.0)]  # equal positions: smaller code wins
    points = [(f"p{i}", rng.uniform(-89, 89), rng.uniform(-180, 180)) for i in range(400)]
    points += [("near_twin", 10.0001, 10.0), ("pole", -89.9, 0.0), ("nulls", None, 3.0)]
    ap = spark.createDataFrame(airports, "iata string, latitude double, longitude double")
    pts = spark.createDataFrame(points, "id string, lat double, lon double")
    got = {r["id"]: (r["iata"], r["distance_km"]) for r in nearest_airport(pts, ap).collect()}

    def hav(a, b, c, d):
        h = (math.sin(math.radians(c - a) / 2) ** 2
             + math.cos(math.radians(a)) * math.cos(math.radians(c)) * math.sin(math.radians(d - b) / 2) ** 2)
        h = min(h, 1.0)
        return 6371.0 * 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h))

    assert "nulls" not in got
    for pid, lat, lon in points:
        if lat is None:
            continue
        best = min((hav(lat, lon, a_lat, a_lon), code) for code, a_lat, a_lon in airports)
        assert got[pid][0] == best[1], pid
        assert math.isclose(got[pid][1], best[0], rel_tol=1e-9, abs_tol=1e-9)
