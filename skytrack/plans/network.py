"""The airport route network: importance, connected groups and reach from the hub.

Nodes are the codes seen as a report's origin or destination; the edge a->b
(a != b) weighs the distinct flights reported on that route. The edge list
is an aggregate of the reports (one row per route), so the iterative steps
work on routes, not on reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.functions.cleaning import null_sentinel
from skytrack.operators.graph import bfs_hops, connected_components, weighted_pagerank
from skytrack.sources.tables import read_flights


def route_graph(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes(node), edges(src, dst, weight)) of the route network."""
    rows = flights.select(null_sentinel("origin_airport_iata").alias("o"),
                          null_sentinel("destination_airport_iata").alias("d"),
                          null_sentinel("id").alias("id"))
    nodes = (rows.select(F.explode(F.array("o", "d")).alias("node"))
             .where(F.col("node").isNotNull()).distinct())
    edges = (rows.where(F.col("o").isNotNull() & F.col("d").isNotNull() & (F.col("o") != F.col("d")))
             .groupBy(F.col("o").alias("src"), F.col("d").alias("dst"))
             .agg(F.count_distinct("id").alias("weight"))
             .where(F.col("weight") > 0))
    return nodes, edges


def airport_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of airports over distinct flights per route."""
    nodes, edges = route_graph(read_flights(spark, folder))
    ranks = weighted_pagerank(nodes, edges)
    return ranks.select(F.col("node").alias("iata"), "rank")


def route_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of airports linked by any flown route (direction ignored)."""
    nodes, edges = route_graph(read_flights(spark, folder))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("iata"), "component", "size")


def busiest_departure_airport(flights: DataFrame) -> DataFrame:
    """One row: the code with the most distinct departing flights (ties: smallest code)."""
    rows = flights.select(null_sentinel("origin_airport_iata").alias("node"),
                          null_sentinel("id").alias("id")).where(F.col("node").isNotNull())
    deps = rows.groupBy("node").agg(F.count_distinct("id").alias("departures"))
    return deps.orderBy(F.desc("departures"), F.asc("node")).limit(1).select("node")


def hops_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Least number of flown routes from the busiest departure airport to each airport."""
    flights = read_flights(spark, folder)
    _, edges = route_graph(flights)
    hub_row = busiest_departure_airport(flights).first()
    if hub_row is None:
        return spark.createDataFrame([], "iata string, hops int, hub string")
    hub = spark.createDataFrame([(hub_row[0],)], "node string")
    hops = bfs_hops(edges, hub)
    return hops.select(F.col("node").alias("iata"), F.col("hops").cast("int").alias("hops"),
                       F.lit(hub_row[0]).cast("string").alias("hub"))
