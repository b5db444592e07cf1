"""Zone (continent) tagging: a range lookup of points in bounding boxes.

Feed rule: a point takes the zone of the holding box with the lowest
``zone_ord`` (ties: smallest zone name); edges are inclusive, a NULL corner or
coordinate holds nothing and longitudes never wrap.

Boxes are cut into the cells of a coarse grid, and one row per cell lists the
boxes that reach into it in match order. A point meets at most the one row of
its own cell, so rows are never multiplied and each is tested against the few
boxes near it. The join is an equality on the cell: Spark sends the cell table
to every task while it is small and shuffles beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.functions.geo import box_holds
from skytrack.schemas import ZONE_CORNERS

CELL_DEGREES = 10
# Coordinates beyond this count as on it when cells are chosen; boxes keep their true corners.
FARTHEST_DEGREES = 180


def feed_boxes(zones: DataFrame) -> DataFrame:
    """Distinct boxes in match order; repeated sends of the zone list collapse."""
    return zones.select("zone_ord", "zone", *ZONE_CORNERS).distinct()


def as_written_boxes(zones: DataFrame) -> DataFrame:
    """One box per zone, as the original dictionary-based lookup kept them.

    Keyed by zone, the last box of each zone (greatest ``zone_ord``) overwrote
    the earlier ones while the zone kept the position of its first entry.
    """
    best = zones.groupBy("zone").agg(
        F.min("zone_ord").alias("zone_ord"),
        F.max(F.struct("zone_ord", *ZONE_CORNERS)).alias("b"))
    return best.select("zone_ord", "zone", *[F.col(f"b.{c}").alias(c) for c in ZONE_CORNERS])


def grid_cell(coordinate: Column) -> Column:
    """Number of the grid row or column of a coordinate, NULL for NULL.

    It never falls while the coordinate grows, so a point inside a box has a
    cell between those of the box's corners, however far out they are.
    """
    far = FARTHEST_DEGREES
    near = F.when(coordinate > far, far).when(coordinate < -far, -far).otherwise(coordinate)
    return F.floor(near / CELL_DEGREES).cast("int")


def box_cells(boxes: DataFrame) -> DataFrame:
    """One row (cell_y, cell_x, boxes) per grid cell that a box reaches into, boxes in match order."""
    whole = boxes.where((F.col("br_y") <= F.col("tl_y")) & (F.col("tl_x") <= F.col("br_x")))
    rows = F.sequence(grid_cell(F.col("br_y")), grid_cell(F.col("tl_y")))
    columns = F.sequence(grid_cell(F.col("tl_x")), grid_cell(F.col("br_x")))
    return (whole.withColumn("cell_y", F.explode(rows)).withColumn("cell_x", F.explode(columns))
            .groupBy("cell_y", "cell_x")
            .agg(F.array_sort(F.collect_list(F.struct("zone_ord", "zone", *ZONE_CORNERS))).alias("boxes")))


def tag_points(df: DataFrame, lat: Column, lon: Column, boxes: DataFrame, out: str = "zone") -> DataFrame:
    """Add column ``out``: the zone of the first box (in ``zone_ord``, zone order) holding (lat, lon)."""
    cell_y, cell_x, near = (f"__{out}_{c}" for c in ("cell_y", "cell_x", "boxes"))
    keyed = df.withColumns({cell_y: grid_cell(lat), cell_x: grid_cell(lon)})
    cells = box_cells(boxes).toDF(cell_y, cell_x, near)
    holding = F.filter(F.col(near), lambda b: box_holds(lat, lon, *[b[c] for c in ZONE_CORNERS]))
    return (keyed.join(cells, [cell_y, cell_x], "left")
            .select(*[F.col(f"`{c}`") for c in df.columns if c != out], F.get(holding, 0)["zone"].alias(out)))


def tag_zone(df: DataFrame, lat: Column, lon: Column, zones: DataFrame,
             out: str = "zone") -> DataFrame:
    """Feed rule tagging of latitude/longitude doubles."""
    return tag_points(df, lat, lon, feed_boxes(zones), out)


def tag_zone_as_written(df: DataFrame, lat: Column, lon: Column, zones: DataFrame,
                        out: str = "zone") -> DataFrame:
    """The original analysis's tagging: one box per zone and the axes swapped.

    It tested latitude against the x (longitude) bounds and longitude against
    the y bounds, which is the feed rule applied to the swapped point.
    """
    return tag_points(df, lon, lat, as_written_boxes(zones), out)
