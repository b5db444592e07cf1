"""SQL functions for users who query the tables with ``spark.sql``.

``register_sql_functions`` defines session-scoped SQL UDFs whose bodies are
plain SQL, so Catalyst inlines and optimises them like any expression:

* ``great_circle_km(lat1, lon1, lat2, lon2)`` - untruncated km, h capped at 1
* ``route_km(lat1, lon1, lat2, lon2)``        - truncated to whole km
* ``zone_of(lat, lon)``                       - zone of the first box (by
  ``zone_ord``, then zone name) holding the point; points meet only the
  boxes of their own grid cell, listed in the view ``skytrack_zone_cells``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.operators.zones import CELL_DEGREES, FARTHEST_DEGREES, box_cells, feed_boxes

ZONE_VIEW = "skytrack_zone_cells"

_H = ("(pow(sin(radians(lat2 - lat1) / 2), 2) + cos(radians(lat1)) * cos(radians(lat2)) "
      "* pow(sin(radians(lon2 - lon1) / 2), 2))")
_HC = f"(CASE WHEN {_H} > 1 THEN 1.0D ELSE {_H} END)"
_KM = f"(6371.0D * 2 * atan2(sqrt({_HC}), sqrt(1 - {_HC})))"


def register_sql_functions(spark: SparkSession, zones: DataFrame) -> None:
    """Register the SQL functions and the zone box view in this session."""
    box_cells(feed_boxes(zones)).select("cell_y", "cell_x", F.inline("boxes")).createOrReplaceTempView(ZONE_VIEW)
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION great_circle_km("
              "lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) RETURNS DOUBLE "
              f"RETURN {_KM}")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION route_km("
              "lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) RETURNS INT "
              f"RETURN CAST(floor({_KM}) AS INT)")
    cell = {c: f"CAST(floor(CASE WHEN zone_of.{c} > {FARTHEST_DEGREES} THEN {FARTHEST_DEGREES} "
               f"WHEN zone_of.{c} < -{FARTHEST_DEGREES} THEN -{FARTHEST_DEGREES} ELSE zone_of.{c} END "
               f"/ {CELL_DEGREES}) AS INT)" for c in ("lat", "lon")}
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION zone_of(lat DOUBLE, lon DOUBLE) "
              "RETURNS STRING RETURN "
              f"SELECT min_by(zone, struct(zone_ord, zone)) FROM {ZONE_VIEW} "
              f"WHERE cell_y = {cell['lat']} AND cell_x = {cell['lon']} "
              "AND br_y <= zone_of.lat AND zone_of.lat <= tl_y "
              "AND tl_x <= zone_of.lon AND zone_of.lon <= br_x")
