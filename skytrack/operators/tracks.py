"""Per-flight sequences: consecutive pairs of points in time order.

A window over each flight id would put every report of an id into one task,
so one very busy id would stall the stage. Pairs are instead found in two
bounded steps:

1. a window over (id, time bucket) pairs each point with its predecessor in
   the same bucket;
2. the same window marks each bucket's first and last point, and a window
   over only those edge rows pairs a bucket's first point with the previous
   non-empty bucket's last point.

Step 2 holds at most two rows per bucket, so its size grows with the time
span of an id, not with its report count. The union of both steps is exactly the list of
consecutive pairs of a single ordered pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def consecutive_pairs(points: DataFrame, key: str, order: Sequence[str],
                      carry: Sequence[str] = (), time_col: str = "time",
                      bucket_seconds: int = BUCKET_SECONDS, distinct: bool = False) -> DataFrame:
    """Consecutive pairs per ``key`` ordered by ``order`` (non-NULL, distinct per key).

    Output columns: ``key``, ``prev_<c>`` and ``<c>`` for every column of
    ``order`` followed by ``carry``. With ``distinct`` the points are
    de-duplicated first. Points are hash-partitioned once by (key, bucket);
    the de-duplication and the in-bucket window reuse that partitioning, so
    the rows cross the network once; only the bucket edge rows move again.
    """
    cols = list(order) + [c for c in carry if c not in order]
    bucket = "__bucket"
    df = (points.select(key, *cols)
          .withColumn(bucket, F.floor(F.col(time_col) / F.lit(bucket_seconds)))
          .repartition(key, bucket))
    if distinct:
        df = df.distinct()

    in_bucket = Window.partitionBy(key, bucket).orderBy(*order)
    marked = df.select(key, bucket, *cols,
                       *[F.lag(c).over(in_bucket).alias(f"prev_{c}") for c in cols],
                       F.row_number().over(in_bucket).alias("__rn"),
                       F.lead(order[0]).over(in_bucket).isNull().alias("__last"))
    within = (marked.where(F.col("__rn") > 1)
              .select(key, *[f"prev_{c}" for c in cols], *cols))

    # A bucket's first and last points (one row when they coincide) are the
    # only rows that pair across buckets; ordered by (bucket, position), the
    # row before a bucket's first point is the previous bucket's last point.
    edges = marked.where((F.col("__rn") == 1) | F.col("__last"))
    across_w = Window.partitionBy(key).orderBy(bucket, "__rn")
    across = (edges.select(key, "__rn", *cols,
                           *[F.lag(c).over(across_w).alias(f"prev_{c}") for c in cols],
                           F.lag(bucket).over(across_w).alias("__prev_bucket"), bucket)
              .where((F.col("__rn") == 1) & F.col("__prev_bucket").isNotNull())
              .select(key, *[f"prev_{c}" for c in cols], *cols))
    return within.unionByName(across)
