"""Scans of the landed tables.

A dataset folder holds one Parquet table per name, ``<folder>/<name>.parquet``
(a file, or a directory such as the hourly partitioned flight table written by
the ingest). Reads project and filter lazily so Catalyst can prune columns and
push predicates into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.schemas import FLIGHT_FIELDS, PARTITION_COLUMNS


def table_path(folder: str, name: str) -> str:
    """Path of a named table in a dataset folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named table of a dataset folder."""
    return spark.read.parquet(table_path(folder, name))


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Landed flight reports: 18 feed fields plus year/month/day/hour."""
    return read_table(spark, folder, "flights").select(*FLIGHT_FIELDS, *PARTITION_COLUMNS)


def read_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The airports lookup (all sends, as landed)."""
    return read_table(spark, folder, "airports")


def read_airlines(spark: SparkSession, folder: str) -> DataFrame:
    """The airlines lookup (all sends, as landed)."""
    return read_table(spark, folder, "airlines")


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone boxes with their match order."""
    return read_table(spark, folder, "zones")


def replace_table(df: DataFrame, path: str) -> None:
    """Put ``df`` in the place of the Parquet table at ``path``, if there is one.

    The rows are first written whole to a folder beside it, so a write that
    fails leaves the old table as it was. Two renames then switch the folders,
    and the first is taken back if the second fails. The old table stays beside
    the new one as ``<path>.before-<id>``; removing it is left to its owner.
    """
    path, attempt = path.rstrip("/"), uuid.uuid4().hex[:12]
    df.write.mode("errorifexists").parquet(f"{path}.new-{attempt}")
    spark = df.sparkSession
    at, new, old = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p)
                    for p in (path, f"{path}.new-{attempt}", f"{path}.before-{attempt}"))
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    had_table = fs.exists(at)
    if had_table and not fs.rename(at, old):
        raise OSError(f"cannot move the table at {path}; it was left as it is")
    moved = False
    try:
        moved = fs.rename(new, at)
    finally:
        if had_table and not moved:
            fs.rename(old, at)
    if not moved:
        raise OSError(f"cannot move the new table to {path}; the old one was put back")
    spark.catalog.refreshByPath(path)


def _hour_key_at_least(bound: dt.datetime) -> Column:
    """(year, month, day, hour) >= bound, as comparisons on partition columns only."""
    y, m, d, h = bound.year, bound.month, bound.day, bound.hour
    year, month, day, hour = (F.col(c) for c in PARTITION_COLUMNS)
    return ((year > y)
            | ((year == y) & ((month > m)
                              | ((month == m) & ((day > d)
                                                 | ((day == d) & (hour >= h)))))))


def _hour_key_before(bound: dt.datetime) -> Column:
    """(year, month, day, hour) < bound, as comparisons on partition columns only."""
    y, m, d, h = bound.year, bound.month, bound.day, bound.hour
    year, month, day, hour = (F.col(c) for c in PARTITION_COLUMNS)
    return ((year < y)
            | ((year == y) & ((month < m)
                              | ((month == m) & ((day < d)
                                                 | ((day == d) & (hour < h)))))))


def _whole_hour(value: dt.datetime | str) -> tuple[dt.datetime, bool]:
    """Parse a UTC hour bound; report whether it had a sub-hour remainder."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    floored = value.replace(minute=0, second=0, microsecond=0)
    return floored, floored != value


def hour_range_filter(from_hour: dt.datetime | str, to_hour: dt.datetime | str) -> Column:
    """Predicate selecting partitions whose UTC hour is in [from_hour, to_hour).

    It references only the partition columns and uses plain comparisons, so it
    shows up as ``PartitionFilters`` on a partitioned directory and as
    ``PushedFilters`` (row-group skipping) on a single file.
    """
    lo, lo_partial = _whole_hour(from_hour)
    hi, hi_partial = _whole_hour(to_hour)
    if lo_partial:
        lo = lo + dt.timedelta(hours=1)
    if hi_partial:
        hi = hi + dt.timedelta(hours=1)
    return _hour_key_at_least(lo) & _hour_key_before(hi)


def flights_in_hours(spark: SparkSession, folder: str,
                     from_hour: dt.datetime | str, to_hour: dt.datetime | str) -> DataFrame:
    """Landed flight reports of the processing hours [from_hour, to_hour)."""
    return read_flights(spark, folder).where(hour_range_filter(from_hour, to_hour))
