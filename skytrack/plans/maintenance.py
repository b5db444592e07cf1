"""Maintenance of the landed flight table: compaction, re-partitioning, state merges.

Plain Parquet folders have no transaction log, so a rewrite never edits the
files a reader may be listing: it writes a complete new copy and then moves
the pointers. For a catalog table each partition is switched with
``ALTER TABLE ... PARTITION ... SET LOCATION`` (a reader sees a partition's old
or new files, never a mix); for a path the caller switches to the returned
location. A failed rewrite leaves the old files untouched, and a partition that
gained files during the rewrite keeps its own until the next run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.functions.timecols import utc_calendar_parts
from skytrack.schemas import FLIGHT_FIELDS, PARTITION_COLUMNS
from skytrack.session import scratch_path
from skytrack.sources.tables import read_flights
from skytrack.streaming.live import merge_latest, read_state, write_state

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Folder name that Spark gives to a NULL partition value.
MISSING_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _table_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a table path (one namenode summary call)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hpath).getLength()


def compacted(df: DataFrame, bytes_per_row: float, target_bytes: int = TARGET_FILE_BYTES,
              partition_columns: list[str] = PARTITION_COLUMNS) -> DataFrame:
    """Rows arranged so that each partition is written as files near ``target_bytes``.

    Rows of a partition are spread over ceil(partition bytes / target) file
    slots by a hash of the row; repartitioning on (partition, slot) sends
    each slot to one task, which writes it as one file. Per-partition row
    counts are a small aggregate (one row per partition) joined back.
    """
    per_row = max(bytes_per_row, 1.0)
    counts = df.groupBy(*partition_columns).agg(F.count(F.lit(1)).alias("__rows"))
    slots = counts.select(*[F.col(c).alias(f"__p_{c}") for c in partition_columns], F.greatest(
        F.lit(1), F.ceil(F.col("__rows") * per_row / target_bytes)).cast("int").alias("__slots"))
    on = [F.col(c).eqNullSafe(F.col(f"__p_{c}")) for c in partition_columns]
    # One row per partition of the table: bounded by its folders, not by its rows.
    keyed = df.join(F.broadcast(slots), on).drop(*[f"__p_{c}" for c in partition_columns])
    slot = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("__slots"))
    return (keyed.withColumn("__slot", slot)
            .repartition(*[F.col(c) for c in partition_columns], F.col("__slot"))
            .drop("__slots", "__slot"))


def compact_table(spark: SparkSession, source_path: str, target_path: str,
                  target_bytes: int = TARGET_FILE_BYTES, table_name: str | None = None) -> DataFrame:
    """Rewrite a partitioned table into ``target_path`` with files near ``target_bytes``.

    The copy is checked to hold the same number of rows before a catalog
    table (``table_name``) is pointed at it. Returns the new table.
    """
    df = spark.read.parquet(source_path)
    files = set(df.inputFiles())
    rows = df.count()
    per_row = _table_bytes(spark, source_path) / rows if rows else 1.0
    (compacted(df, per_row, target_bytes).write.mode("errorifexists")
     .partitionBy(*PARTITION_COLUMNS).parquet(target_path))
    new = spark.read.parquet(target_path)
    if new.count() != rows:
        raise RuntimeError(f"compaction of {source_path} lost rows; table left unchanged")
    if table_name:
        switch_partitions(spark, table_name, source_path, files, target_path)
    return new


def _files_by_partition(files: set[str]) -> dict[str, set[str]]:
    """File names by partition folder, such as ``year=2026/month=3/day=2/hour=1``."""
    found: dict[str, set[str]] = {}
    for name in files:
        parts = name.split("/")[-len(PARTITION_COLUMNS) - 1:]
        found.setdefault("/".join(parts[:-1]), set()).add(parts[-1])
    return found


def _partition_spec(partition: str) -> str:
    """SQL form of a partition folder; the folder of missing values is NULL."""
    values = (part.split("=", 1) for part in partition.split("/"))
    return ", ".join(f"{k}={'NULL' if v == MISSING_PARTITION_VALUE else v}" for k, v in values)


def switch_partitions(spark: SparkSession, table_name: str, source_path: str, files: set[str],
                      new_root: str) -> list[str]:
    """Point the partitions of a catalog table at their rewritten folders under ``new_root``.

    ``files`` are the source files that were rewritten. A partition whose
    folder holds any other set of files by now has gained rows since; it is
    left where it is. The folders are listed again after the switch, and a
    partition that gained a file in between is pointed back. The table's own
    location stays, so a running ingest goes on adding partitions there; it
    writes to the current hour only, and later runs find its files. Each switch
    is one metastore update: a reader sees a partition's old files or its new
    ones, never a mix. Returns the partitions that were switched.
    """
    rewritten = _files_by_partition(files)

    def unchanged() -> set[str]:
        now = _files_by_partition(set(spark.read.parquet(source_path).inputFiles()))
        return {partition for partition, names in rewritten.items() if now.get(partition) == names}

    def point(partition: str, root: str) -> None:
        spark.sql(f"ALTER TABLE {table_name} PARTITION ({_partition_spec(partition)}) "
                  f"SET LOCATION '{root.rstrip('/')}/{partition}'")

    known = {row[0] for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()}
    switched = sorted(unchanged() & known)
    for partition in switched:
        point(partition, new_root)
    late = set(switched) - unchanged()
    for partition in late:
        point(partition, source_path)
    spark.catalog.refreshTable(table_name)
    return [partition for partition in switched if partition not in late]


def compact_flight_files(spark: SparkSession, folder: str,
                         target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the folder's landed flight table into a new copy and return it."""
    source = f"{folder.rstrip('/')}/flights.parquet"
    return compact_table(spark, source, scratch_path(spark, "compacted") + "/flights",
                         target_bytes)


def by_report_time(flights: DataFrame) -> DataFrame:
    """The 18 report fields with year/month/day/hour of the report's own UTC time."""
    return flights.select(*FLIGHT_FIELDS, *utc_calendar_parts("time"))


def repartition_by_report_time(spark: SparkSession, folder: str) -> DataFrame:
    """The landed reports re-keyed to the hour of their report time."""
    return by_report_time(read_flights(spark, folder))


def write_by_report_time(spark: SparkSession, folder: str, target_path: str) -> DataFrame:
    """Write the reports partitioned by report-time year/month/day/hour; return the new table.

    Rows are first clustered by their target partition so each task writes
    few files per hour.
    """
    rows = by_report_time(read_flights(spark, folder))
    (rows.repartition(*PARTITION_COLUMNS).write.mode("errorifexists")
     .partitionBy(*PARTITION_COLUMNS).parquet(target_path))
    return spark.read.parquet(target_path)


def _day_key(year="year", month="month", day="day"):
    return F.col(year) * 10000 + F.col(month) * 100 + F.col(day)


def merge_positions_by_day(spark: SparkSession, flights: DataFrame, state_root: str,
                           split_day: dt.date) -> DataFrame:
    """Build the position state from reports landed before ``split_day``, then upsert the rest.

    Version 0 holds the latest report per flight of the early rows; version 1
    is the merge of the later rows into it. Returns the merged state.
    """
    split = split_day.year * 10000 + split_day.month * 100 + split_day.day
    early = flights.where(_day_key() < split)
    late = flights.where(_day_key() >= split)
    write_state(merge_latest(None, early), state_root, 0)
    write_state(merge_latest(read_state(spark, state_root, before=1), late), state_root, 1)
    return read_state(spark, state_root)


def merge_current_positions(spark: SparkSession, folder: str, split_day: dt.date | str) -> DataFrame:
    """Position state after merging the reports landed from ``split_day`` into the earlier state."""
    if isinstance(split_day, str):
        split_day = dt.date.fromisoformat(split_day)
    return merge_positions_by_day(spark, read_flights(spark, folder),
                                  scratch_path(spark, "positions"), split_day)
