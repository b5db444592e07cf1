"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrack.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once and read it back, so that later steps neither recompute
    it nor depend on the executors that made it."""
    return _write(df, scratch_path(df.sparkSession, label))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Intermediate tables of one job, which can go once a later one replaces them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def store(self, df: DataFrame, label: str) -> DataFrame:
        self.paths[label] = scratch_path(self.spark, label)
        return _write(df, self.paths[label])

    def drop(self, *labels: str) -> None:
        """Remove tables that this object has written; nothing may read them afterwards."""
        for label in labels:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(label))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
