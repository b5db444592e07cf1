"""Jobs over the landed flight table: typed copy, current state, repeats, hour ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skytrack.operators import observations
from skytrack.schemas import PARTITION_COLUMNS
from skytrack.sources.tables import flights_in_hours as _flights_in_hours
from skytrack.sources.tables import read_flights


def clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, cleaned copy of the landed reports (one row per input row)."""
    return observations.clean_flights(read_flights(spark, folder))


def write_clean_flights(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write the typed table partitioned like its input and return it as read back.

    ``out_path`` must not exist yet; nothing already there is replaced.
    """
    clean = observations.clean_flights(read_flights(spark, folder))
    (clean.write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS)
     .parquet(out_path))
    return spark.read.parquet(out_path)


def latest_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every flight: its most recent report."""
    return observations.latest_observation(read_flights(spark, folder))


def distinct_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Landed reports with exact repeats (replayed batches) removed."""
    return observations.distinct_observations(read_flights(spark, folder))


def flights_in_hours(spark: SparkSession, folder: str,
                     from_hour: dt.datetime | str, to_hour: dt.datetime | str) -> DataFrame:
    """Reports landed in the processing hours [from_hour, to_hour), read by partition."""
    return _flights_in_hours(spark, folder, from_hour, to_hour)
