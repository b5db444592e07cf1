"""Row-level views of the landed flight reports.

* ``clean_flights``        - typed copy: sentinels NULL, measures numeric
* ``latest_observation``   - one row per flight id: its most recent report
* ``distinct_observations``- exact repeats removed over the 18 feed fields
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.functions.cleaning import (null_sentinel, read_double, read_int,
                                         reads_as_nonzero, reads_as_zero)
from skytrack.schemas import (FLIGHT_DOUBLE_MEASURES, FLIGHT_FIELDS,
                              FLIGHT_INT_MEASURES, FLIGHT_TEXT_FIELDS,
                              PARTITION_COLUMNS)


def flight_fields_nulled(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 18 feed fields with sentinel texts as NULL (plus ``keep`` columns as they are)."""
    cols = [null_sentinel(c).alias(c) if c in FLIGHT_TEXT_FIELDS else F.col(c)
            for c in FLIGHT_FIELDS]
    return df.select(*cols, *(keep or []))


def clean_flights(flights: DataFrame) -> DataFrame:
    """Typed, cleaned flight reports, one row per input row.

    Text fields lose their sentinels; latitude/longitude become doubles and the
    other measures ints truncated toward zero (NULL when unreadable or out of
    int range); ``time`` widens to bigint; partition columns pass through.
    """
    cols = []
    for c in FLIGHT_FIELDS:
        if c in FLIGHT_DOUBLE_MEASURES:
            cols.append(read_double(c).alias(c))
        elif c in FLIGHT_INT_MEASURES:
            cols.append(read_int(c).alias(c))
        elif c == "time":
            cols.append(F.col(c).cast("bigint").alias(c))
        else:
            cols.append(null_sentinel(c).alias(c))
    return flights.select(*cols, *PARTITION_COLUMNS)


def is_airborne(on_ground: str | Column = "on_ground") -> Column:
    """on_ground reads as the number 0."""
    return reads_as_zero(on_ground)


def is_grounded(on_ground: str | Column = "on_ground") -> Column:
    """on_ground reads as a number other than 0."""
    return reads_as_nonzero(on_ground)


def latest_observation(flights: DataFrame) -> DataFrame:
    """Most recent report of every non-NULL flight id, sentinels as NULL.

    The greatest ``time`` wins (NULL lowest); equal times are decided by the
    other 17 fields compared in feed order as text, NULL lowest. That order is
    exactly Spark's struct ordering, so the pick is one ``max(struct)``
    aggregate: partial aggregation collapses each id's reports map-side, so a
    flight with a huge number of reports never lands whole in one task.
    """
    others = [c for c in FLIGHT_FIELDS if c not in ("id", "time")]
    nulled = flight_fields_nulled(flights).where(F.col("id").isNotNull())
    best = (nulled.groupBy("id")
            .agg(F.max(F.struct("time", *others)).alias("r")))
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in FLIGHT_FIELDS if c != "id"]) \
        .select(*FLIGHT_FIELDS)


def distinct_observations(flights: DataFrame) -> DataFrame:
    """One row per distinct combination of the 18 feed fields, values as stored."""
    return flights.select(*FLIGHT_FIELDS).distinct()
