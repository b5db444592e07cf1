"""Sentinel cleaning and strict number reading.

The feed writes a missing value as one of three exact texts. They are turned
into NULL with no trimming or case folding, so look-alikes such as ``"n/a"``
or ``" "`` survive as text (and then fail to read as numbers).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact texts the feed uses for a missing value.
SENTINELS = ("N/A", "NaN", "")

# A readable decimal: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sentinel(c: str | Column) -> Column:
    """True for the exact sentinel texts, false otherwise (NULL stays NULL)."""
    return _col(c).isin(*SENTINELS)


def null_sentinel(c: str | Column) -> Column:
    """The value, or NULL when it is one of the sentinel texts."""
    c = _col(c)
    return F.when(~c.isin(*SENTINELS) | c.isNull(), c)


def null_sentinels(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace sentinels by NULL in the given (default: all) string columns."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = set(string_cols if columns is None else columns) & string_cols
    return df.select([null_sentinel(f.name).alias(f.name) if f.name in targets
                      else F.col(f.name) for f in df.schema.fields])


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number."""
    return _col(c).rlike(DECIMAL_PATTERN)


def read_double(c: str | Column) -> Column:
    """Text read as a decimal number; any other text (or a sentinel) is NULL."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))


def read_int(c: str | Column) -> Column:
    """Text read as a decimal number truncated toward zero, NULL outside int range."""
    value = F.when(is_decimal_text(_col(c)), _col(c).try_cast("double"))
    # Truncating toward zero lands in int range exactly when the value lies
    # strictly between INT_MIN - 1 and INT_MAX + 1; test before converting.
    in_range = (value > INT_MIN - 1) & (value < INT_MAX + 1)
    truncated = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
    return F.when(in_range, truncated.cast("int"))


def reads_as_zero(c: str | Column) -> Column:
    """Airborne test: the text reads as the number 0."""
    return read_double(c) == 0


def reads_as_nonzero(c: str | Column) -> Column:
    """Grounded test: the text reads as a number other than 0."""
    return read_double(c) != 0
