"""Price arithmetic: bar ordering tuples and relative change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerwake.schemas import PRICE_COLUMNS


def price_tuple(prefix: str = "") -> Column:
    """``struct(open, high, low, close)``: the tie-break of bars stamped at the same time.

    Struct comparison in Spark puts a null field below any value, which is the
    "nulls lowest" rule for choosing the earliest and latest bar.
    """
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in PRICE_COLUMNS])


def bar_key() -> Column:
    """``struct(bar_ts, open, high, low, close)``: total order of bars, least is earliest."""
    return F.struct(F.col("bar_ts"), *[F.col(c) for c in PRICE_COLUMNS])


def relative_change(latest: Column, earliest: Column) -> Column:
    """``(latest - earliest) / earliest``, unrounded; null when either is null or the base is 0."""
    return F.when(earliest != 0, (latest - earliest) / earliest)
