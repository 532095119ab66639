"""Operators over the stored results table: current rows, merges, comparisons, report text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerwake.functions.formats import date_text, delta_text, timestamp_text
from tickerwake.operators.ordering import latest_per_key, with_position
from tickerwake.schemas import DELTA_COLUMNS, RESULTS, RESULTS_TICKER_WIDTH

RESULT_COLUMNS = [f.name for f in RESULTS.fields]
KEYS = ["author", "ticker"]


def _greatest_first(c: str) -> Column:
    # Descending with nulls last: greatest first, a null below every value.  Spark
    # already orders NaN above every number.
    return F.col(c).desc_nulls_last()


# Of several results of a key, the one with the greatest of these is current.
NEWEST_RESULT = ["computed_at", "first_mention_date", *DELTA_COLUMNS]


def latest_results(rows: DataFrame) -> DataFrame:
    """One row per ``(author, ticker)``, all columns kept: the latest written, ties by greatest values."""
    return latest_per_key(rows, KEYS, [_greatest_first(name) for name in NEWEST_RESULT])


def current_results(stored: DataFrame) -> DataFrame:
    """One row per ``(author, ticker)``: the latest written, ties by greatest values."""
    return latest_results(stored).select(*RESULT_COLUMNS, "computed_at")


def with_run_time(fresh: DataFrame, run_time: Column) -> DataFrame:
    """Fresh results stamped with ``computed_at``."""
    return fresh.select(*RESULT_COLUMNS, run_time.cast("timestamp").alias("computed_at"))


def _same(a: Column, b: Column) -> Column:
    # Equal within 1e-9 relative; null, NaN and infinities only equal themselves.
    special = a.isNull() | b.isNull() | F.isnan(a) | F.isnan(b) | (F.abs(a) == float("inf")) | (
        F.abs(b) == float("inf")
    )
    exact = a.eqNullSafe(b) | (F.isnan(a) & F.isnan(b))
    close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    return F.when(special, F.coalesce(exact, F.lit(False))).otherwise(close)


def stale_results(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Keys new in ``fresh``, gone from it, or changed; equal keys are omitted."""
    s = current_results(stored).alias("s")
    f = fresh.select(*RESULT_COLUMNS).alias("f")
    joined = s.join(f, [F.col(f"s.{k}") == F.col(f"f.{k}") for k in KEYS], "full_outer")
    same = F.col("s.first_mention_date").eqNullSafe(F.col("f.first_mention_date"))
    for d in DELTA_COLUMNS:
        same = same & _same(F.col(f"s.{d}"), F.col(f"f.{d}"))
    change = (
        F.when(F.col("s.author").isNull(), F.lit("new"))
        .when(F.col("f.author").isNull(), F.lit("gone"))
        .when(~same, F.lit("changed"))
    )
    return joined.select(
        F.coalesce(F.col("s.author"), F.col("f.author")).alias("author"),
        F.coalesce(F.col("s.ticker"), F.col("f.ticker")).alias("ticker"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def conform_to_width(results: DataFrame, width: int = RESULTS_TICKER_WIDTH) -> DataFrame:
    """Flag rows whose ticker fits the results table's declared width; values untouched."""
    return results.select(*RESULT_COLUMNS, (F.char_length("ticker") <= width).alias("accepted"))


def report_text(stored: DataFrame) -> DataFrame:
    """The results as report text: dates ``yyyy-MM-dd``, deltas with ten fixed decimals."""
    return stored.select(
        "author",
        "ticker",
        date_text("first_mention_date").alias("first_mention_date"),
        *[delta_text(d).alias(d) for d in DELTA_COLUMNS],
    )


def stringify(stored: DataFrame) -> DataFrame:
    """Every column of the stored results as text, ``computed_at`` with microseconds."""
    return stored.select(
        "author",
        "ticker",
        date_text("first_mention_date").alias("first_mention_date"),
        *[delta_text(d).alias(d) for d in DELTA_COLUMNS],
        timestamp_text(F.col("computed_at")).alias("computed_at"),
    )


def report_order(stored: DataFrame) -> list[Column]:
    """Report row order: author, ticker, date, write time if stored, then deltas.

    Nulls sort first; Spark sorts NaN above every number, so NaN comes last.
    """
    keys = ["author", "ticker", "first_mention_date"]
    if "computed_at" in stored.columns:
        keys.append("computed_at")
    return [F.col(c).asc_nulls_first() for c in keys + DELTA_COLUMNS]


def numbered_report(stored: DataFrame) -> DataFrame:
    """Report rows with ``line``, numbered in report order across all tasks."""
    placed = with_position(stored, report_order(stored), "line")
    return report_rows(placed, F.col("line").cast("int").alias("line"))


def report_rows(stored: DataFrame, *before: Column) -> DataFrame:
    """Stored results as report text, after the columns ``before``."""
    day = date_text("first_mention_date").alias("first_mention_date")
    return stored.select(*before, "author", "ticker", day, *[delta_text(d).alias(d) for d in DELTA_COLUMNS])
