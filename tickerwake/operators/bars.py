"""Price-bar operators: endpoints, relative change, ordering, quality counts.

A ticker's daily bars are bounded by the trading calendar, but repeated rows
are not, so every per-ticker computation first folds rows to one per
``(ticker, bar_ts)`` with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerwake.functions.prices import price_tuple, relative_change
from tickerwake.operators.ordering import with_position_within
from tickerwake.schemas import DELTA_COLUMNS, PRICE_COLUMNS


def daily_extremes(bars: DataFrame) -> DataFrame:
    """One row per ``(ticker, bar_ts)``: least and greatest price tuple (nulls lowest).

    The least tuple is the bar an "earliest bar" picks and the greatest the one a
    "latest bar" picks when several rows share a time.  ``max_high`` and
    ``min_low`` are the extreme non-null prices of the day.
    """
    return bars.groupBy("ticker", "bar_ts").agg(
        F.min(price_tuple()).alias("lo"),
        F.max(price_tuple()).alias("hi"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
    )


def price_endpoints(bars: DataFrame) -> DataFrame:
    """Each ticker's earliest and latest bar: ``first_*`` and ``last_*`` columns."""
    daily = daily_extremes(bars)
    ends = daily.groupBy("ticker").agg(
        F.min(F.struct(F.col("bar_ts"), F.col("lo"))).alias("_first"),
        F.max(F.struct(F.col("bar_ts"), F.col("hi"))).alias("_last"),
    )
    cols = [F.col("ticker")]
    for side, field, tup in (("first", "_first", "lo"), ("last", "_last", "hi")):
        cols.append(F.col(f"{field}.bar_ts").alias(f"{side}_bar_ts"))
        cols += [F.col(f"{field}.{tup}.{p}").alias(f"{side}_{p}") for p in PRICE_COLUMNS]
    return ends.select(*cols)


def relative_changes(bars: DataFrame) -> DataFrame:
    """Per ticker, ``(latest - earliest) / earliest`` of high, low, close and open."""
    ends = price_endpoints(bars)
    return ends.select(
        "ticker",
        *[
            relative_change(F.col(f"last_{d.split('_')[0]}"), F.col(f"first_{d.split('_')[0]}")).alias(d)
            for d in DELTA_COLUMNS
        ],
    )


def sort_bars_desc(bars: DataFrame) -> DataFrame:
    """Every bar row with ``pos``: its place in its ticker, latest first, ties by prices descending."""
    order = [F.col("bar_ts").desc()] + [F.col(p).desc_nulls_last() for p in PRICE_COLUMNS]
    placed = with_position_within(bars, ["ticker"], order, "pos")
    return placed.select("ticker", "bar_ts", *PRICE_COLUMNS, F.col("pos").cast("int"))


def bar_quality(bars: DataFrame) -> DataFrame:
    """Per ticker: rows, days, exact repeats, conflicting days, null-price and zero-price rows."""
    any_null = F.greatest(*[F.col(p).isNull().cast("int") for p in PRICE_COLUMNS]) == 1
    any_zero = F.coalesce(F.greatest(*[(F.col(p) == 0).cast("int") for p in PRICE_COLUMNS]), F.lit(0)) == 1
    tuples = bars.groupBy("ticker", "bar_ts", *PRICE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(any_null.cast("int")).alias("_null"),
        F.max(any_zero.cast("int")).alias("_zero"),
    )
    days = tuples.groupBy("ticker", "bar_ts").agg(
        F.sum("_copies").alias("_rows"),
        F.sum(F.col("_copies") - 1).alias("_repeats"),
        F.count(F.lit(1)).alias("_tuples"),
        F.sum(F.col("_copies") * F.col("_null")).alias("_null_rows"),
        F.sum(F.col("_copies") * F.col("_zero")).alias("_zero_rows"),
    )
    return days.groupBy("ticker").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("_repeats").alias("n_exact_repeats"),
        F.count_if(F.col("_tuples") >= 2).alias("n_conflict_days"),
        F.sum("_null_rows").alias("n_null_rows"),
        F.sum("_zero_rows").alias("n_zero_rows"),
        F.min("bar_ts").alias("first_bar_ts"),
        F.max("bar_ts").alias("last_bar_ts"),
    )


def union_price_history(table_bars: DataFrame, response_bars: DataFrame) -> DataFrame:
    """All bar rows of both sources with a ``source`` label, duplicates kept."""
    cols = ["ticker", "bar_ts", *PRICE_COLUMNS]
    return table_bars.select(*cols, F.lit("table").alias("source")).unionByName(
        response_bars.select(*cols, F.lit("response").alias("source"))
    )


# Relative gap between the two feeds' closes above which a day is flagged.
FEED_TOLERANCE = 0.05


def feed_divergence(table_bars: DataFrame, response_bars: DataFrame, tolerance: float = FEED_TOLERANCE) -> DataFrame:
    """Days both feeds price: the table close (least tuple of the day, as a base bar would be
    chosen), the response close, their relative gap, and whether it exceeds ``tolerance``.

    A missing close on either side, or a zero table close, counts as diverging.
    Both sides hold one row per ``(ticker, bar_ts)``, so the join never multiplies rows.
    """
    table = daily_extremes(table_bars).select("ticker", "bar_ts", F.col("lo.close").alias("table_close"))
    response = response_bars.select("ticker", "bar_ts", F.col("close").alias("response_close"))
    joined = table.join(response, ["ticker", "bar_ts"])
    gap = F.abs(F.col("response_close") - F.col("table_close")) / F.abs(F.col("table_close"))
    rel = F.when(F.col("table_close") != 0, gap)
    return joined.select(
        "ticker",
        "bar_ts",
        "table_close",
        "response_close",
        rel.alias("rel_gap"),
        F.coalesce(rel > tolerance, F.lit(True)).alias("diverges"),
    )
