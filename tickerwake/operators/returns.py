"""Returns since the first mention.

The base bar of a mention is the first bar on or after 00:00 UTC of its day and
the end bar is the ticker's latest bar.  Joining every mention to every later
bar would multiply authors by bars, so the lookup is done once per distinct
``(ticker, day)``: those days and the folded daily bars of the ticker go
through one running window ordered latest first, which carries the nearest
later bar, the latest bar and the running price extremes to each day.  A
ticker's rows in that window are bounded by the calendar, not by the data
volume.  Mentions then join the small lookup on ``(ticker, day)``; Spark's
adaptive execution picks broadcast or shuffle from the measured size and
splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerwake.functions.prices import relative_change
from tickerwake.functions.times import utc_midnight
from tickerwake.operators.bars import daily_extremes
from tickerwake.schemas import DELTA_COLUMNS, PRICE_COLUMNS

MENTION_KEYS = ["author", "ticker", "first_mention_date"]


def bars_from_day(bars: DataFrame, days: DataFrame) -> DataFrame:
    """For each ``(ticker, first_mention_date)`` of ``days`` with a bar on or after it.

    Columns: ``ticker, first_mention_date``, ``base`` (earliest such bar: least
    time, ties by least price tuple), ``latest`` (greatest time, ties by greatest
    tuple), ``max_high`` and ``min_low`` over those bars.
    """
    mentioned = bars.join(days.select("ticker").distinct(), "ticker", "left_semi")
    daily = daily_extremes(mentioned).select(
        "ticker",
        F.col("bar_ts").alias("_at"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("date").alias("first_mention_date"),
        F.struct(F.col("bar_ts"), F.col("lo").alias("prices")).alias("_lo"),
        F.struct(F.col("bar_ts"), F.col("hi").alias("prices")).alias("_hi"),
        "max_high",
        "min_low",
    )
    wanted = days.select("ticker", "first_mention_date").distinct().select(
        "ticker",
        utc_midnight("first_mention_date").alias("_at"),
        F.lit(0).alias("_kind"),
        "first_mention_date",
        F.lit(None).cast(daily.schema["_lo"].dataType).alias("_lo"),
        F.lit(None).cast(daily.schema["_hi"].dataType).alias("_hi"),
        F.lit(None).cast("double").alias("max_high"),
        F.lit(None).cast("double").alias("min_low"),
    )
    # Latest first; at an equal time the bar row precedes the day row, so a bar
    # stamped exactly at 00:00 UTC of the day counts as on or after it.
    w = (
        Window.partitionBy("ticker")
        .orderBy(F.col("_at").desc(), F.col("_kind").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    looked = daily.unionByName(wanted).select(
        "ticker",
        "_kind",
        "first_mention_date",
        F.last("_lo", ignorenulls=True).over(w).alias("base"),
        F.first("_hi", ignorenulls=True).over(w).alias("latest"),
        F.max("max_high").over(w).alias("max_high"),
        F.min("min_low").over(w).alias("min_low"),
    )
    return looked.where((F.col("_kind") == 0) & F.col("base").isNotNull()).drop("_kind")


def returns_since_mention(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Four returns per mention from its base bar to the ticker's latest bar.

    ``mentions`` needs ``author, ticker, first_mention_date``; mentions without a
    bar on or after their day give no row.
    """
    lookup = bars_from_day(bars, mentions)
    joined = mentions.select(*MENTION_KEYS).join(lookup, ["ticker", "first_mention_date"])
    deltas = [
        relative_change(F.col(f"latest.prices.{d.split('_')[0]}"), F.col(f"base.prices.{d.split('_')[0]}")).alias(d)
        for d in DELTA_COLUMNS
    ]
    return joined.select(*MENTION_KEYS, *deltas)


def unpriced_mentions(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Mentions whose ticker has no bar on or after the mention day."""
    lookup = bars_from_day(bars, mentions).select("ticker", "first_mention_date")
    unpriced = mentions.select(*MENTION_KEYS).join(lookup, ["ticker", "first_mention_date"], "left_anti")
    return unpriced.select(*MENTION_KEYS)


def _with_bars_since(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Each row of ``mentions`` with every bar row of its ticker from the mention day on.

    The result is mentions times bars, so whatever else a mention needs belongs
    in ``mentions``: a later join would move the whole product.  The merge join
    goes through the bars of one ticker after another and puts all mentions
    beside each, so equal values follow each other and take little room in files.
    """
    since = bars["bar_ts"] >= utc_midnight(mentions["first_mention_date"])
    joined = bars.hint("merge").join(mentions, (bars["ticker"] == mentions["ticker"]) & since)
    return joined.drop(bars["ticker"])


def bars_since_mention(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Each mention paired with every bar row of its ticker from the mention day on; repeated bar rows give repeated rows."""
    joined = _with_bars_since(mentions.select(*MENTION_KEYS), bars.select("ticker", "bar_ts", *PRICE_COLUMNS))
    return joined.select(*MENTION_KEYS, "bar_ts", *PRICE_COLUMNS)


def return_series(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """``author, ticker, bar_ts, close_return`` for every bar row since each mention."""
    base = bars_from_day(bars, mentions).select("ticker", "first_mention_date", F.col("base.prices.close").alias("_base_close"))
    based = mentions.select(*MENTION_KEYS).join(base, ["ticker", "first_mention_date"])
    path = _with_bars_since(based, bars.select("ticker", "bar_ts", "close"))
    return path.select(
        "author", "ticker", "bar_ts", relative_change(F.col("close"), F.col("_base_close")).alias("close_return")
    )


def max_excursion(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Best run-up (greatest high) and worst drawdown (least low) since each mention, from the base open."""
    lookup = bars_from_day(bars, mentions)
    joined = mentions.select(*MENTION_KEYS).join(lookup, ["ticker", "first_mention_date"])
    base_open = F.col("base.prices.open")
    return joined.select(
        *MENTION_KEYS,
        relative_change(F.col("max_high"), base_open).alias("max_runup"),
        relative_change(F.col("min_low"), base_open).alias("max_drawdown"),
    )


# Trading-bar horizons of the horizon returns.
HORIZONS = (5, 20, 60)


def returns_at_horizons(mentions: DataFrame, bars: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Close return from each mention's base bar to the bar ``n`` trading bars later.

    Bars are folded to one per ``(ticker, bar_ts)`` (the least price tuple, as
    for the base bar) and numbered within their ticker; that numbering is
    bounded by the calendar.  Each ``(ticker, day)`` looks up its horizon bars
    with one equi-join on ``(ticker, number)``.  A horizon past the last bar
    gives null.
    """
    daily = daily_extremes(bars).select("ticker", "bar_ts", F.col("lo.close").alias("close"))
    numbered = daily.withColumn("_n", F.row_number().over(Window.partitionBy("ticker").orderBy("bar_ts")))
    lookup = bars_from_day(bars, mentions).select(
        "ticker", "first_mention_date", F.col("base.bar_ts").alias("bar_ts"), F.col("base.prices.close").alias("_base")
    )
    based = lookup.join(numbered.select("ticker", "bar_ts", F.col("_n").alias("_base_n")), ["ticker", "bar_ts"])
    wanted = based.select(
        "ticker", "first_mention_date", "_base", F.explode(F.array(*[F.lit(h) for h in horizons])).alias("_h"),
        "_base_n",
    ).withColumn("_n", F.col("_base_n") + F.col("_h"))
    reached = wanted.join(numbered.select("ticker", "_n", "close"), ["ticker", "_n"], "left")
    per_day = reached.groupBy("ticker", "first_mention_date").agg(
        *[
            F.max(F.when(F.col("_h") == h, relative_change(F.col("close"), F.col("_base")))).alias(f"close_return_{h}")
            for h in horizons
        ]
    )
    return mentions.select(*MENTION_KEYS).join(per_day, ["ticker", "first_mention_date"]).select(
        *MENTION_KEYS, *[f"close_return_{h}" for h in horizons]
    )
