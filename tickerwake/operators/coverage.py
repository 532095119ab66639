"""What the landed feeds cover and what is still to request: id ranges of timelines, days of price histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerwake.functions.times import utc_date


def page_ranges(parsed: DataFrame) -> DataFrame:
    """``author, low, high, newest, empty``: the post ids each usable page covers, from pages with ``posts``.

    A page reaches from its least post id to its greatest, or to the ``max_id`` asked
    for.  An empty page proves that nothing is older than ``max_id``: ``low`` is null.
    A page that covers nothing has no ``high``.
    """
    ids = F.filter(F.transform("posts", lambda post: post["id"]), lambda i: i.isNotNull())
    pages = parsed.select("author", "max_id", F.size("posts").alias("n"), F.array_min(ids).alias("low"), F.array_max(ids).alias("top"))
    empty = F.coalesce(F.col("n") == 0, F.lit(False))
    high = F.when(F.col("top").isNotNull(), F.greatest("top", "max_id")).when(empty, F.col("max_id"))
    newest = F.col("top").isNotNull() & F.col("max_id").isNull()
    return pages.select("author", "low", high.alias("high"), newest.alias("newest"), empty.alias("empty"))


def crawl_coverage(parsed: DataFrame) -> DataFrame:
    """Per author and gapless range of covered ids: its ends, the ``max_id`` to ask for next, and whether it starts at the newest post.

    Ranges join if no whole number lies between them.  An author whose pages cover
    nothing has one row without ids.
    """
    # Repeated crawls give the same ranges over and over, so these are folded before they meet in an author's window.
    ranges = page_ranges(parsed).groupBy("author", "low", "high").agg(F.bool_or("newest").alias("newest"), F.bool_or("empty").alias("empty"))
    by_low = Window.partitionBy("author").orderBy(F.col("low").asc_nulls_first(), "high")
    reached = F.max("high").over(by_low.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("low") > F.col("reached") + 1, F.lit(False)).cast("int")
    placed = ranges.where("high is not null").withColumn("reached", reached).withColumn("starts", starts)
    joined = placed.withColumn("part", F.sum("starts").over(by_low)).groupBy("author", "part").agg(
        F.max("high").alias("newest_id"),
        F.when(~F.bool_or(F.col("low").isNull()), F.min("low")).alias("oldest_id"),
        F.bool_or("newest").alias("from_newest"),
    )
    authors = ranges.groupBy("author").agg(F.bool_or("empty").alias("empty"))
    return authors.join(joined, "author", "left").select(
        "author", "newest_id", "oldest_id", (F.col("oldest_id") - 1).alias("next_max_id"),
        F.coalesce("from_newest", "empty").alias("from_newest"),
    )


def missing_history(mentions: DataFrame, bars: DataFrame, listings: DataFrame) -> DataFrame:
    """``ticker, start_date, end_date, n_days``: runs of trading days since a ticker's first mention without a bar.

    Trading days are the days on which any ticker has a bar, less those on which
    this one was not listed.  The days are numbered, so that a gap between the
    numbers of two bars is a run of missing days; no missing day is written out.
    All trading days stand in one array, which the calendar bounds.
    """
    priced = bars.select("ticker", utc_date("bar_ts").alias("day")).distinct()
    calendar = priced.agg(F.array_sort(F.collect_set("day")).alias("days"))
    numbered = calendar.select(F.posexplode("days").alias("at", "day")).select((F.col("at") + 1).alias("at"), "day")

    def days_before(day: Column) -> Column:
        return F.size(F.filter("days", lambda other: other < day))

    first = mentions.groupBy("ticker").agg(F.min("first_mention_date").alias("first"))
    known = first.join(listings.select("ticker", "listed_on", "delisted_on"), "ticker", "left").join(F.broadcast(calendar))
    after = F.when(F.col("delisted_on").isNull(), F.size("days")).otherwise(days_before(F.col("delisted_on"))) + 1
    wanted = known.select("ticker", days_before(F.greatest("first", "listed_on")).alias("before"), after.alias("after"))
    wanted = wanted.where(F.col("after") - F.col("before") > 1)
    found = priced.join(wanted, "ticker").join(numbered, "day").where((F.col("at") > F.col("before")) & (F.col("at") < F.col("after")))
    marks = found.select("ticker", "at").unionByName(wanted.select("ticker", F.explode(F.array("before", "after")).alias("at")))
    following = F.lead("at").over(Window.partitionBy("ticker").orderBy("at"))
    gaps = marks.withColumn("next", following).where(F.col("next") - F.col("at") > 1).join(F.broadcast(calendar))
    return gaps.select(
        "ticker",
        F.get("days", F.col("at")).alias("start_date"),
        F.get("days", F.col("next") - 2).alias("end_date"),
        (F.col("next") - F.col("at") - 1).cast("long").alias("n_days"),
    )
