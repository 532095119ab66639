"""Mentions: (author, ticker, post, time) rows and the first mention of each pair.

A mention needs a parseable post time and a cleaned ticker.  Minimum and
distinct-count aggregates do not care about repeated landings of a post, so the
first-mention path aggregates straight from the landed rows with map-side
partial aggregation instead of shuffling every post to drop copies first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerwake.functions.symbols import clean_ticker, clean_tickers, has_symbol_text, symbol_texts
from tickerwake.functions.times import parse_post_time, utc_date
from tickerwake.operators.ordering import with_position
from tickerwake.operators.posts import latest_posts, oldest_posts

READY = "ready"


def post_tickers(posts: DataFrame, timed: bool = True) -> DataFrame:
    """``author, id, ts, ticker``: one row per cleaned ticker of each landed row.

    With ``timed`` only rows whose time parses are kept.  Landing repeats stay.
    """
    # A frame that already carries the parsed time is not parsed again.
    ts = F.col("ts") if "ts" in posts.columns else parse_post_time("created_at")
    rows = posts.select("author", "id", ts.alias("ts"), F.explode(clean_tickers("entities")).alias("ticker"))
    return rows.where(F.col("ts").isNotNull()) if timed else rows


def post_mention_dates(posts: DataFrame) -> DataFrame:
    """``id, created_at, ts, mention_date`` per post id, from its latest landing."""
    latest = latest_posts(posts.select("id", "created_at", "fetched_at"))
    ts = parse_post_time("created_at")
    return latest.select("id", "created_at", ts.alias("ts"), utc_date(ts).alias("mention_date"))


def distinct_mentions(posts: DataFrame) -> DataFrame:
    """Distinct ``(author, created_at, ticker)`` with the raw time text."""
    rows = posts.select(
        "author", "created_at", F.explode(symbol_texts("entities")).alias("raw")
    ).select("author", "created_at", clean_ticker(F.col("raw")).alias("ticker"))
    return rows.where(F.col("ticker").isNotNull()).distinct()


def mention_times(posts: DataFrame) -> DataFrame:
    """Distinct ``(author, ticker, ts)`` over posts with a time."""
    return post_tickers(posts).select("author", "ticker", "ts").distinct()


def first_mention_details(posts: DataFrame) -> DataFrame:
    """Per ``(author, ticker)``: first time, its day, the least post id at that time, post count."""
    rows = post_tickers(posts)
    first = rows.groupBy("author", "ticker").agg(
        F.min(F.struct("ts", "id")).alias("_first"),
        F.countDistinct("id").alias("n_posts"),
    )
    return first.select(
        "author",
        "ticker",
        F.col("_first.ts").alias("first_ts"),
        utc_date(F.col("_first.ts")).alias("first_mention_date"),
        F.col("_first.id").alias("first_post_id"),
        "n_posts",
    )


def first_mention_times(posts: DataFrame) -> DataFrame:
    """``author, ticker, first_ts``: the earliest post time naming each ticker."""
    return post_tickers(posts).groupBy("author", "ticker").agg(F.min("ts").alias("first_ts"))


def first_mentions(posts: DataFrame, status: str = READY) -> DataFrame:
    """One ``(author, ticker, first_mention_date, status)`` row per pair named in a timed post."""
    return first_mention_times(posts).select(
        "author",
        "ticker",
        utc_date("first_ts").alias("first_mention_date"),
        F.lit(status).alias("status"),
    )


def mention_ordinals(posts: DataFrame) -> DataFrame:
    """Zero-based position ``idx_cnt`` of each distinct mention within its author and ticker."""
    own = Window.partitionBy("author", "ticker").orderBy("ts")
    position = F.row_number().over(own).cast("long") - 1
    return mention_times(posts).select("author", "ticker", "ts", position.alias("idx_cnt"))


def sort_mentions(posts: DataFrame) -> DataFrame:
    """All distinct mentions ordered by author, ticker and time, with a 1-based ``pos``."""
    order = [F.col("author").asc(), F.col("ticker").asc(), F.col("ts").asc()]
    return with_position(mention_times(posts), order, "pos").select("author", "ticker", "ts", "pos")


def text_order_first_mentions(posts: DataFrame, max_posts: int | None = 200) -> DataFrame:
    """First mentions chosen the original way: least time *text*, from each author's oldest posts.

    Text order puts 'Fri' before an earlier 'Mon'.  Pairs whose chosen text does
    not parse are dropped.
    """
    rows = posts.where(has_symbol_text("entities"))
    if max_posts is not None:
        keep = oldest_posts(posts, max_posts).select("author", "id")
        rows = rows.join(keep, ["author", "id"], "left_semi")
    exploded = rows.select(
        "author", "created_at", F.explode(clean_tickers("entities")).alias("ticker")
    ).where(F.col("created_at").isNotNull())
    chosen = exploded.groupBy("author", "ticker").agg(F.min("created_at").alias("created_at"))
    return chosen.select(
        "author",
        "ticker",
        utc_date(parse_post_time("created_at")).alias("first_mention_date"),
        F.lit(READY).alias("status"),
    ).where(F.col("first_mention_date").isNotNull())


def ticker_first_callers(posts: DataFrame) -> DataFrame:
    """Per ticker, the author or authors whose first mention is the earliest of all."""
    firsts = first_mention_times(posts)
    per_ticker = firsts.groupBy("ticker").agg(
        F.min("first_ts").alias("_ticker_first"), F.count(F.lit(1)).alias("n_callers")
    )
    joined = firsts.join(per_ticker, "ticker")
    return joined.where(F.col("first_ts") == F.col("_ticker_first")).select(
        "ticker", "author", "first_ts", "n_callers"
    )


def top_mentioned_tickers(posts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` tickers first mentioned by the most authors, ties by more posts, then name."""
    rows = post_tickers(posts)
    per_ticker = rows.groupBy("ticker").agg(
        F.countDistinct("author").alias("n_authors"), F.countDistinct("id").alias("n_posts")
    )
    order = [F.col("n_authors").desc(), F.col("n_posts").desc(), F.col("ticker").asc()]
    best = per_ticker.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "ticker",
        "n_authors",
        "n_posts",
    )
