"""Post-level operators: projections, cashtag filters, the flat all-text post row.

These keep the landed rows as they are (repeats included) unless a docstring
says otherwise; de-duplication happens in ``latest_posts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerwake.functions.symbols import (
    clean_ticker,
    clean_tickers,
    flatten_symbols,
    has_symbol_text,
    split_symbols,
    symbol_texts,
)
from tickerwake.functions.times import parse_post_time
from tickerwake.operators.ordering import latest_per_key

# The oldest-posts cap of the original single-account job.
DEFAULT_MAX_POSTS = 200


def latest_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: its latest landing (greatest ``fetched_at``).

    Rows equal in ``(id, fetched_at)`` are copies, so any of them may win.
    """
    return latest_per_key(posts, ["id"], [F.col("fetched_at").desc()])


def project_posts(posts: DataFrame) -> DataFrame:
    """The fields the jobs use, with the time and counts renamed; no filtering."""
    return posts.select(
        "author",
        "id",
        F.col("created_at").alias("datetime"),
        "text",
        F.col("repost_count").alias("rt_count"),
        F.col("favorite_count").alias("fav_count"),
        F.col("entities.symbols").alias("symbols"),
    )


def filter_has_symbols(posts: DataFrame) -> DataFrame:
    """Rows with at least one symbol entity whose text is not null."""
    return posts.where(has_symbol_text("entities"))


def with_flat_symbols(posts: DataFrame, name: str = "symbols") -> DataFrame:
    """Add the flattened symbol string (texts joined by ``', '``, list punctuation removed)."""
    return posts.withColumn(name, flatten_symbols(symbol_texts("entities")))


def filter_nonempty_symbols(posts: DataFrame) -> DataFrame:
    """``id, author, created_at, symbols`` for rows whose flattened symbol string is not empty."""
    flat = with_flat_symbols(posts.select("id", "author", "created_at", "entities"))
    return flat.where(F.col("symbols") != "").drop("entities")


def shape_columns(posts: DataFrame) -> DataFrame:
    """Cashtag posts as flat all-text rows marked ``ready``."""
    return filter_has_symbols(posts).select(
        "author",
        F.col("id").cast("string").alias("id"),
        F.col("created_at").alias("datetime"),
        "text",
        F.col("repost_count").cast("string").alias("rt_count"),
        F.col("favorite_count").cast("string").alias("fav_count"),
        F.lit("ready").alias("status"),
        flatten_symbols(symbol_texts("entities")).alias("symbols"),
    )


def post_symbol_texts(posts: DataFrame) -> DataFrame:
    """``id, author, symbol_texts``: entity texts in order, nulls and repeats kept."""
    return posts.select("id", "author", symbol_texts("entities").alias("symbol_texts"))


def join_symbols(posts: DataFrame) -> DataFrame:
    """``id, symbols``: the flattened symbol string of every row, ``''`` when none."""
    return posts.select("id", flatten_symbols(symbol_texts("entities")).alias("symbols"))


def split_post_symbols(posts: DataFrame) -> DataFrame:
    """``id, parts``: the non-empty flattened strings split at every comma."""
    flat = filter_nonempty_symbols(posts)
    return flat.select("id", split_symbols(F.col("symbols")).alias("parts"))


def explode_symbols(posts: DataFrame) -> DataFrame:
    """One row per comma piece of each post's flattened string, with its 1-based position."""
    flat = filter_nonempty_symbols(posts)
    return flat.select(
        "id", "created_at", F.posexplode(split_symbols(F.col("symbols"))).alias("pos", "symbol")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def normalize_tickers(posts: DataFrame) -> DataFrame:
    """Each distinct raw symbol text with its cleaned ticker (null when blank)."""
    raw = posts.select(F.explode(symbol_texts("entities")).alias("raw")).where(F.col("raw").isNotNull())
    return raw.distinct().select("raw", clean_ticker(F.col("raw")).alias("ticker"))


def distinct_posts(posts: DataFrame) -> DataFrame:
    """Distinct ``(author, created_at, symbols)`` among cashtag posts, text compared exactly."""
    return (
        filter_has_symbols(posts)
        .select("author", "created_at", flatten_symbols(symbol_texts("entities")).alias("symbols"))
        .distinct()
    )


def oldest_posts(posts: DataFrame, max_posts: int = DEFAULT_MAX_POSTS) -> DataFrame:
    """Per author, the ``max_posts`` least distinct cashtag post ids; ids rise with time.

    ``rank`` is 1 for the oldest.  The rank filter becomes a partial group limit
    before the shuffle, so a busy author sends at most ``max_posts`` ids per
    map task.
    """
    ids = filter_has_symbols(posts).select("author", "id")
    w = Window.partitionBy("author").orderBy("id")
    ranked = ids.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= max_posts)
    return ranked.dropDuplicates(["author", "id"]).select("author", "id", F.col("rank").cast("int"))


def clean_posts(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``latest_posts`` rows into the clean posts table and the quarantined rows.

    Clean: one row per id from its latest landing, with ``ts`` and the cleaned
    ``tickers``.  Quarantine: the raw winning rows whose time does not parse.
    """
    latest = latest.withColumn("ts", parse_post_time("created_at"))
    clean = latest.where(F.col("ts").isNotNull()).select(
        "id",
        "author",
        "ts",
        "text",
        "repost_count",
        "favorite_count",
        clean_tickers("entities").alias("tickers"),
        "fetched_at",
    )
    quarantine = latest.where(F.col("ts").isNull()).drop("ts")
    return clean, quarantine
