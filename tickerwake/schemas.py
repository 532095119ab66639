"""Declared schemas of the landed tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SYMBOL = StructType(
    [StructField("text", StringType()), StructField("indices", ArrayType(IntegerType()))]
)

# Raw timeline rows as landed; nested entities are read with this exact shape.
TIMELINE_POSTS = StructType(
    [
        StructField("id", LongType()),
        StructField("author", StringType()),
        StructField("created_at", StringType()),
        StructField("text", StringType()),
        StructField("repost_count", LongType()),
        StructField("favorite_count", LongType()),
        StructField("entities", StructType([StructField("symbols", ArrayType(SYMBOL))])),
        StructField("fetched_at", TimestampType()),
    ]
)

PRICE_BARS = StructType(
    [
        StructField("ticker", StringType()),
        StructField("bar_ts", TimestampType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
    ]
)

QUOTE_RESPONSES = StructType(
    [
        StructField("request_id", LongType()),
        StructField("ticker", StringType()),
        StructField("period_start", TimestampType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

MENTION_QUEUE = StructType(
    [
        StructField("author", StringType()),
        StructField("ticker", StringType()),
        StructField("first_mention_date", DateType()),
        StructField("status", StringType()),
        StructField("queued_at", TimestampType()),
    ]
)

STORED_RETURNS = StructType(
    [
        StructField("author", StringType()),
        StructField("ticker", StringType()),
        StructField("first_mention_date", DateType()),
        StructField("high_delta", DoubleType()),
        StructField("low_delta", DoubleType()),
        StructField("close_delta", DoubleType()),
        StructField("open_delta", DoubleType()),
        StructField("computed_at", TimestampType()),
    ]
)

WATCHED_ACCOUNTS = StructType(
    [
        StructField("author", StringType()),
        StructField("user_id", LongType()),
        StructField("display_name", StringType()),
        StructField("followers_count", LongType()),
        StructField("tracked_since", TimestampType()),
        StructField("active", BooleanType()),
    ]
)

# One candle of a price-history response body; other keys (volume, ...) are ignored.
CANDLE = StructType(
    [
        StructField("datetime", LongType()),
        StructField("open", DoubleType()),
        StructField("close", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
    ]
)

FIRST_MENTIONS = StructType(
    [
        StructField("author", StringType()),
        StructField("ticker", StringType()),
        StructField("first_mention_date", DateType()),
        StructField("status", StringType()),
    ]
)

RESULTS = StructType(STORED_RETURNS.fields[:7])

DELTA_COLUMNS = ["high_delta", "low_delta", "close_delta", "open_delta"]
PRICE_COLUMNS = ["open", "high", "low", "close"]

# The width of the ticker column of the published results table.
RESULTS_TICKER_WIDTH = 5

# One post of a raw timeline page, under the feed's own names.
FEED_POST = StructType(
    [
        StructField("id", LongType()),
        StructField("created_at", StringType()),
        StructField("text", StringType()),
        StructField("retweet_count", LongType()),
        StructField("favorite_count", LongType()),
        StructField("entities", StructType([StructField("symbols", ArrayType(SYMBOL))])),
    ]
)

TIMELINE_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("author", StringType()),
        StructField("max_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

TICKER_LISTINGS = StructType(
    [
        StructField("ticker", StringType()),
        StructField("sector", StringType()),
        StructField("listed_on", DateType()),
        StructField("delisted_on", DateType()),
    ]
)

BAR_VOLUMES = StructType(
    [StructField("ticker", StringType()), StructField("bar_ts", TimestampType()), StructField("volume", LongType())]
)

TABLE_SCHEMAS = {
    "timeline_posts": TIMELINE_POSTS,
    "price_bars": PRICE_BARS,
    "quote_responses": QUOTE_RESPONSES,
    "mention_queue": MENTION_QUEUE,
    "stored_returns": STORED_RETURNS,
    "watched_accounts": WATCHED_ACCOUNTS,
    "timeline_pages": TIMELINE_PAGES,
    "ticker_listings": TICKER_LISTINGS,
    "bar_volumes": BAR_VOLUMES,
}
