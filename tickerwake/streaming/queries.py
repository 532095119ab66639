"""Streaming queries over a data folder: each starts its stream on fresh tables and a
fresh checkpoint, drains the landed table and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerwake.plans import inputs
from tickerwake.plans.jobs import bar_table_rows, job_table
from tickerwake.plans.sql_parts import MENTIONS, returns_from
from tickerwake.schemas import MENTION_QUEUE, PRICE_BARS, QUOTE_RESPONSES, RESULTS, TIMELINE_POSTS
from tickerwake.session import new_work_dir
from tickerwake.sources.ticker_store import create_ticker_table
from tickerwake.streaming import jobs as sj


def streaming_first_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed posts into the first-mention table; return the table."""
    table = job_table(spark, "stream_first_mentions")
    sj.create_first_mention_table(spark, table)
    posts = sj.landed_stream(spark, data_dir, "timeline_posts", TIMELINE_POSTS)
    sj.start_first_mentions(posts, table, new_work_dir(spark, "first-mentions-stream")).awaitTermination()
    return spark.table(table).select("author", "ticker", "first_mention_date", "status")


def daily_ticker_mentions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed posts into daily per-ticker counts; return the counts table."""
    facts, counts = job_table(spark, "daily_mention_facts"), job_table(spark, "daily_ticker_mentions")
    sj.create_daily_tables(spark, facts, counts)
    posts = sj.landed_stream(spark, data_dir, "timeline_posts", TIMELINE_POSTS)
    sj.start_daily_mentions(posts, facts, counts, new_work_dir(spark, "daily-mentions-stream")).awaitTermination()
    return spark.table(counts).select("ticker", "day", "n_posts", "n_authors")


def stream_timeline_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed posts into the clean posts table; return the clean posts."""
    table = job_table(spark, "stream_posts")
    sj.create_posts_table(spark, table)
    posts = sj.landed_stream(spark, data_dir, "timeline_posts", TIMELINE_POSTS)
    sj.start_timeline_ingest(posts, table, new_work_dir(spark, "posts-stream")).awaitTermination()
    return sj.clean_posts_view(spark.table(table))


def stream_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw responses into the bar table; return the bars."""
    bars, quarantine = job_table(spark, "stream_bars"), job_table(spark, "stream_quote_quarantine")
    sj.create_bar_tables(spark, bars, quarantine)
    responses = sj.landed_stream(spark, data_dir, "quote_responses", QUOTE_RESPONSES)
    sj.start_quote_bars(responses, bars, quarantine, new_work_dir(spark, "quote-bars-stream")).awaitTermination()
    return bar_table_rows(spark, bars)


def incremental_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the bars out by ticker, then stream the queue into the incremental results table; return its rows."""
    table, bars = job_table(spark, "incremental_results"), job_table(spark, "ticker_bars")
    create_ticker_table(inputs.bars(spark, data_dir), bars)
    sj.create_incremental_results(spark, table)
    queue = sj.landed_stream(spark, data_dir, "mention_queue", MENTION_QUEUE)
    query = sj.start_incremental_returns(queue, bars, table, new_work_dir(spark, "returns-stream"))
    query.awaitTermination()
    return spark.table(table).select(*RESULTS.fieldNames())


def live_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts and bars side by side into the results table; return its rows."""
    tables = [job_table(spark, name) for name in ("live_mentions", "live_bars", "live_results")]
    sj.create_live_tables(spark, *tables)
    posts = sj.landed_stream(spark, data_dir, "timeline_posts", TIMELINE_POSTS)
    bars = sj.landed_stream(spark, data_dir, "price_bars", PRICE_BARS)
    sj.start_live_returns(posts, bars, *tables, new_work_dir(spark, "live-returns-stream")).awaitTermination()
    return spark.table(tables[2]).select(*RESULTS.fieldNames())


STREAMING_FIRST_MENTIONS_SQL = f"""WITH {MENTIONS}
SELECT author, ticker, CAST(min(ts) AS DATE) AS first_mention_date, 'ready' AS status FROM mentions GROUP BY ALL"""

DAILY_TICKER_MENTIONS_STREAM_SQL = f"""WITH {MENTIONS}
SELECT ticker, CAST(ts AS DATE) AS day, count(DISTINCT id) AS n_posts, count(DISTINCT author) AS n_authors
FROM mentions GROUP BY ALL"""

INCREMENTAL_RETURNS_SQL = f"""WITH q AS (
  SELECT DISTINCT author, ticker, first_mention_date FROM mention_queue
  WHERE status = 'ready' AND first_mention_date IS NOT NULL),
{returns_from('q')}
SELECT author, ticker, first_mention_date, high_delta, low_delta, close_delta, open_delta FROM returns"""
