"""Queries over landed timelines: post shapes, symbols, mentions, first mentions.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerwake.operators import analytics
from tickerwake.operators import mentions as m
from tickerwake.operators import posts as p
from tickerwake.plans import inputs
from tickerwake.plans.jobs import first_mentions_job, job_table, timeline_ingest_job, timeline_pages_job
from tickerwake.plans.sql_parts import (
    FIRST_MENTIONS,
    FLAT_SYMBOLS,
    HAS_SYMBOL_TEXT,
    MENTIONS,
    POST_SYMBOLS,
    POST_TIME,
    clean,
)
from tickerwake.schemas import TIMELINE_POSTS
from tickerwake.sources.tables import timeline_of_accounts

_RAW_COLUMNS = "id, author, created_at, text, repost_count, favorite_count, entities, timezone('UTC', fetched_at) AS fetched_at"

_LATEST_LANDING = """latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM timeline_posts)
  WHERE rn = 1)"""

TIMELINE_SCAN_SQL = f"""SELECT {_RAW_COLUMNS} FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.id ORDER BY p.fetched_at DESC) AS rn
  FROM timeline_posts p WHERE p.author IN (SELECT author FROM watched_accounts WHERE active))
WHERE rn = 1"""

PROJECT_POSTS_SQL = """SELECT author, id, created_at AS datetime, text, repost_count AS rt_count,
  favorite_count AS fav_count, entities.symbols AS symbols FROM timeline_posts"""

FILTER_HAS_SYMBOLS_SQL = f"SELECT {_RAW_COLUMNS} FROM timeline_posts WHERE {HAS_SYMBOL_TEXT}"

FILTER_NONEMPTY_SYMBOLS_SQL = f"""SELECT id, author, created_at, {FLAT_SYMBOLS} AS symbols
FROM timeline_posts WHERE {FLAT_SYMBOLS} <> ''"""

SHAPE_COLUMNS_SQL = f"""SELECT author, CAST(id AS VARCHAR) AS id, created_at AS datetime, text,
  CAST(repost_count AS VARCHAR) AS rt_count, CAST(favorite_count AS VARCHAR) AS fav_count,
  'ready' AS status, {FLAT_SYMBOLS} AS symbols
FROM timeline_posts WHERE {HAS_SYMBOL_TEXT}"""

SYMBOL_TEXTS_SQL = """SELECT id, author,
  coalesce(list_transform(entities.symbols, lambda s: s.text), CAST([] AS VARCHAR[])) AS symbol_texts
FROM timeline_posts"""

JOIN_SYMBOLS_SQL = f"SELECT id, {FLAT_SYMBOLS} AS symbols FROM timeline_posts"

SPLIT_SYMBOLS_SQL = f"""SELECT id, string_split({FLAT_SYMBOLS}, ',') AS parts
FROM timeline_posts WHERE {FLAT_SYMBOLS} <> ''"""

EXPLODE_SYMBOLS_SQL = f"""SELECT id, created_at, CAST(generate_subscripts(parts, 1) AS INTEGER) AS pos,
  unnest(parts) AS symbol
FROM (SELECT id, created_at, string_split({FLAT_SYMBOLS}, ',') AS parts
      FROM timeline_posts WHERE {FLAT_SYMBOLS} <> '')"""

NORMALIZE_TICKER_SQL = f"WITH {POST_SYMBOLS} SELECT DISTINCT raw, ticker FROM post_symbols WHERE raw IS NOT NULL"

MENTION_DATE_SQL = f"""WITH {_LATEST_LANDING}
SELECT id, created_at, ts, CAST(ts AS DATE) AS mention_date FROM (SELECT *, {POST_TIME} AS ts FROM latest)"""

DISTINCT_POSTS_SQL = f"""SELECT DISTINCT author, created_at, {FLAT_SYMBOLS} AS symbols
FROM timeline_posts WHERE {HAS_SYMBOL_TEXT}"""

DISTINCT_MENTIONS_SQL = f"""WITH {POST_SYMBOLS}
SELECT DISTINCT author, created_at, ticker FROM post_symbols WHERE ticker IS NOT NULL"""

OLDEST_POSTS_SQL = f"""WITH c AS (SELECT DISTINCT author, id FROM timeline_posts WHERE {HAS_SYMBOL_TEXT})
SELECT author, id, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY author ORDER BY id) AS rank FROM c) WHERE rank <= 200"""

FIRST_MENTION_SQL = f"""WITH {MENTIONS},
f AS (SELECT author, ticker, min(ts) AS first_ts, count(DISTINCT id) AS n_posts FROM mentions GROUP BY ALL)
SELECT f.author, f.ticker, f.first_ts, CAST(f.first_ts AS DATE) AS first_mention_date,
  min(m.id) AS first_post_id, f.n_posts
FROM f JOIN mentions m ON m.author = f.author AND m.ticker = f.ticker AND m.ts = f.first_ts
GROUP BY f.author, f.ticker, f.first_ts, f.n_posts"""

MENTION_ORDINAL_SQL = f"""WITH {MENTIONS}, d AS (SELECT DISTINCT author, ticker, ts FROM mentions)
SELECT author, ticker, ts, row_number() OVER (PARTITION BY author, ticker ORDER BY ts) - 1 AS idx_cnt FROM d"""

SORT_MENTIONS_SQL = f"""WITH {MENTIONS}, d AS (SELECT DISTINCT author, ticker, ts FROM mentions)
SELECT author, ticker, ts, row_number() OVER (ORDER BY author, ticker, ts) AS pos FROM d"""

TICKER_FIRST_CALLERS_SQL = f"""WITH {MENTIONS},
a AS (SELECT ticker, author, min(ts) AS first_ts FROM mentions GROUP BY ALL),
t AS (SELECT ticker, min(first_ts) AS tf, count(*) AS n_callers FROM a GROUP BY ALL)
SELECT a.ticker, a.author, a.first_ts, t.n_callers FROM a JOIN t ON a.ticker = t.ticker AND a.first_ts = t.tf"""

TOP_MENTIONED_TICKERS_SQL = f"""WITH {MENTIONS},
t AS (SELECT ticker, count(DISTINCT author) AS n_authors, count(DISTINCT id) AS n_posts FROM mentions GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_authors DESC, n_posts DESC, ticker) AS INTEGER) AS rank,
  ticker, n_authors, n_posts
FROM t QUALIFY rank <= 20"""

AUTHOR_LEAD_TIME_SQL = f"""WITH {MENTIONS},
a AS (SELECT author, ticker, min(ts) AS first_ts FROM mentions GROUP BY ALL),
t AS (SELECT ticker, min(first_ts) AS called FROM a GROUP BY ticker)
SELECT a.author, count(*) AS n_tickers, count(*) FILTER (WHERE a.first_ts = t.called) AS n_first_calls,
  avg((epoch_us(a.first_ts) - epoch_us(t.called)) / 86400000000.0) AS mean_lag_days
FROM a JOIN t USING (ticker) GROUP BY a.author"""

FIRST_MENTIONS_JOB_SQL = f"""WITH {FIRST_MENTIONS}
SELECT author, ticker, first_mention_date, 'ready' AS status FROM fm"""

_CLEAN_LIST = f"list_filter(list_transform(entities.symbols, lambda s: {clean('s.text')}), lambda t: t IS NOT NULL)"

TIMELINE_INGEST_SQL = f"""WITH {_LATEST_LANDING},
t AS (SELECT *, {POST_TIME} AS ts, coalesce({_CLEAN_LIST}, CAST([] AS VARCHAR[])) AS cl FROM latest)
SELECT id, author, ts, text, repost_count, favorite_count,
  list_filter(cl, lambda x, i: list_position(cl, x) = i) AS tickers, timezone('UTC', fetched_at) AS fetched_at
FROM t WHERE ts IS NOT NULL"""


def timeline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post of the active watched accounts once, latest landing, raw fields."""
    posts = timeline_of_accounts(inputs.posts(spark, data_dir), inputs.accounts(spark, data_dir))
    return p.latest_posts(posts).select(*TIMELINE_POSTS.fieldNames())


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post fields the jobs use, one row per landed row, with the time and counts renamed."""
    return p.project_posts(inputs.posts(spark, data_dir))


def filter_has_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that carry at least one cashtag entity with text, unchanged."""
    return p.filter_has_symbols(inputs.posts(spark, data_dir))


def filter_nonempty_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose flattened cashtag string is not empty, with that string."""
    return p.filter_nonempty_symbols(inputs.posts(spark, data_dir))


def shape_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cashtag posts as flat all-text rows marked ready, the shape of the original post table."""
    return p.shape_columns(inputs.posts(spark, data_dir))


def symbol_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed row with its cashtag entity texts in order, nulls kept."""
    return p.post_symbol_texts(inputs.posts(spark, data_dir))


def join_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed row's cashtag texts printed as one comma-and-space separated string."""
    return p.join_symbols(inputs.posts(spark, data_dir))


def split_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty flattened symbol string split at every comma, spaces kept."""
    return p.split_post_symbols(inputs.posts(spark, data_dir))


def explode_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma piece of each flattened symbol string, with its position."""
    return p.explode_symbols(inputs.posts(spark, data_dir))


def normalize_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw symbol text with the ticker it cleans to."""
    return p.normalize_tickers(inputs.posts(spark, data_dir))


def mention_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post id with its parsed UTC time and mention day, from its latest landing."""
    return m.post_mention_dates(inputs.posts(spark, data_dir))


def distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct author, raw time text and flattened symbol string among cashtag posts."""
    return p.distinct_posts(inputs.posts(spark, data_dir))


def distinct_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct author, raw time text and cleaned ticker: case and spacing variants merge."""
    return m.distinct_mentions(inputs.posts(spark, data_dir))


def oldest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's 200 oldest cashtag posts, ranked; the cap of the original account job."""
    return p.oldest_posts(inputs.posts(spark, data_dir))


def first_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author and ticker: first time, its day, the post that made it and the post count."""
    return m.first_mention_details(inputs.posts(spark, data_dir))


def mention_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of each distinct mention within its author and ticker, by time."""
    return m.mention_ordinals(inputs.posts(spark, data_dir))


def sort_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct mentions in author, ticker, time order with their 1-based position."""
    return m.sort_mentions(inputs.posts(spark, data_dir))


def ticker_first_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the author or authors who named it before anyone else."""
    return m.ticker_first_callers(inputs.posts(spark, data_dir))


def top_mentioned_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty tickers first mentioned by the most authors."""
    return m.top_mentioned_tickers(inputs.posts(spark, data_dir))


def author_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: tickers named, how many they named first, and the mean lag behind the first caller."""
    return analytics.author_lead_time(m.first_mention_times(inputs.posts(spark, data_dir)))


def first_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first-mention table from the landed timelines and return it."""
    return first_mentions_job(inputs.posts(spark, data_dir), job_table(spark, "first_mentions"))


def timeline_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean posts table (and its quarantine) and return the posts."""
    return timeline_ingest_job(
        inputs.posts(spark, data_dir), job_table(spark, "posts"), job_table(spark, "posts_quarantine")
    )


def timeline_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the posts of raw timeline pages."""
    pages = inputs.pages(spark, data_dir)
    return timeline_pages_job(pages, job_table(spark, "page_posts"), job_table(spark, "page_quarantine"))
