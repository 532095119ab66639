"""Queries that price first mentions: returns, unpriced mentions, paths, summaries, table upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerwake.operators import analytics as a
from tickerwake.operators import mentions as m
from tickerwake.operators import results as r
from tickerwake.operators import returns as ret
from tickerwake.operators.queue import queued_mentions
from tickerwake.plans import inputs
from tickerwake.plans.jobs import (
    append_results_job,
    conform_job,
    create_results_table,
    full_refresh_job,
    merge_results_job,
    raw_feeds_job,
    returns_job,
    returns_since_first_mention_job,
    job_table,
    new_tables,
)
from tickerwake.plans.sql_parts import (
    BARS,
    CURRENT_STORED,
    FIRST_MENTIONS,
    HAS_SYMBOL_TEXT,
    POST_SYMBOLS,
    POST_TIME,
    RETURNS_SINCE_FIRST_MENTION,
    returns_from,
)
from tickerwake.sources.sinks import overwrite_table

_RESULT_COLUMNS = "author, ticker, first_mention_date, high_delta, low_delta, close_delta, open_delta"

RETURNS_SINCE_FIRST_MENTION_SQL = RETURNS_SINCE_FIRST_MENTION

FULL_REFRESH_SQL = RETURNS_SINCE_FIRST_MENTION

UNPRICED_TICKERS_SQL = f"""WITH {FIRST_MENTIONS}, {BARS}
SELECT author, ticker, first_mention_date FROM fm
WHERE NOT EXISTS (SELECT 1 FROM bars b
                  WHERE b.ticker = fm.ticker AND b.bar_ts >= CAST(fm.first_mention_date AS TIMESTAMP))"""

BARS_SINCE_MENTION_SQL = f"""WITH {FIRST_MENTIONS}, {returns_from('fm')}
SELECT author, ticker, first_mention_date, bar_ts, open, high, low, close FROM joined"""

RETURN_SERIES_SINCE_MENTION_SQL = f"""WITH {FIRST_MENTIONS}, {returns_from('fm')}
SELECT j.author, j.ticker, j.bar_ts,
  CASE WHEN e.close0 <> 0 THEN (j.close - e.close0) / e.close0 END AS close_return
FROM joined j JOIN ends e USING (author, ticker, first_mention_date)"""

MAX_EXCURSION_SINCE_MENTION_SQL = f"""WITH {FIRST_MENTIONS}, {returns_from('fm')},
x AS (SELECT author, ticker, first_mention_date, max(open) FILTER (WHERE rf = 1) AS o0,
        max(high) AS mh, min(low) AS ml FROM ranked GROUP BY ALL)
SELECT author, ticker, first_mention_date,
  CASE WHEN o0 <> 0 THEN (mh - o0) / o0 END AS max_runup,
  CASE WHEN o0 <> 0 THEN (ml - o0) / o0 END AS max_drawdown
FROM x"""

REFERENCE_MODE_RETURNS_SQL = f"""WITH cand AS (SELECT DISTINCT author, id FROM timeline_posts WHERE {HAS_SYMBOL_TEXT}),
keep AS (SELECT author, id FROM (SELECT *, row_number() OVER (PARTITION BY author ORDER BY id) AS rn FROM cand)
         WHERE rn <= 200),
{POST_SYMBOLS},
chosen AS (SELECT ps.author, ps.ticker, min(ps.created_at) AS created_at
           FROM post_symbols ps JOIN keep k ON k.author = ps.author AND k.id = ps.id
           WHERE ps.ticker IS NOT NULL AND ps.created_at IS NOT NULL GROUP BY ALL),
fm AS (SELECT author, ticker, CAST({POST_TIME} AS DATE) AS first_mention_date FROM chosen
       WHERE {POST_TIME} IS NOT NULL),
{returns_from('fm')}
SELECT {_RESULT_COLUMNS} FROM returns"""

AUTHOR_SCORECARD_SQL = f"""WITH {FIRST_MENTIONS}, {returns_from('fm')}
SELECT author, count(*) AS n_tickers, count(close_delta) AS n_scored, avg(close_delta) AS mean_close_delta,
  median(close_delta) AS median_close_delta,
  CASE WHEN count(close_delta) > 0
       THEN count(*) FILTER (WHERE close_delta > 0) / count(close_delta) END AS hit_rate
FROM returns GROUP BY author"""

MONTHLY_COHORT_RETURNS_SQL = f"""WITH {FIRST_MENTIONS}, {returns_from('fm')}
SELECT strftime(first_mention_date, '%Y-%m') AS month, count(*) AS n, count(DISTINCT author) AS n_authors,
  avg(close_delta) AS mean_close_delta, avg(high_delta) AS mean_high_delta
FROM returns GROUP BY ROLLUP (month)"""

RETURNS_FROM_QUEUE_SQL = f"""WITH q AS (
  SELECT author, ticker, min(first_mention_date) AS first_mention_date FROM mention_queue
  WHERE first_mention_date IS NOT NULL GROUP BY ALL),
{returns_from('q')}
SELECT {_RESULT_COLUMNS} FROM returns"""

CONFORM_TO_SCHEMA_SQL = f"""WITH {FIRST_MENTIONS}, {returns_from('fm')}
SELECT {_RESULT_COLUMNS}, length(ticker) <= 5 AS accepted FROM returns"""

_SAME = (
    "coalesce(CASE WHEN {a} IS NULL OR {b} IS NULL OR isnan({a}) OR isnan({b}) OR isinf({a}) OR isinf({b}) "
    "THEN ({a} IS NOT DISTINCT FROM {b}) ELSE abs({a} - {b}) <= 1e-9 * greatest(abs({a}), abs({b})) END, false)"
)

STALE_RESULTS_SQL = f"""WITH {CURRENT_STORED}, {FIRST_MENTIONS}, {returns_from('fm')},
j AS (
  SELECT coalesce(s.author, f.author) AS author, coalesce(s.ticker, f.ticker) AS ticker,
    CASE WHEN s.author IS NULL THEN 'new' WHEN f.author IS NULL THEN 'gone'
         WHEN NOT ((s.first_mention_date IS NOT DISTINCT FROM f.first_mention_date)
                   AND {_SAME.format(a='s.high_delta', b='f.high_delta')}
                   AND {_SAME.format(a='s.low_delta', b='f.low_delta')}
                   AND {_SAME.format(a='s.close_delta', b='f.close_delta')}
                   AND {_SAME.format(a='s.open_delta', b='f.open_delta')}) THEN 'changed' END AS change
  FROM current s FULL JOIN returns f ON s.author = f.author AND s.ticker = f.ticker)
SELECT author, ticker, change FROM j WHERE change IS NOT NULL"""


def _first_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.first_mentions(inputs.posts(spark, data_dir))


def _fresh_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ret.returns_since_mention(_first_mentions(spark, data_dir), inputs.bars(spark, data_dir))


CLOSE_RETURNS_AT_HORIZONS_SQL = f"""WITH {FIRST_MENTIONS}, {BARS},
daily AS (SELECT ticker, bar_ts, close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, bar_ts
    ORDER BY open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST) AS rn FROM bars) WHERE rn = 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_ts) AS n FROM daily),
base AS (SELECT fm.author, fm.ticker, fm.first_mention_date, min(b.n) AS bn
         FROM fm JOIN numbered b ON b.ticker = fm.ticker AND b.bar_ts >= CAST(fm.first_mention_date AS TIMESTAMP)
         GROUP BY ALL)
SELECT base.author, base.ticker, base.first_mention_date,
  CASE WHEN b0.close <> 0 THEN (h5.close - b0.close) / b0.close END AS close_return_5,
  CASE WHEN b0.close <> 0 THEN (h20.close - b0.close) / b0.close END AS close_return_20,
  CASE WHEN b0.close <> 0 THEN (h60.close - b0.close) / b0.close END AS close_return_60
FROM base JOIN numbered b0 ON b0.ticker = base.ticker AND b0.n = base.bn
LEFT JOIN numbered h5 ON h5.ticker = base.ticker AND h5.n = base.bn + 5
LEFT JOIN numbered h20 ON h20.ticker = base.ticker AND h20.n = base.bn + 20
LEFT JOIN numbered h60 ON h60.ticker = base.ticker AND h60.n = base.bn + 60"""


TICKER_HIT_RATE_BY_HORIZON_SQL = f"""WITH h AS ({CLOSE_RETURNS_AT_HORIZONS_SQL})
SELECT ticker, count(*) AS n_mentions,
  CASE WHEN count(close_return_5) > 0 THEN count(*) FILTER (WHERE close_return_5 > 0) / count(close_return_5) END
    AS hit_rate_5,
  CASE WHEN count(close_return_20) > 0 THEN count(*) FILTER (WHERE close_return_20 > 0) / count(close_return_20) END
    AS hit_rate_20,
  CASE WHEN count(close_return_60) > 0 THEN count(*) FILTER (WHERE close_return_60 > 0) / count(close_return_60) END
    AS hit_rate_60
FROM h GROUP BY ticker"""


def returns_since_first_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results table from timelines and bars and return it."""
    return returns_since_first_mention_job(
        inputs.posts(spark, data_dir), inputs.bars(spark, data_dir), job_table(spark, "results")
    )


def unpriced_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """First mentions that get no return: their ticker has no bar on or after the mention day."""
    return ret.unpriced_mentions(_first_mentions(spark, data_dir), inputs.bars(spark, data_dir))


def bars_since_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each first mention paired with every bar of its ticker from the mention day on."""
    return ret.bars_since_mention(_first_mentions(spark, data_dir), inputs.bars(spark, data_dir))


def return_series_since_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily close-return path since each first mention, for charting."""
    return ret.return_series(_first_mentions(spark, data_dir), inputs.bars(spark, data_dir))


def max_excursion_since_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best run-up and worst drawdown since each first mention, from the base open."""
    return ret.max_excursion(_first_mentions(spark, data_dir), inputs.bars(spark, data_dir))


def reference_mode_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns with the original single-account choices: oldest 200 posts, time-text order."""
    mentions = m.text_order_first_mentions(inputs.posts(spark, data_dir), max_posts=200)
    return ret.returns_since_mention(mentions, inputs.bars(spark, data_dir))


def close_returns_at_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close return 5, 20 and 60 trading bars after each first mention's base bar."""
    return ret.returns_at_horizons(_first_mentions(spark, data_dir), inputs.bars(spark, data_dir))


def ticker_hit_rate_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the share of first mentions whose close rose 5, 20 and 60 trading bars later."""
    horizons = ret.returns_at_horizons(_first_mentions(spark, data_dir), inputs.bars(spark, data_dir))
    return a.ticker_hit_rate_by_horizon(horizons, ret.HORIZONS)


def author_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: how their first-mentioned tickers moved (count, mean, median, share up)."""
    return a.author_scorecard(_fresh_returns(spark, data_dir))


def monthly_cohort_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns grouped by month of first mention, plus an all-time row."""
    return a.monthly_cohort_returns(_fresh_returns(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quartiles of each author's close returns."""
    return a.approx_return_quantiles(_fresh_returns(spark, data_dir))


def returns_from_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every queued mention (any status) and write the results table."""
    mentions = queued_mentions(inputs.queue(spark, data_dir))
    return returns_job(mentions, inputs.bars(spark, data_dir), job_table(spark, "queue_results"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild first mentions, results and the report; return the results table."""
    tables = new_tables(spark)
    return full_refresh_job(spark, inputs.posts(spark, data_dir), inputs.bars(spark, data_dir), tables)


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split fresh results into the results table and the rejects by ticker width."""
    return conform_job(
        _fresh_returns(spark, data_dir), job_table(spark, "conformed_results"), job_table(spark, "rejected_results")
    )


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fresh results to a copy of the stored results table and return the table."""
    table = job_table(spark, "appended_results")
    overwrite_table(inputs.stored_returns(spark, data_dir), table)
    return append_results_job(_fresh_returns(spark, data_dir), F.current_timestamp(), table)


def merge_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fresh results into the stored results and write the new results table."""
    table = job_table(spark, "merged_results")
    create_results_table(spark, table, inputs.stored_returns(spark, data_dir))
    return merge_results_job(_fresh_returns(spark, data_dir), F.current_timestamp(), table)


def stale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the stored results that a fresh computation adds, drops or changes."""
    return r.stale_results(inputs.stored_returns(spark, data_dir), _fresh_returns(spark, data_dir))


def refresh_from_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results and report from raw timeline pages and price responses alone."""
    return raw_feeds_job(spark, inputs.pages(spark, data_dir), inputs.responses(spark, data_dir), new_tables(spark))
