"""Queries about what to request next, and the reports of single accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerwake.operators import coverage
from tickerwake.operators.mentions import first_mentions
from tickerwake.operators.pages import with_page_posts
from tickerwake.operators.returns import returns_since_mention
from tickerwake.plans import inputs
from tickerwake.plans.jobs import account_reports_job, job_table
from tickerwake.plans.queue_queries import REPORT_TEXT
from tickerwake.plans.sql_parts import FIRST_MENTIONS, RETURNS_SINCE_FIRST_MENTION
from tickerwake.sources.tables import read_landed


def timeline_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which id ranges of each timeline the raw pages cover, since a missed page can hide the true first mention."""
    return coverage.crawl_coverage(with_page_posts(inputs.pages(spark, data_dir)))


def missing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price history still to request for the mentioned tickers."""
    mentions = first_mentions(inputs.posts(spark, data_dir))
    return coverage.missing_history(mentions, inputs.bars(spark, data_dir), read_landed(spark, data_dir, "ticker_listings"))


def account_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for each active watched account; all their lines."""
    returns = returns_since_mention(first_mentions(inputs.posts(spark, data_dir)), inputs.bars(spark, data_dir))
    return account_reports_job(returns, inputs.accounts(spark, data_dir), job_table(spark, "account_reports"))


MISSING_PRICE_HISTORY_SQL = f"""WITH {FIRST_MENTIONS},
days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT CAST(timezone('UTC', bar_ts) AS DATE) AS day FROM price_bars)),
wanted AS (SELECT ticker, min(first_mention_date) AS first FROM fm GROUP BY ticker),
missing AS (
  SELECT w.ticker, d.day, d.n FROM wanted w LEFT JOIN ticker_listings l ON l.ticker = w.ticker JOIN days d ON d.day >= w.first
    AND (l.listed_on IS NULL OR d.day >= l.listed_on) AND (l.delisted_on IS NULL OR d.day < l.delisted_on)
  WHERE NOT EXISTS (SELECT 1 FROM price_bars b WHERE b.ticker = w.ticker AND CAST(timezone('UTC', b.bar_ts) AS DATE) = d.day)),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY ticker ORDER BY n) AS run FROM missing)
SELECT ticker, min(day) AS start_date, max(day) AS end_date, count(*) AS n_days FROM runs GROUP BY ticker, run"""


ACCOUNT_REPORTS_SQL = f"""WITH results AS ({RETURNS_SINCE_FIRST_MENTION})
SELECT author, line, * EXCLUDE (author, line) FROM (
  SELECT CAST(row_number() OVER (PARTITION BY author ORDER BY ticker) AS INTEGER) AS line, {REPORT_TEXT}
  FROM results WHERE author IN (SELECT author FROM watched_accounts WHERE active))"""
