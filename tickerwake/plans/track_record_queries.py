"""Queries on how good an account's first mentions were, and on mentions that were never priced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerwake.operators import track_record as tr
from tickerwake.operators.mentions import first_mentions
from tickerwake.operators.returns import returns_since_mention, unpriced_mentions
from tickerwake.plans import inputs
from tickerwake.plans.jobs import job_table
from tickerwake.plans.sql_parts import FIRST_MENTIONS, returns_from
from tickerwake.sources.sinks import overwrite_table
from tickerwake.sources.tables import read_landed

AUTHOR_HIT_RATE_TREND_SQL = f"""WITH {FIRST_MENTIONS}, {returns_from('fm')}
SELECT fm.author, year(fm.first_mention_date) || '-Q' || quarter(fm.first_mention_date) AS quarter,
  count(*) AS n_mentions, count(close_delta) AS n_scored, count(*) FILTER (WHERE close_delta > 0) AS n_rose,
  CASE WHEN count(close_delta) > 0 THEN count(*) FILTER (WHERE close_delta > 0) / count(close_delta) END AS hit_rate
FROM fm LEFT JOIN returns r ON r.author = fm.author AND r.ticker = fm.ticker GROUP BY ALL"""

UNPRICED_REASONS_SQL = f"""WITH {FIRST_MENTIONS},
bars AS (SELECT ticker, CAST(timezone('UTC', bar_ts) AS DATE) AS day FROM price_bars),
last AS (SELECT max(day) AS last_day FROM bars)
SELECT author, fm.ticker, first_mention_date,
  CASE WHEN first_mention_date > last_day THEN 'pending'
       WHEN l.ticker IS NULL THEN 'unknown'
       WHEN EXISTS (SELECT 1 FROM range(first_mention_date, last_day + 1, INTERVAL 1 DAY) d(day)
                    WHERE (listed_on IS NULL OR day >= listed_on) AND (delisted_on IS NULL OR day < delisted_on))
       THEN 'feed_gap' ELSE 'not_listed' END AS reason
FROM fm CROSS JOIN last LEFT JOIN ticker_listings l ON l.ticker = fm.ticker
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = fm.ticker AND b.day >= first_mention_date)"""

TRADED_VALUE_WEIGHTED_RETURNS_SQL = f"""WITH {FIRST_MENTIONS}, {returns_from('fm')},
v AS (SELECT ticker, timezone('UTC', bar_ts) AS bar_ts, max(volume) AS volume FROM bar_volumes GROUP BY ALL),
w AS (SELECT k.author, k.ticker, k.close * v.volume AS weight FROM ranked k
      JOIN v ON v.ticker = k.ticker AND v.bar_ts = k.bar_ts WHERE rf = 1 AND k.close * v.volume > 0)
SELECT r.author, count(*) AS n_scored, count(weight) AS n_weighted,
  sum(weight * close_delta) / sum(weight) AS weighted_close_delta
FROM returns r LEFT JOIN w ON w.author = r.author AND w.ticker = r.ticker WHERE close_delta IS NOT NULL GROUP BY r.author"""

AUTHOR_SECTOR_RETURNS_SQL = f"""WITH {FIRST_MENTIONS}, {returns_from('fm')},
scored AS (SELECT r.*, l.sector FROM returns r LEFT JOIN ticker_listings l ON l.ticker = r.ticker WHERE close_delta IS NOT NULL),
peers AS (
  WITH peer_days AS (
    SELECT DISTINCT l.sector AS author, l.ticker, s.first_mention_date FROM scored s JOIN ticker_listings l ON l.sector = s.sector),
  {returns_from('peer_days')}
  SELECT author AS sector, first_mention_date, avg(close_delta) AS peer_delta FROM returns GROUP BY ALL)
SELECT author, s.sector, count(*) AS n_scored, avg(close_delta) AS mean_close_delta, avg(peer_delta) AS mean_peer_delta
FROM scored s LEFT JOIN peers p ON p.sector = s.sector AND p.first_mention_date = s.first_mention_date GROUP BY author, s.sector"""

AUTHOR_SECTOR_BENCHMARK_LAG_SQL = f"""WITH {FIRST_MENTIONS},
closes AS (
  SELECT ticker, timezone('UTC', bar_ts) AS bar_time, close FROM price_bars WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, bar_ts
    ORDER BY open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC) = 1),
changes AS (
  SELECT ticker, bar_time, (close - previous) / previous AS change
  FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY bar_time) AS previous FROM closes) WHERE previous <> 0),
named AS (SELECT fm.author, fm.ticker, first_mention_date, sector FROM fm JOIN ticker_listings l ON l.ticker = fm.ticker WHERE sector IS NOT NULL),
moves AS (
  SELECT a.ticker, first_mention_date, bar_time, round(avg(change), 9) AS move
  FROM (SELECT DISTINCT ticker, sector, first_mention_date FROM named) a
  JOIN ticker_listings p ON p.sector = a.sector AND p.ticker <> a.ticker
  JOIN changes c ON c.ticker = p.ticker AND CAST(bar_time AS DATE) BETWEEN first_mention_date - 30 AND first_mention_date + 30 GROUP BY ALL),
moved AS (
  SELECT ticker, first_mention_date, CAST(bar_time AS DATE) - first_mention_date AS lead_days FROM moves WHERE move <> 0
  QUALIFY row_number() OVER (PARTITION BY ticker, first_mention_date ORDER BY abs(move) DESC, bar_time) = 1)
SELECT author, sector, count(*) AS n_mentions, count(lead_days) AS n_scored, avg(lead_days) AS mean_lead_days
FROM named n LEFT JOIN moved m ON m.ticker = n.ticker AND m.first_mention_date = n.first_mention_date GROUP BY author, sector"""

AUTHOR_PAPER_PORTFOLIO_SQL = f"""WITH {FIRST_MENTIONS}, {returns_from('fm')},
stakes AS (SELECT author, ticker, bar_ts AS since, close AS paid FROM ranked WHERE rf = 1 AND close <> 0),
closes AS (
  SELECT ticker, bar_ts, close FROM bars WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, bar_ts
    ORDER BY open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC) = 1),
held AS (
  SELECT author, ticker, paid, t.bar_ts FROM stakes JOIN (SELECT DISTINCT bar_ts FROM bars) t ON t.bar_ts >= since)
SELECT author, h.bar_ts, count(*) AS n_positions, avg(close / paid) AS value
FROM held h ASOF JOIN closes c ON c.ticker = h.ticker AND h.bar_ts >= c.bar_ts GROUP BY author, h.bar_ts"""

RECOVER_LOST_CLAIMS_SQL = """WITH judged AS (
  SELECT *, CASE WHEN status = 'busy' THEN
    CASE WHEN EXISTS (SELECT 1 FROM stored_returns s WHERE s.author = q.author AND s.ticker = q.ticker) THEN 'done'
         WHEN EXISTS (SELECT 1 FROM price_bars b WHERE b.ticker = q.ticker
                      AND timezone('UTC', b.bar_ts) >= CAST(q.first_mention_date AS TIMESTAMP)) THEN 'lost'
         ELSE 'unpriced' END END AS outcome
  FROM mention_queue q)
SELECT author, ticker, first_mention_date, CASE WHEN outcome = 'lost' THEN 'ready' ELSE status END AS status,
  queued_at, outcome FROM judged"""


def author_hit_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an account's calls improve: its hit rate by quarter of first mention."""
    mentions = first_mentions(inputs.posts(spark, data_dir))
    return tr.hit_rate_trend(mentions, returns_since_mention(mentions, inputs.bars(spark, data_dir)))


def unpriced_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each first mention without a return has none."""
    mentions, bars = first_mentions(inputs.posts(spark, data_dir)), inputs.bars(spark, data_dir)
    return tr.unpriced_reasons(unpriced_mentions(mentions, bars), bars, read_landed(spark, data_dir, "ticker_listings"))


def traded_value_weighted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's return with thinly traded picks counting little."""
    mentions, bars = first_mentions(inputs.posts(spark, data_dir)), inputs.bars(spark, data_dir)
    returns = returns_since_mention(mentions, bars)
    return tr.traded_value_weighted_returns(mentions, returns, bars, read_landed(spark, data_dir, "bar_volumes"))


def author_sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an account picks well within a sector, or only picks sectors that rise."""
    bars = inputs.bars(spark, data_dir)
    returns = returns_since_mention(first_mentions(inputs.posts(spark, data_dir)), bars)
    return tr.sector_returns(returns, bars, read_landed(spark, data_dir, "ticker_listings"))


def author_sector_benchmark_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an account names stocks before the rest of their sector moves, or after."""
    mentions, bars = first_mentions(inputs.posts(spark, data_dir)), inputs.bars(spark, data_dir)
    return tr.lead_over_sector(mentions, bars, read_landed(spark, data_dir, "ticker_listings"))


def author_paper_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """What following an account's first mentions with equal stakes would have been worth on every trading day."""
    return tr.paper_portfolio(first_mentions(inputs.posts(spark, data_dir)), inputs.bars(spark, data_dir))


def recover_lost_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the queue with lost claims ready again."""
    queue, stored = inputs.queue(spark, data_dir), inputs.stored_returns(spark, data_dir)
    recovered = tr.recover_lost_claims(queue, stored, inputs.bars(spark, data_dir))
    return overwrite_table(recovered, job_table(spark, "recovered_queue"))
