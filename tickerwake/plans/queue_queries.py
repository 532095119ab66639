"""Queries over the work queue, the stored results, the report and the accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerwake.operators import analytics as a
from tickerwake.operators import queue as qu
from tickerwake.operators import results as r
from tickerwake.operators.graph import ticker_components
from tickerwake.operators.mentions import first_mentions
from tickerwake.plans import inputs
from tickerwake.plans.jobs import (
    create_live_queue,
    create_queue_table,
    claim_job,
    export_results_job,
    publish_report_job,
    job_table,
    store_daily_results,
    upsert_queue_job,
)
from tickerwake.sources.sinks import overwrite_table
from tickerwake.plans.sql_parts import CURRENT_STORED, clean
from tickerwake.sources.tables import read_sql

_QUEUE_COLUMNS = "author, ticker, first_mention_date, status, timezone('UTC', queued_at) AS queued_at"

_NEXT = f"""nxt AS (
  SELECT CAST(row_number() OVER (ORDER BY ticker, author, first_mention_date NULLS FIRST, queued_at) AS INTEGER)
    AS pos, {_QUEUE_COLUMNS}
  FROM mention_queue WHERE status = 'ready' QUALIFY pos <= 10)"""

FILTER_PENDING_SQL = f"SELECT {_QUEUE_COLUMNS} FROM mention_queue WHERE status = 'ready'"

NEXT_PENDING_SQL = f"WITH {_NEXT} SELECT * FROM nxt"

MARK_STATUS_SQL = f"""WITH {_NEXT}
SELECT author, ticker, first_mention_date,
  CASE WHEN ticker IN (SELECT ticker FROM nxt) THEN 'busy' ELSE status END AS status,
  timezone('UTC', queued_at) AS queued_at
FROM mention_queue"""

QUEUE_STATUS_COUNTS_SQL = """SELECT status, count(*) AS n_rows, count(DISTINCT (author, ticker)) AS n_pairs,
  count(DISTINCT ticker) AS n_tickers, min(first_mention_date) AS oldest_date
FROM mention_queue GROUP BY status"""

REPEATED_QUEUE_PAIRS_SQL = """SELECT author, ticker, count(*) AS n_rows, count(DISTINCT first_mention_date) AS n_dates,
  min(first_mention_date) AS min_date, max(first_mention_date) AS max_date,
  coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), CAST([] AS VARCHAR[]))
    AS statuses
FROM mention_queue GROUP BY author, ticker HAVING count(*) >= 2"""

DEDUP_STORED_RETURNS_SQL = f"WITH {CURRENT_STORED} SELECT * FROM current"

SQL_SOURCE_SQL = """SELECT author, ticker, first_mention_date, high_delta, low_delta, close_delta, open_delta,
  timezone('UTC', computed_at) AS computed_at FROM stored_returns"""

def _delta_text(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN isnan({c}) THEN 'NaN' WHEN {c} = CAST('inf' AS DOUBLE) THEN 'Infinity' "
        f"WHEN {c} = CAST('-inf' AS DOUBLE) THEN '-Infinity' ELSE CAST(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38, 10)) AS VARCHAR) END"
    )


REPORT_TEXT = (
    "author, ticker, strftime(first_mention_date, '%Y-%m-%d') AS first_mention_date, "
    + ", ".join(f"{_delta_text(d)} AS {d}" for d in ("high_delta", "low_delta", "close_delta", "open_delta"))
)

STRINGIFY_SQL = f"""SELECT {REPORT_TEXT},
  strftime(timezone('UTC', computed_at), '%Y-%m-%d %H:%M:%S.%f') AS computed_at
FROM stored_returns"""

PUBLISH_REPORT_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY author, ticker, first_mention_date, computed_at,
    high_delta NULLS FIRST, low_delta NULLS FIRST, close_delta NULLS FIRST, open_delta NULLS FIRST) AS INTEGER) AS line,
  {REPORT_TEXT}
FROM stored_returns"""

REPORT_SINK_SQL = f"SELECT {REPORT_TEXT} FROM stored_returns"

ROW_COUNTS_SQL = f"""WITH sym AS (
  SELECT author, id, {clean('s.text')} AS ticker
  FROM (SELECT author, id, unnest(entities.symbols) AS s FROM timeline_posts)),
t AS (SELECT author, count(DISTINCT id) FILTER (WHERE ticker IS NOT NULL) AS n_cashtag_posts,
        count(DISTINCT ticker) AS n_tickers FROM sym GROUP BY author),
p AS (SELECT author, count(*) AS n_rows, count(DISTINCT id) AS n_posts FROM timeline_posts GROUP BY author),
q AS (SELECT author, count(*) AS n_pending FROM mention_queue WHERE status = 'ready' GROUP BY author)
SELECT p.author, p.n_rows, p.n_posts, coalesce(t.n_cashtag_posts, 0) AS n_cashtag_posts,
  coalesce(t.n_tickers, 0) AS n_tickers, coalesce(q.n_pending, 0) AS n_pending
FROM p LEFT JOIN t USING (author) LEFT JOIN q USING (author)"""

ACCOUNT_COVERAGE_SQL = """WITH l AS (SELECT author, count(DISTINCT id) AS n, max(timezone('UTC', fetched_at)) AS lf
                          FROM timeline_posts GROUP BY author)
SELECT coalesce(w.author, l.author) AS author, w.author IS NOT NULL AS listed, w.active AS active,
  coalesce(l.n, 0) AS n_posts, l.lf AS last_fetched_at,
  CASE WHEN w.author IS NULL AND coalesce(l.n, 0) > 0 THEN 'unlisted'
       WHEN w.author IS NOT NULL AND coalesce(l.n, 0) = 0 THEN 'no_posts'
       WHEN w.author IS NOT NULL AND NOT w.active AND coalesce(l.n, 0) > 0 THEN 'inactive_landing' END AS issue
FROM watched_accounts w FULL JOIN l ON w.author = l.author"""


def filter_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue rows still waiting to be priced (status exactly ready)."""
    return qu.filter_pending(inputs.queue(spark, data_dir))


def next_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next claim: the first ten ready queue rows by ticker."""
    return qu.next_pending(inputs.queue(spark, data_dir))


def mark_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim one batch and write the updated queue as a new snapshot table."""
    queue = inputs.queue(spark, data_dir)
    return overwrite_table(qu.mark_status(queue, qu.next_pending(queue)), job_table(spark, "queue_snapshot"))


def claim_from_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the live queue and claim its next batch; the queue as the claim left it."""
    live = job_table(spark, "live_queue")
    create_live_queue(inputs.queue(spark, data_dir), live)
    return claim_job(spark, live, qu.CLAIM_SIZE)


def queue_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog summary: rows, pairs and tickers per queue status."""
    return qu.queue_status_counts(inputs.queue(spark, data_dir))


def repeated_queue_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue pairs appended more than once, the trace of non-idempotent reruns."""
    return qu.repeated_queue_pairs(inputs.queue(spark, data_dir))


def upsert_mention_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fresh first mentions into the stored queue and write the new queue table."""
    table = job_table(spark, "queue")
    create_queue_table(spark, table, inputs.queue(spark, data_dir))
    new = first_mentions(inputs.posts(spark, data_dir))
    return upsert_queue_job(new, F.current_timestamp(), table)


def dedup_stored_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current stored result per author and ticker: its latest written row."""
    return r.current_results(inputs.stored_returns(spark, data_dir))


# Versions of the results table that stay after a run, the current one included.
KEPT_VERSIONS = 3


def expire_result_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each day's results as a version of the results table; the rows of the versions that are kept."""
    return store_daily_results(inputs.stored_returns(spark, data_dir), job_table(spark, "daily_results"), KEPT_VERSIONS)


EXPIRE_RESULT_VERSIONS_SQL = f"""WITH days AS (
  SELECT DISTINCT CAST(computed_at AS DATE) AS version FROM stored_returns ORDER BY version DESC LIMIT {KEPT_VERSIONS})
SELECT version, author, ticker, first_mention_date, high_delta, low_delta, close_delta, open_delta, computed_at
FROM stored_returns JOIN days ON CAST(computed_at AS DATE) = version"""


def sql_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full scan of the stored results through SQL."""
    inputs.stored_returns(spark, data_dir).createOrReplaceTempView("stored_returns")
    return read_sql(spark, "SELECT * FROM stored_returns")


def stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the stored results as report text."""
    return r.stringify(inputs.stored_returns(spark, data_dir))


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored results as the text report and return it as read back."""
    return publish_report_job(inputs.stored_returns(spark, data_dir), job_table(spark, "report"))


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored results as the text report; return its rows as read back."""
    table = job_table(spark, "report")
    return export_results_job(inputs.stored_returns(spark, data_dir), table)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: landed rows, posts, cashtag posts, tickers and pending queue rows."""
    return a.row_counts(inputs.posts(spark, data_dir), inputs.queue(spark, data_dir))


def account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched accounts reconciled with landed timelines."""
    return a.account_coverage(inputs.accounts(spark, data_dir), inputs.posts(spark, data_dir))


def approx_authors_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched count of distinct authors naming each ticker."""
    return a.approx_authors_per_ticker(inputs.posts(spark, data_dir))


def ticker_comention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of tickers linked by being named in the same posts."""
    return ticker_components(inputs.posts(spark, data_dir))


def claim_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim the return workers would make, numbered, until the queue is drained."""
    return qu.claim_batches(inputs.queue(spark, data_dir))


# The claim loop as a recursive statement: each step claims the first ten ready
# rows whose ticker lies after the last ticker of the previous claim.
CLAIM_BATCHES_SQL = f"""WITH RECURSIVE ready AS (
  SELECT row_number() OVER (ORDER BY ticker, author, first_mention_date NULLS FIRST, queued_at) AS pos,
    {_QUEUE_COLUMNS}
  FROM mention_queue WHERE status = 'ready'),
claims(batch, start_pos) AS (
  SELECT 1, 1 WHERE EXISTS (SELECT 1 FROM ready)
  UNION ALL
  SELECT c.batch + 1, (SELECT min(r2.pos) FROM ready r2 WHERE r2.ticker > e.ticker)
  FROM claims c JOIN ready e ON e.pos = c.start_pos + 9
  WHERE EXISTS (SELECT 1 FROM ready r3 WHERE r3.ticker > e.ticker))
SELECT CAST(c.batch AS INTEGER) AS batch, r.author, r.ticker, r.first_mention_date, r.status, r.queued_at
FROM claims c JOIN ready r ON r.pos BETWEEN c.start_pos AND c.start_pos + 9"""


# Reachability over co-mention links, as a recursive statement; a component is
# named by its least ticker.
TICKER_COMENTION_COMPONENTS_SQL = f"""WITH RECURSIVE sym AS (
  SELECT DISTINCT id, {clean('s.text')} AS ticker
  FROM (SELECT id, unnest(entities.symbols) AS s FROM timeline_posts)),
nodes AS (SELECT DISTINCT ticker FROM sym WHERE ticker IS NOT NULL),
edges AS (SELECT DISTINCT a.ticker AS a, b.ticker AS b FROM sym a JOIN sym b ON a.id = b.id
          WHERE a.ticker IS NOT NULL AND b.ticker IS NOT NULL AND a.ticker <> b.ticker),
reach(t, r) AS (SELECT ticker, ticker FROM nodes
                UNION SELECT reach.t, edges.b FROM reach JOIN edges ON edges.a = reach.r),
comp AS (SELECT t AS ticker, min(r) AS component FROM reach GROUP BY t)
SELECT ticker, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp"""
