"""Batch jobs: first mentions, returns, the report, the full refresh, merges and ingests.

Each job takes DataFrames for its inputs and catalog table names for its
outputs, writes the tables and returns them as stored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tickerwake.functions.symbols import clean_ticker
from tickerwake.functions.times import utc_date
from tickerwake.operators.mentions import first_mentions
from tickerwake.operators.pages import newest_page_posts, with_page_posts
from tickerwake.operators.posts import clean_posts, latest_posts
from tickerwake.operators.queue import CURRENT_QUEUE, QUEUE_COLUMNS, after_claims, new_queue_rows, next_claim, with_claim
from tickerwake.operators.quotes import candle_rows, with_parsed_body
from tickerwake.operators.results import NEWEST_RESULT, conform_to_width, numbered_report, report_rows, with_run_time
from tickerwake.operators.returns import returns_since_mention
from tickerwake.schemas import FIRST_MENTIONS, MENTION_QUEUE, PRICE_COLUMNS, QUOTE_RESPONSES, RESULTS, STORED_RETURNS
from tickerwake.session import job_database, use_utc
from tickerwake.sources.sinks import (
    WRITTEN,
    append_table,
    create_keyed_table,
    newest_rows,
    next_write,
    overwrite_table,
    publish_report,
    publish_report_parts,
    publish_version,
    reset_table,
    upsert,
)

RESULT_KEYS = ["author", "ticker"]


@dataclass(frozen=True)
class JobTables:
    """Catalog names of the tables the jobs write."""

    first_mentions: str
    results: str
    results_rejects: str
    report: str
    posts: str
    posts_quarantine: str
    bars: str
    quote_quarantine: str
    queue: str

    @classmethod
    def in_database(cls, database: str, prefix: str = "") -> "JobTables":
        names = {f: f"{database}.{prefix}{f}" for f in cls.__dataclass_fields__}
        return cls(**names)


def session_tables(spark: SparkSession, prefix: str = "") -> JobTables:
    """The job tables of this session's job database, names starting with ``prefix``."""
    use_utc(spark)
    return JobTables.in_database(job_database(spark), prefix)


def new_tables(spark: SparkSession) -> JobTables:
    """Job tables under new names, which no later run changes."""
    return session_tables(spark, f"run_{uuid.uuid4().hex[:12]}_")


def job_table(spark: SparkSession, name: str) -> str:
    """A new table name in this session's job database, starting with ``name``.

    Each run of a job writes its own tables, so a later run never changes the
    tables that an earlier one returned in the same session.
    """
    use_utc(spark)
    return f"{job_database(spark)}.{name}_{uuid.uuid4().hex[:12]}"


def first_mentions_job(posts: DataFrame, table: str) -> DataFrame:
    """Write one ``ready`` first-mention row per author and ticker to ``table``.

    A post counts with the tickers of all its landings: the earliest time is the
    same however often a post was landed, so landings need no de-duplication.
    """
    return overwrite_table(first_mentions(posts), table)


def returns_job(mentions: DataFrame, bars: DataFrame, table: str) -> DataFrame:
    """Write the four returns of every priced mention to ``table``."""
    return overwrite_table(returns_since_mention(mentions, bars), table)


def returns_since_first_mention_job(posts: DataFrame, bars: DataFrame, table: str) -> DataFrame:
    """Timelines and bars to the results table in one plan."""
    mentions = first_mentions(posts)
    return returns_job(mentions, bars, table)


def export_results_job(stored: DataFrame, table: str) -> DataFrame:
    """Write every stored result row as a text report in no particular order, replacing the old one."""
    return publish_report(report_rows(stored), table)


def publish_report_job(stored: DataFrame, table: str) -> DataFrame:
    """Publish every stored result row as the text report, replacing the old one."""
    return publish_report(numbered_report(stored), table)


def account_reports_job(returns: DataFrame, accounts: DataFrame, reports: str) -> DataFrame:
    """Write a CSV report per active account and point the view ``reports`` at them; return all their lines.

    Every report is a folder ``author=...`` of its own, with a header and a line per
    ticker.  The reports of a run are published together, once all are written, so
    none of an earlier run is left, and accounts no longer active have none.
    """
    active = accounts.where("active").select("author").distinct()
    texts = report_rows(returns.join(active, "author", "left_semi"))
    columns = [name for name in texts.columns if name != "author"]
    header = active.select("author", *[F.lit(name).alias(name) for name in columns])
    lines = header.withColumn("_place", F.lit(0)).unionByName(texts.withColumn("_place", F.lit(1)))
    written = publish_report_parts(lines, ["_place", "ticker"], "author", reports)
    # An account has one line per ticker, so its lines are numbered by ticker again.
    line = F.row_number().over(Window.partitionBy("author").orderBy("ticker")).cast("int").alias("line")
    return written.select("author", line, *columns)


def full_refresh_job(spark: SparkSession, posts: DataFrame, bars: DataFrame, tables: JobTables) -> DataFrame:
    """Rebuild the first-mention table, the results table and the report.

    Both tables are dropped and recreated first, so no row of an earlier run
    survives; the report is swapped in only after it is fully written.
    """
    reset_table(spark, tables.first_mentions, FIRST_MENTIONS)
    reset_table(spark, tables.results, RESULTS)
    stored_mentions = first_mentions_job(posts, tables.first_mentions)
    results = returns_job(stored_mentions, bars, tables.results)
    publish_report_job(results, tables.report)
    return results


def append_results_job(fresh: DataFrame, run_time, table: str) -> DataFrame:
    """Append fresh results stamped with ``run_time`` to ``table``; existing rows stay."""
    return append_table(with_run_time(fresh, run_time), table)


# Rows of a later write win over those of an earlier one, whatever their times say.
WRITE_NUMBER = StructField(WRITTEN, LongType())


def create_results_table(spark: SparkSession, table: str, stored: DataFrame | None = None) -> DataFrame:
    """Create the results table keyed by ``(author, ticker)``, holding the current row of each stored key."""
    schema = StructType([*STORED_RETURNS.fields, WRITE_NUMBER])
    created = create_keyed_table(spark, table, schema, newest_rows(schema, RESULT_KEYS, [WRITTEN, *NEWEST_RESULT]))
    return created if stored is None else upsert(stored.withColumn(WRITTEN, F.lit(0)), table)


def merge_results_job(fresh: DataFrame, run_time, table: str) -> DataFrame:
    """Upsert fresh results into the results table by ``(author, ticker)``; they carry ``run_time`` as ``computed_at``."""
    number = next_write(fresh.sparkSession, table)
    return upsert(with_run_time(fresh, run_time).withColumn(WRITTEN, F.lit(number)), table)


def create_queue_table(spark: SparkSession, table: str, stored: DataFrame | None = None) -> DataFrame:
    """Create the queue table keyed by ``(author, ticker)``, holding one merged row per stored key."""
    created = create_keyed_table(spark, table, StructType([*MENTION_QUEUE.fields, WRITE_NUMBER]), CURRENT_QUEUE)
    return created if stored is None else upsert(stored.withColumn(WRITTEN, F.lit(0)), table)


def upsert_queue_job(new: DataFrame, run_time, table: str) -> DataFrame:
    """Merge fresh first mentions into the queue table without resetting claimed rows."""
    number = next_write(new.sparkSession, table)
    return upsert(new_queue_rows(new, run_time).withColumn(WRITTEN, F.lit(number)), table)


CLAIMS = StructType([StructField("claim", LongType()), *MENTION_QUEUE.fields, StructField("taken", LongType())])


def create_live_queue(queue: DataFrame, live: str) -> None:
    """Start a live queue with the rows of ``queue``: a table of queued rows and a log of claims."""
    overwrite_table(queue.select(*QUEUE_COLUMNS).withColumn("since", F.lit(0).cast("long")), f"{live}_rows")
    reset_table(queue.sparkSession, f"{live}_claims", CLAIMS)


def add_to_live_queue(new: DataFrame, live: str) -> None:
    """Queue more rows; claims made before do not touch them."""
    append_table(new.withColumn("since", F.lit(_last_claim(new.sparkSession, live))), f"{live}_rows")


def live_queue(spark: SparkSession, live: str, before: int | None = None) -> DataFrame:
    """The live queue with current statuses, or with those it had before a claim."""
    claims = spark.table(f"{live}_claims")
    return after_claims(spark.table(f"{live}_rows"), claims if before is None else claims.where(F.col("claim") < before))


def claim_job(spark: SparkSession, live: str, size: int) -> DataFrame:
    """Claim the next batch of the live queue; return the queue as this claim left it, with ``claimed``.

    Only the batch is written, to the log of claims, in one file and so in one step.
    Claims must not overlap: run them from one scheduler, which also decides when a claim is retried.
    """
    number = _last_claim(spark, live) + 1
    before = live_queue(spark, live, number)
    append_table(next_claim(before, size).withColumn("claim", F.lit(number)).coalesce(1), f"{live}_claims")
    return with_claim(before, spark.table(f"{live}_claims").where(F.col("claim") == number))


def _last_claim(spark: SparkSession, live: str) -> int:
    return spark.table(f"{live}_claims").agg(F.coalesce(F.max("claim"), F.lit(0))).first()[0]


def store_daily_results(stored: DataFrame, table: str, keep: int) -> DataFrame:
    """Store the results of each UTC day as a version of a new ``table``, and keep the newest ``keep`` versions.

    A version is a partition.  Old ones are dropped with their files; the newest
    always stays, and nothing rewrites it.  Returns the rows left, with ``version``.
    """
    spark = stored.sparkSession
    by_day = stored.select(utc_date("computed_at").alias("version"), *STORED_RETURNS.fieldNames())
    by_day.repartition("version").write.partitionBy("version").saveAsTable(table)
    days = sorted(row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect())  # like version=2024-01-31
    old = [f"PARTITION (version = DATE '{day.split('=')[1]}')" for day in days[: -max(keep, 1)]]
    if old:
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(old)}")
    return spark.table(table).select("version", *STORED_RETURNS.fieldNames())


def timeline_pages_job(pages: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write the posts of usable raw pages to ``table`` and unusable pages, raw, to ``quarantine``."""
    parsed = with_page_posts(pages).persist(StorageLevel.MEMORY_AND_DISK)
    overwrite_table(parsed.where("posts is null").drop("posts"), quarantine)
    written = overwrite_table(newest_page_posts(parsed), table)
    parsed.unpersist()
    return written


def raw_feeds_job(spark: SparkSession, pages: DataFrame, responses: DataFrame, tables: JobTables) -> DataFrame:
    """The whole run from raw pages and price responses to results and report."""
    posts = timeline_pages_job(pages, tables.posts, tables.posts_quarantine)
    create_bar_tables(spark, tables.bars, tables.quote_quarantine)
    bars = quote_ingest_job(spark, responses, tables.bars, tables.quote_quarantine)
    return full_refresh_job(spark, posts, bars, tables)


def conform_job(results: DataFrame, table: str, rejects: str) -> DataFrame:
    """Write rows whose ticker fits the results width to ``table`` and the rest to ``rejects``."""
    flagged = conform_to_width(results).checkpoint(eager=True)
    overwrite_table(flagged.where(F.col("accepted")).drop("accepted"), table)
    overwrite_table(flagged.where(~F.col("accepted")).drop("accepted"), rejects)
    return flagged


def timeline_ingest_job(posts: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write the clean posts table and quarantine rows whose time does not parse."""
    latest = latest_posts(posts).persist(StorageLevel.MEMORY_AND_DISK)  # so that posts are shuffled once for both tables
    clean, bad = clean_posts(latest)
    overwrite_table(bad, quarantine)
    written = overwrite_table(clean, table)
    latest.unpersist()
    return written


# Bar table rows keep the arrival facts of their source candle, so a later
# response can be compared with a stored bar.
BAR_TABLE = StructType(
    [
        StructField("ticker", StringType()),
        StructField("bar_ts", TimestampType()),
        *[StructField(p, DoubleType()) for p in PRICE_COLUMNS],
        StructField("request_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("pos", LongType()),
    ]
)
QUOTE_QUARANTINE = StructType(QUOTE_RESPONSES.fields + [StructField("outcome", StringType())])
BAR_KEYS = ["ticker", "bar_ts"]


def create_bar_tables(spark: SparkSession, bars: str, quarantine: str) -> None:
    """Create the bar table, keyed by ticker and time, and the response quarantine."""
    create_keyed_table(spark, bars, BAR_TABLE, newest_rows(BAR_TABLE, BAR_KEYS, ["fetched_at", "request_id", "pos"]))
    create_keyed_table(spark, quarantine, QUOTE_QUARANTINE, newest_rows(QUOTE_QUARANTINE, ["request_id"], ["fetched_at"]))


def upsert_responses(responses: DataFrame, bars: str, quarantine: str) -> None:
    """Quarantine unusable responses and upsert the candles of usable ones into ``bars``.

    Per ``(ticker, bar_ts)`` the candle of the newest response wins (then the
    greater request id, then the later candle of the body), whether it arrives
    now or was stored before.
    """
    parsed = with_parsed_body(responses).persist(StorageLevel.MEMORY_AND_DISK)
    bad = parsed.where(F.col("outcome") != "ok").select(*QUOTE_RESPONSES.fieldNames(), "outcome")
    upsert(bad, quarantine)
    candles = candle_rows(parsed).where(F.col("bar_ts").isNotNull())
    candles = candles.withColumn("ticker", clean_ticker(F.col("ticker"))).where(F.col("ticker").isNotNull())
    upsert(candles.withColumn("pos", F.col("pos").cast("long")), bars)
    parsed.unpersist()


def bar_table_rows(spark: SparkSession, bars: str) -> DataFrame:
    """The bars of the bar table with the id of their source response."""
    return spark.table(bars).select(*BAR_KEYS, *PRICE_COLUMNS, "request_id")


def quote_ingest_job(spark: SparkSession, responses: DataFrame, bars: str, quarantine: str) -> DataFrame:
    """Decode responses and upsert their bars into the bar table; return the bars."""
    if not spark.catalog.tableExists(bars) or not spark.catalog.tableExists(quarantine):
        create_bar_tables(spark, bars, quarantine)
    upsert_responses(responses, bars, quarantine)
    return bar_table_rows(spark, bars)
