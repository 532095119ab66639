"""Streaming jobs: first mentions, daily mention counts, clean posts, bars, incremental returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tickerwake.functions.symbols import clean_tickers
from tickerwake.functions.times import parse_post_time, utc_date
from tickerwake.operators.mentions import post_tickers
from tickerwake.plans.jobs import create_bar_tables, upsert_responses  # create_bar_tables is part of this module's API
from tickerwake.operators.queue import pending_mentions
from tickerwake.operators.returns import returns_since_mention
from tickerwake.schemas import FIRST_MENTIONS, PRICE_BARS, RESULTS, TIMELINE_POSTS
from tickerwake.sources.sinks import compact, create_keyed_table, newest_rows, upsert
from tickerwake.sources.ticker_store import append_by_ticker, create_ticker_table, rows_of_tickers

# Keyed tables are compacted after so many batches.
COMPACT_EVERY = 100


def landed_stream(spark: SparkSession, folder: str, name: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A landed table read as a file stream: what is named ``<name>.parquet*`` in ``folder``, files or folders of files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def _run(
    stream: DataFrame, handle, checkpoint: str, drain: bool = True, keyed: tuple[str, ...] = (), order: str | None = None
) -> StreamingQuery:
    """Start the stream; the ``keyed`` tables that it alone writes are compacted now and then, in ``order`` of a column.

    Batches run in a session of their own, so the starting one is told of new files.
    """

    def handle_and_compact(batch: DataFrame, batch_id: int) -> None:
        handle(batch, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            for table in keyed:
                compact(batch.sparkSession, table, order)
        for table in keyed:
            stream.sparkSession.catalog.refreshTable(table)

    writer = stream.writeStream.foreachBatch(handle_and_compact).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="1 minute")
    return writer.start()


# First mentions -------------------------------------------------------------

EARLIEST_MENTIONS = """SELECT author, ticker, min(first_mention_date) AS first_mention_date, min(status) AS status
FROM {changes} GROUP BY author, ticker"""


def create_first_mention_table(spark: SparkSession, table: str) -> DataFrame:
    return create_keyed_table(spark, table, FIRST_MENTIONS, EARLIEST_MENTIONS)


def start_first_mentions(posts: DataFrame, table: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Keep ``table`` at one row per (author, ticker) with the earliest mention day seen so far.

    A post landing late with an earlier time moves the day earlier; repeats change nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = post_tickers(batch).groupBy("author", "ticker").agg(F.min("ts").alias("ts"))
        updates = rows.select("author", "ticker", utc_date("ts").alias("first_mention_date"), F.lit("ready").alias("status"))
        upsert(updates, table)

    return _run(posts, handle, checkpoint, drain, (table,))


# Daily ticker mention counts -----------------------------------------------

DAILY_FACTS = StructType(
    [
        StructField("ticker", FIRST_MENTIONS["ticker"].dataType),
        StructField("day", FIRST_MENTIONS["first_mention_date"].dataType),
        StructField("id", LongType()),
        StructField("author", FIRST_MENTIONS["author"].dataType),
    ]
)
DAILY_COUNTS = StructType(
    [
        StructField("ticker", FIRST_MENTIONS["ticker"].dataType),
        StructField("day", FIRST_MENTIONS["first_mention_date"].dataType),
        StructField("n_posts", LongType()),
        StructField("n_authors", LongType()),
    ]
)


def create_daily_tables(spark: SparkSession, facts: str, counts: str) -> None:
    create_keyed_table(spark, facts, DAILY_FACTS, "SELECT DISTINCT ticker, day, id, author FROM {changes}")
    create_keyed_table(spark, counts, DAILY_COUNTS, newest_rows(DAILY_COUNTS, ["ticker", "day"], ["n_posts", "n_authors"]))


def facts_of_days(facts: DataFrame, touched: DataFrame) -> DataFrame:
    """The facts of the ``(ticker, day)`` keys in ``touched``; files without one of their days are skipped.

    The days are looked up first; there are no more of them than the calendar has.
    """
    days = [row.day for row in touched.select("day").distinct().collect()]
    return facts.where(F.col("day").isin(days)).join(touched, ["ticker", "day"], "left_semi")


def start_daily_mentions(posts: DataFrame, facts: str, counts: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Per (ticker, UTC day of posting): distinct posts and authors, late landings included.

    The facts table keeps each distinct (ticker, day, post, author) once; counts
    of the touched (ticker, day) keys are recomputed from it, so repeated
    landings and replays count once.  Counts only grow, so the greatest is current.
    A batch adds files that hold its own days, so the next ones read few of them.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = post_tickers(batch).select("ticker", utc_date("ts").alias("day"), "id", "author").distinct().persist()
        stored = facts_of_days(upsert(new, facts), new.select("ticker", "day").distinct())
        recount = stored.groupBy("ticker", "day").agg(
            F.countDistinct("id").alias("n_posts"), F.countDistinct("author").alias("n_authors")
        )
        upsert(recount, counts)
        new.unpersist()

    return _run(posts, handle, checkpoint, drain, (facts, counts), "day")


# Clean posts ------------------------------------------------------------------

def create_posts_table(spark: SparkSession, table: str) -> DataFrame:
    schema = StructType(TIMELINE_POSTS.fields + [StructField("ts", PRICE_BARS["bar_ts"].dataType)])
    return create_keyed_table(spark, table, schema, newest_rows(schema, ["id"], ["fetched_at"]))


def start_timeline_ingest(posts: DataFrame, table: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Keep the newest landing of every post id; ``ts`` null marks a quarantined row."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.withColumn("ts", parse_post_time("created_at")), table)

    return _run(posts, handle, checkpoint, drain, (table,))


def clean_posts_view(landed: DataFrame) -> DataFrame:
    """The clean posts of the landing table: timed rows with cleaned tickers."""
    return landed.where(F.col("ts").isNotNull()).select(
        "id", "author", "ts", "text", "repost_count", "favorite_count",
        clean_tickers("entities").alias("tickers"), "fetched_at",
    )


def quarantined_posts_view(landed: DataFrame) -> DataFrame:
    """Winning landings whose time does not parse, raw."""
    return landed.where(F.col("ts").isNull()).select(*TIMELINE_POSTS.fieldNames())


# Bars from responses ----------------------------------------------------------


def start_quote_bars(responses: DataFrame, bars: str, quarantine: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Upsert decoded candles into ``bars``, newest response winning; quarantine unusable responses."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_responses(batch, bars, quarantine)

    return _run(responses, handle, checkpoint, drain, (bars, quarantine))


# Incremental returns ------------------------------------------------------------

RESULT_KEYS = ["author", "ticker", "first_mention_date"]


def create_incremental_results(spark: SparkSession, table: str) -> None:
    """Create the empty results table, laid out by ticker."""
    create_ticker_table(spark.createDataFrame([], RESULTS), table)


def start_incremental_returns(queue: DataFrame, bars: str, table: str, checkpoint: str, drain: bool = True) -> StreamingQuery:
    """Price pending first mentions batch by batch and append each batch's returns to ``table``.

    ``bars`` and ``table`` are tables laid out by ticker; only the buckets of a
    batch's tickers are read.  A key that has a result is skipped, so neither a
    repeated key nor a replayed batch writes it twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending = pending_mentions(batch).persist()
        priced = rows_of_tickers(spark, table, pending).select(*RESULT_KEYS)
        new = pending.join(priced, RESULT_KEYS, "left_anti")
        rows = returns_since_mention(new, rows_of_tickers(spark, bars, pending))
        # Checkpointed because the rows were computed from the table they are written to.
        append_by_ticker(rows.checkpoint(eager=True), table)
        pending.unpersist()

    return _run(queue, handle, checkpoint, drain)


# Results that follow both feeds -------------------------------------------------

LIVE_RESULTS = StructType([*RESULTS.fields, StructField("written", LongType())])


def create_live_tables(spark: SparkSession, mentions: str, bars: str, results: str) -> None:
    """Create the empty tables of mentions and bars, laid out by ticker, and the results table keyed by author and ticker."""
    create_ticker_table(spark.createDataFrame([], StructType(RESULTS.fields[:3])), mentions)
    create_ticker_table(spark.createDataFrame([], PRICE_BARS), bars)
    create_keyed_table(spark, results, LIVE_RESULTS, newest_rows(LIVE_RESULTS, ["author", "ticker"], ["written"]))


def start_live_returns(
    posts: DataFrame, new_bars: DataFrame, mentions: str, bars: str, results: str, checkpoint: str, drain: bool = True
) -> StreamingQuery:
    """Keep ``results`` at the returns of all posts and bars seen so far.

    Both streams run as one query, so one checkpoint holds the progress of both.  A
    batch stores its mentions and bars, then prices all mentions of the tickers that
    it touched again, from the buckets of those tickers.  A later batch's row of a key
    wins, so late posts and corrected bars change rows already written.  A replayed
    batch stores copies, which change no return.
    """
    posts = posts.select(F.struct(*TIMELINE_POSTS.fieldNames()).alias("post"), F.lit(None).cast(PRICE_BARS).alias("bar"))
    new_bars = new_bars.select(F.lit(None).cast(TIMELINE_POSTS).alias("post"), F.struct(*PRICE_BARS.fieldNames()).alias("bar"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        named = post_tickers(batch.where("post is not null").select("post.*")).groupBy("author", "ticker").agg(F.min("ts").alias("ts"))
        named = named.select("author", "ticker", utc_date("ts").alias("first_mention_date")).persist()
        landed = batch.where("bar is not null").select("bar.*")
        append_by_ticker(named, mentions)
        append_by_ticker(landed, bars)
        touched = named.select("ticker").unionByName(landed.select("ticker")).distinct().persist()
        known = rows_of_tickers(spark, mentions, touched).groupBy("author", "ticker").agg(F.min("first_mention_date").alias("first_mention_date"))
        priced = returns_since_mention(known, rows_of_tickers(spark, bars, touched))
        upsert(priced.withColumn("written", F.lit(batch_id).cast("long")), results)
        for frame in (touched, named, batch):
            frame.unpersist()

    return _run(posts.unionByName(new_bars), handle, checkpoint, drain, (results,))
