"""The first-mention work queue: pending rows, claims, status snapshots, summaries.

Status is compared exactly: only the text ``ready`` is pending; case, spaces
and null all count as something else.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerwake.functions.times import utc_midnight

READY = "ready"
BUSY = "busy"

# Claim size of a return worker.
CLAIM_SIZE = 10

QUEUE_COLUMNS = ["author", "ticker", "first_mention_date", "status", "queued_at"]


def claim_order() -> list[Column]:
    """Claim order: ticker, author, first-mention date (nulls first), queued time."""
    return [
        F.col("ticker").asc(),
        F.col("author").asc(),
        F.col("first_mention_date").asc_nulls_first(),
        F.col("queued_at").asc(),
    ]


def filter_pending(queue: DataFrame) -> DataFrame:
    """Queue rows whose status is exactly ``ready``."""
    return queue.where(F.col("status") == READY)


def next_pending(queue: DataFrame, limit: int = CLAIM_SIZE) -> DataFrame:
    """The next claim: the first ``limit`` ready rows in claim order, with 1-based ``pos``.

    The limit is the feature, so Spark keeps only the best ``limit`` rows of each
    task before merging.
    """
    batch = filter_pending(queue).orderBy(*claim_order()).limit(limit)
    return batch.select(
        F.row_number().over(Window.orderBy(*claim_order())).cast("int").alias("pos"), *QUEUE_COLUMNS
    )


def mark_status(queue: DataFrame, batch: DataFrame, status: str = BUSY) -> DataFrame:
    """Every queue row, with ``status`` set on rows sharing a ticker with ``batch``.

    ``batch`` is one claim, at most the claim size, so its tickers are broadcast.
    """
    claimed = batch.select(F.col("ticker").alias("_claimed")).distinct()
    joined = queue.join(F.broadcast(claimed), queue["ticker"] == claimed["_claimed"], "left")
    new_status = F.when(F.col("_claimed").isNotNull(), F.lit(status)).otherwise(F.col("status"))
    return joined.select("author", "ticker", "first_mention_date", new_status.alias("status"), "queued_at")


def next_claim(queue: DataFrame, size: int = CLAIM_SIZE) -> DataFrame:
    """The distinct rows of the next claim, with ``taken``: how many of several equal rows it takes."""
    batch = filter_pending(queue).orderBy(*claim_order()).limit(size)
    return batch.groupBy(*QUEUE_COLUMNS).agg(F.count(F.lit(1)).alias("taken"))


def with_claim(queue: DataFrame, taken: DataFrame) -> DataFrame:
    """Every queue row after the claim ``taken``, with ``claimed`` true for the rows it handed out.

    All rows of claimed tickers are busy.  Only copies of claimed rows are compared
    with each other, not the whole queue; a claim is small, so it is broadcast.
    """
    mine = taken.select(*[F.col(c).alias(f"_{c}") for c in QUEUE_COLUMNS], F.col("taken").alias("_taken"))
    same = functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in QUEUE_COLUMNS])
    matched = queue.select(*QUEUE_COLUMNS).join(F.broadcast(mine), same, "left")
    copies = Window.partitionBy(*QUEUE_COLUMNS).orderBy("_taken")
    claimed = matched.where("_taken is not null").withColumn("claimed", F.row_number().over(copies) <= F.col("_taken"))
    others = matched.where("_taken is null").withColumn("claimed", F.lit(False))
    rows = claimed.unionByName(others).select(*QUEUE_COLUMNS, "claimed")
    tickers = taken.select(F.col("ticker").alias("_ticker")).distinct()
    busy = F.when(F.col("_ticker").isNotNull(), BUSY).otherwise(F.col("status"))
    return rows.join(F.broadcast(tickers), F.col("ticker") == F.col("_ticker"), "left").withColumn("status", busy).drop("_ticker")


def after_claims(rows: DataFrame, claims: DataFrame) -> DataFrame:
    """Queue rows with the status that a log of claims gives them.

    A claim makes all rows of its tickers busy that were queued before it; ``since``
    is the number of the last claim made before a row was queued.
    """
    latest = claims.groupBy(F.col("ticker").alias("_ticker")).agg(F.max("claim").alias("_claim"))
    busy = F.when(F.col("_claim") > F.col("since"), BUSY).otherwise(F.col("status"))
    known = rows.join(latest, F.col("ticker") == F.col("_ticker"), "left").withColumn("status", busy)
    return known.select(*QUEUE_COLUMNS)


def claimed_batch(live: DataFrame) -> DataFrame:
    """The rows that the latest claim handed out, as the claimer gets them."""
    return live.where("claimed").withColumn("status", F.lit(READY)).select(*QUEUE_COLUMNS)


def queue_status_counts(queue: DataFrame) -> DataFrame:
    """Per status (null its own group): rows, distinct pairs, distinct tickers, oldest date."""
    return queue.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("author", "ticker").alias("n_pairs"),
        F.countDistinct("ticker").alias("n_tickers"),
        F.min("first_mention_date").alias("oldest_date"),
    )


def repeated_queue_pairs(queue: DataFrame) -> DataFrame:
    """Pairs queued more than once, with their dates and the distinct statuses they carry."""
    pairs = queue.groupBy("author", "ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("first_mention_date").alias("n_dates"),
        F.min("first_mention_date").alias("min_date"),
        F.max("first_mention_date").alias("max_date"),
        F.sort_array(F.collect_set("status")).alias("statuses"),
    )
    return pairs.where(F.col("n_rows") >= 2)


def queued_mentions(queue: DataFrame) -> DataFrame:
    """One mention per queued ``(author, ticker)``: its earliest non-null date, any status."""
    dated = queue.where(F.col("first_mention_date").isNotNull())
    return dated.groupBy("author", "ticker").agg(F.min("first_mention_date").alias("first_mention_date"))


def pending_mentions(queue: DataFrame) -> DataFrame:
    """Distinct ``(author, ticker, first_mention_date)`` of ready rows with a date."""
    ready = filter_pending(queue).where(F.col("first_mention_date").isNotNull())
    return ready.select("author", "ticker", "first_mention_date").distinct()


# The current row of a queued mention: earliest date, busy once any of its rows is, and queued when it was first written.
CURRENT_QUEUE = f"""SELECT author, ticker, min(first_mention_date) AS first_mention_date,
  CASE WHEN bool_or(status = '{BUSY}') THEN '{BUSY}' ELSE '{READY}' END AS status,
  min(struct(written, queued_at)).queued_at AS queued_at, min(written) AS written
FROM {{changes}} GROUP BY author, ticker"""


def new_queue_rows(new: DataFrame, run_time: Column) -> DataFrame:
    """Fresh first mentions as queue rows: ``ready``, queued at ``run_time``."""
    return new.select(
        "author", "ticker", "first_mention_date", F.lit(READY).alias("status"), run_time.cast("timestamp").alias("queued_at")
    )


def quote_requests(queue: DataFrame) -> DataFrame:
    """Per ticker with ready rows: the earliest non-null first-mention date to fetch bars from."""
    ready = filter_pending(queue).where(F.col("first_mention_date").isNotNull())
    return ready.groupBy("ticker").agg(F.min("first_mention_date").alias("start_date"))


def quote_history(queue: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars of each requested ticker from 00:00 UTC of its start date on, as stored."""
    req = quote_requests(queue).select("ticker", utc_midnight("start_date").alias("_from"))
    joined = bars.join(req, (bars["ticker"] == req["ticker"]) & (bars["bar_ts"] >= req["_from"]), "left_semi")
    return joined.select("ticker", "bar_ts", "open", "high", "low", "close")


def claim_batches(queue: DataFrame, size: int = CLAIM_SIZE) -> DataFrame:
    """Drain the ready rows in claims of ``size``, as repeated ``next_pending`` + ``mark_status``.

    Each claim takes the first ``size`` ready rows in claim order and marks every
    row of their tickers busy, so the next claim starts at the first row of the
    ticker after the one holding the claim's last row.  With ready rows numbered
    in claim order, the claim starting at position ``f`` is followed by the one
    at ``last(ticker_of(f + size - 1)) + 1``.  The chain of claims from position
    1 is found by pointer doubling: each round doubles the jump length with one
    self-join, so the rounds grow with the logarithm of the number of claims and
    no step gathers the queue into one task.
    """
    from tickerwake.operators.ordering import with_position

    spark = queue.sparkSession
    ready = with_position(filter_pending(queue).select(*QUEUE_COLUMNS), claim_order(), "pos").checkpoint(eager=True)
    spans = ready.groupBy("ticker").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    row_ticker = ready.select(F.col("pos").alias("_end"), F.col("ticker").alias("_end_ticker"))
    nodes = spans.select(F.col("first").alias("_next"))
    # A claim whose last slot lies past the final ready row drains the queue: the
    # slot finds no row, so the claim has no successor.
    nxt = (
        spans.select(F.col("first").alias("node"), (F.col("first") + (size - 1)).alias("_end"))
        .join(row_ticker, "_end", "left")
        .join(spans.select(F.col("ticker").alias("_end_ticker"), (F.col("last") + 1).alias("_next")), "_end_ticker", "left")
        .join(nodes.withColumn("_exists", F.lit(True)), "_next", "left")
        .select("node", F.when(F.col("_exists"), F.col("_next")).alias("jump"))
        .checkpoint(eager=True)
    )
    path = spark.createDataFrame([(1, 0)], "node long, depth long").join(
        nxt.select("node"), "node", "left_semi"
    ).checkpoint(eager=True)
    jumps, step, known = nxt, 1, path.count()
    while True:
        reached = path.join(jumps, "node").where(F.col("jump").isNotNull()).select(
            F.col("jump").alias("node"), (F.col("depth") + step).alias("depth")
        )
        path = path.unionByName(reached).dropDuplicates(["node"]).checkpoint(eager=True)
        found = path.count()
        if found == known:
            break
        known = found
        twice = jumps.alias("a").join(jumps.alias("b"), F.col("a.jump") == F.col("b.node"), "left")
        jumps = twice.select(F.col("a.node").alias("node"), F.col("b.jump").alias("jump")).checkpoint(eager=True)
        step *= 2
    # Slots past the final ready row find no row and drop out of the join.
    claimed = path.select(
        (F.col("depth") + 1).cast("int").alias("batch"),
        F.explode(F.sequence(F.col("node"), F.col("node") + (size - 1))).alias("pos"),
    )
    return claimed.join(ready, "pos").select("batch", *QUEUE_COLUMNS)
