"""Tables laid out by ticker, so that a few tickers are read from a few files.

A table is partitioned by a hash of the ticker, and its files are sorted by ticker
and carry a Bloom filter of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
BUCKET = "ticker_bucket"
_LISTED = 1_000  # up to so many tickers are also looked up in the files' statistics and Bloom filters


def ticker_bucket(ticker: Column) -> Column:
    return F.pmod(F.xxhash64(ticker), F.lit(BUCKETS)).cast("int")


def _by_ticker(rows: DataFrame) -> DataFrame:
    placed = rows.withColumn(BUCKET, ticker_bucket(F.col("ticker")))
    return placed.repartition(BUCKET).sortWithinPartitions(BUCKET, "ticker")


def create_ticker_table(rows: DataFrame, table: str) -> None:
    """Write ``rows``, which have a column ``ticker``, as a table laid out by ticker, in place of one of that name."""
    writer = _by_ticker(rows).write.format("parquet").partitionBy(BUCKET)
    writer.option("parquet.bloom.filter.enabled#ticker", "true").mode("overwrite").saveAsTable(table)


def append_by_ticker(rows: DataFrame, table: str) -> None:
    """Append ``rows`` to a table laid out by ticker."""
    _by_ticker(rows).select(*rows.sparkSession.table(table).columns).write.insertInto(table)


def rows_of_tickers(spark: SparkSession, table: str, wanted: DataFrame) -> DataFrame:
    """The rows of a table laid out by ticker whose ticker is in ``wanted``; other buckets are not read."""
    tickers = wanted.select("ticker").distinct()
    buckets = tickers.select(ticker_bucket(F.col("ticker"))).distinct().collect()  # at most BUCKETS numbers
    rows = spark.table(table).where(F.col(BUCKET).isin([row[0] for row in buckets]))
    few = [row[0] for row in tickers.limit(_LISTED + 1).collect()]
    if len(few) <= _LISTED:
        rows = rows.where(F.col("ticker").isin(few))
    return rows.join(tickers, "ticker", "left_semi").drop(BUCKET)
