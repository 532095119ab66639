"""The landed tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerwake.session import use_utc
from tickerwake.sources.tables import read_landed


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(use_utc(spark), data_dir, "timeline_posts")


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(use_utc(spark), data_dir, "price_bars")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(use_utc(spark), data_dir, "quote_responses")


def queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(use_utc(spark), data_dir, "mention_queue")


def stored_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(use_utc(spark), data_dir, "stored_returns")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(use_utc(spark), data_dir, "watched_accounts")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(use_utc(spark), data_dir, "timeline_pages")
