"""Streaming jobs: equal to their batch statement under any batch split, stops and restarts."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.builders import bar, bars_df, post, posts_df
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows
from tickerwake.plans import inputs
from tickerwake.plans.mention_queries import TIMELINE_INGEST_SQL
from tickerwake.plans.price_queries import QUOTE_INGEST_SQL
from tickerwake.schemas import MENTION_QUEUE, PRICE_BARS, QUOTE_RESPONSES, RESULTS, TIMELINE_POSTS
from tickerwake.sources.ticker_store import create_ticker_table
from tickerwake.streaming import jobs as sj
from tickerwake.streaming import queries as sq


def split_landed(data_dir: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Copy a landed table into ``parts`` files (landing order kept); return folder and file paths."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix=f"tickerwake-{name}-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}.parquet.{i:03d}")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def staged(paths: list[str], keep: int) -> str:
    """A folder holding the first ``keep`` files, as if the rest had not landed yet."""
    folder = tempfile.mkdtemp(prefix="tickerwake-landing-")
    for p in paths[:keep]:
        os.symlink(p, os.path.join(folder, os.path.basename(p)))
    return folder


def land_rest(folder: str, paths: list[str], keep: int) -> None:
    for p in paths[keep:]:
        os.symlink(p, os.path.join(folder, os.path.basename(p)))


@pytest.fixture(scope="module")
def tables(spark):
    from tickerwake.session import job_database

    db = job_database(spark)
    return lambda name: f"{db}.test_{name}"


def _two_runs(spark, start, name, schema, data_dir, parts=5, keep=2):
    """Run a stream over the first files, stop, land the rest and restart on the same checkpoint."""
    _, paths = split_landed(data_dir, name, parts)
    landing = staged(paths, keep)
    checkpoint = tempfile.mkdtemp(prefix="tickerwake-stream-ckpt-")
    start(sj.landed_stream(spark, landing, name, schema, files_per_batch=1), checkpoint).awaitTermination()
    land_rest(landing, paths, keep)
    start(sj.landed_stream(spark, landing, name, schema, files_per_batch=1), checkpoint).awaitTermination()
    # A third run finds nothing new and must change nothing.
    start(sj.landed_stream(spark, landing, name, schema, files_per_batch=2), checkpoint).awaitTermination()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_mentions_stream_restart(spark, data_root, tables, folder):
    data_dir = os.path.join(data_root, folder)
    table = tables("fm")
    sj.create_first_mention_table(spark, table)
    _two_runs(spark, lambda s, c: sj.start_first_mentions(s, table, c), "timeline_posts", TIMELINE_POSTS, data_dir)
    got = spark.table(table).select("author", "ticker", "first_mention_date", "status")
    assert_same_rows(spark_rows(got), duckdb_rows(sq.STREAMING_FIRST_MENTIONS_SQL, data_dir))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_mentions_stream_restart(spark, data_root, tables, folder):
    data_dir = os.path.join(data_root, folder)
    facts, counts = tables("facts"), tables("counts")
    sj.create_daily_tables(spark, facts, counts)
    _two_runs(
        spark, lambda s, c: sj.start_daily_mentions(s, facts, counts, c), "timeline_posts", TIMELINE_POSTS, data_dir
    )
    got = spark.table(counts).select("ticker", "day", "n_posts", "n_authors")
    assert_same_rows(spark_rows(got), duckdb_rows(sq.DAILY_TICKER_MENTIONS_STREAM_SQL, data_dir))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timeline_ingest_stream_restart(spark, data_root, tables, folder):
    data_dir = os.path.join(data_root, folder)
    table = tables("posts")
    sj.create_posts_table(spark, table)
    _two_runs(spark, lambda s, c: sj.start_timeline_ingest(s, table, c), "timeline_posts", TIMELINE_POSTS, data_dir)
    assert_same_rows(spark_rows(sj.clean_posts_view(spark.table(table))), duckdb_rows(TIMELINE_INGEST_SQL, data_dir))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quote_bars_stream_restart(spark, data_root, tables, folder):
    data_dir = os.path.join(data_root, folder)
    bars, quarantine = tables("bars"), tables("quarantine")
    sj.create_bar_tables(spark, bars, quarantine)
    _two_runs(
        spark, lambda s, c: sj.start_quote_bars(s, bars, quarantine, c), "quote_responses", QUOTE_RESPONSES, data_dir,
        parts=4,
    )
    got = spark.table(bars).select("ticker", "bar_ts", "open", "high", "low", "close", "request_id")
    assert_same_rows(spark_rows(got), duckdb_rows(QUOTE_INGEST_SQL, data_dir))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_returns_restart(spark, data_root, tables, folder):
    data_dir = os.path.join(data_root, folder)
    table = tables("incremental")
    sj.create_incremental_results(spark, table)
    bars = tables("ticker_bars")
    create_ticker_table(inputs.bars(spark, data_dir), bars)
    _two_runs(
        spark, lambda s, c: sj.start_incremental_returns(s, bars, table, c), "mention_queue", MENTION_QUEUE, data_dir
    )
    got = spark.table(table).select(*RESULTS.fieldNames())
    assert_same_rows(spark_rows(got), duckdb_rows(sq.INCREMENTAL_RETURNS_SQL, data_dir))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_compacted_after_every_batch(spark, data_root, tables, folder, monkeypatch):
    monkeypatch.setattr(sj, "COMPACT_EVERY", 1)
    data_dir = os.path.join(data_root, folder)
    table = tables("posts_compacted")
    sj.create_posts_table(spark, table)
    _two_runs(spark, lambda s, c: sj.start_timeline_ingest(s, table, c), "timeline_posts", TIMELINE_POSTS, data_dir)
    assert_same_rows(spark_rows(sj.clean_posts_view(spark.table(table))), duckdb_rows(TIMELINE_INGEST_SQL, data_dir))
    assert spark.table(f"{table}_changes").count() == spark.table(table).count()


def test_live_returns_follow_late_posts_and_bars(spark, tables, tmp_path):
    """Each batch brings one file of either feed, and the whole input is read in two runs."""
    posts, bars, results = tables("live_mentions"), tables("live_bars"), tables("live_results")
    sj.create_live_tables(spark, posts, bars, results)
    day = dt.date(2021, 1, 4)
    landed = [
        posts_df(spark, [post(2, "Wed Jan 06 15:00:00 +0000 2021", ["UP", "LATE"])]),
        bars_df(spark, [bar("UP", day + dt.timedelta(2), 4.0, 4.0, 4.0, 4.0), bar("UP", day + dt.timedelta(3), 6.0, 6.0, 6.0, 6.0)]),
        posts_df(spark, [post(1, "Mon Jan 04 15:00:00 +0000 2021", ["up"]), post(2, "Wed Jan 06 15:00:00 +0000 2021", ["UP", "LATE"])]),
        bars_df(spark, [bar("UP", day, 2.0, 2.0, 2.0, 2.0), bar("LATE", day + dt.timedelta(9), 5.0, 5.0, 5.0, 5.0)]),
    ]
    expected = [{}, {"UP": (day + dt.timedelta(2), 0.5)}, {"UP": (day, 0.5)}, {"UP": (day, 2.0), "LATE": (day + dt.timedelta(2), 0.0)}]
    for folder in ("timeline_posts.parquet", "price_bars.parquet"):
        (tmp_path / folder).mkdir()
    for i, (rows, result) in enumerate(zip(landed, expected, strict=True)):
        rows.write.mode("append").parquet(str(tmp_path / ("price_bars.parquet" if i % 2 else "timeline_posts.parquet")))
        streams = [sj.landed_stream(spark, str(tmp_path), name, schema) for name, schema in (("timeline_posts", TIMELINE_POSTS), ("price_bars", PRICE_BARS))]
        sj.start_live_returns(*streams, posts, bars, results, str(tmp_path / "checkpoint")).awaitTermination()
        assert {row.ticker: (row.first_mention_date, row.close_delta) for row in spark.table(results).collect()} == result
