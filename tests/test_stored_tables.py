"""What jobs write: strict response bodies, reports, numbered writes, versions, tables laid out by ticker."""

import datetime as dt

import pytest

from tests.builders import bar, bars_df, queue_df, responses_df, stored_df
from tickerwake.operators.quotes import flatten_candles, parse_quote_json, response_outcomes
from tickerwake.plans.jobs import (
    create_queue_table,
    create_results_table,
    job_table,
    merge_results_job,
    publish_report_job,
    upsert_queue_job,
)
from tickerwake.sources.sinks import compact, expire_versions, publish_version, upsert, versions
from tickerwake.sources.tables import KeyRange, jdbc_options
from tickerwake.sources.ticker_store import create_ticker_table, rows_of_tickers
from tickerwake.streaming.jobs import create_daily_tables, facts_of_days
from pyspark.sql import functions as F

DAY, NOW, FUTURE = dt.date(2023, 1, 2), dt.datetime(2024, 1, 1), dt.datetime(2099, 1, 1)

# Response bodies made up for this test.
BODIES = {
    '{"candles":[{"close":1}]}': ("ok", 1),
    ' {"candles":[{"close":1}]}\n': ("ok", 1),
    '{"candles":[1,{"open":1,"datetime":0}]}': ("ok", 2),
    '{"candles":[]}': ("no_candles", 0),
    '{"candles":5}': ("no_candles", 0),
    '{"candles":null}': ("no_candles", 0),
    '{"error":"x"}': ("no_candles", 0),
    '{"candles":[{"close":1}]}] }': ("malformed", 0),
    '{"candles":[{"close":1}]}] <b>{}': ("malformed", 0),
    '{"a":1}] [{"b":2}': ("malformed", 0),
    '{"a":1}{"b":2}': ("malformed", 0),
    '{"candles":[{"close":1}': ("malformed", 0),
    "{'candles':[]}": ("malformed", 0),
    '[{"candles":[1]}]': ("malformed", 0),
    "null": ("malformed", 0),
    "<html></html>": ("malformed", 0),
    "": ("malformed", 0),
    None: ("malformed", 0),
}


def test_bodies_are_judged_as_a_whole_and_candles_one_by_one(spark):
    responses = responses_df(spark, [(i, "T", NOW, NOW, body) for i, body in enumerate(BODIES)])
    outcomes = {row.request_id: (row.outcome, row.n_candles) for row in response_outcomes(responses).collect()}
    assert outcomes == dict(enumerate(BODIES.values()))
    parsed = {row.request_id: row for row in parse_quote_json(responses).collect()}
    assert [parsed[i].parse_ok for i in parsed] == [outcomes[i][0] != "malformed" for i in parsed]
    assert [parsed[i].candles for i in (3, 4, 5, 7)] == [[], None, None, None]
    rows = sorted(tuple(row)[:6] for row in flatten_candles(responses).where("request_id = 2").collect())
    assert rows == [(2, 1, "T", None, None, None), (2, 2, "T", dt.datetime(1970, 1, 1), 1.0, None)]


def test_a_report_keeps_every_row_and_text(spark):
    texts = ["a\rb", "a\r\nb", "a\nb", "\\N", "\\e", "\\\\e", "", '"', '""', "a,b", " a ", "\\", "é🎉", "author"]
    stored = stored_df(spark, [(text, "T", DAY, 0.5, None, float("nan"), 1e-4, NOW) for text in texts])
    report = publish_report_job(stored, job_table(spark, "odd_report")).orderBy("line").collect()
    assert [row.author for row in report] == sorted(texts)
    assert {tuple(row)[3:] for row in report} == {("2023-01-02", "0.5000000000", None, "NaN", "0.0001000000")}


def test_new_results_replace_stored_ones_from_the_future(spark):
    table = job_table(spark, "merged")
    create_results_table(spark, table, stored_df(spark, [("a", "T", DAY, 1.0, 1.0, 1.0, 1.0, FUTURE), ("b", "T", DAY, 2.0, 2.0, 2.0, 2.0, FUTURE)]))
    fresh = spark.createDataFrame([("a", "T", DAY, 3.0, 3.0, 3.0, 3.0)], "author string, ticker string, first_mention_date date, "
                                  "high_delta double, low_delta double, close_delta double, open_delta double")
    for _ in range(2):
        merged = {row.author: (row.high_delta, row.computed_at) for row in merge_results_job(fresh, F.lit(NOW), table).collect()}
        assert merged == {"a": (3.0, NOW), "b": (2.0, FUTURE)}
        compact(spark, table)
    later = merge_results_job(fresh.withColumn("high_delta", F.lit(4.0)), F.lit(NOW - dt.timedelta(9)), table)
    assert later.where("author = 'a'").first().high_delta == 4.0


def test_queued_mentions_keep_the_time_they_were_stored_with(spark):
    table = job_table(spark, "queue")
    create_queue_table(spark, table, queue_df(spark, [("a", "T", DAY, "busy", FUTURE), ("a", "T", None, None, FUTURE + dt.timedelta(1))]))
    new = spark.createDataFrame([("a", "T", DAY - dt.timedelta(1)), ("b", "T", DAY)], "author string, ticker string, first_mention_date date")
    expected = {("a", "T", DAY - dt.timedelta(1), "busy", FUTURE), ("b", "T", DAY, "ready", NOW)}
    assert {tuple(row) for row in upsert_queue_job(new, F.lit(NOW), table).collect()} == expected
    compact(spark, table)
    assert {tuple(row) for row in upsert_queue_job(new, F.lit(FUTURE), table).collect()} == expected


@pytest.mark.parametrize("keep", [1, 3])
def test_old_versions_go_and_the_current_one_stays(spark, keep):
    view = job_table(spark, "versioned")
    for run in range(10):
        current = publish_version(spark.range(run, run + 1), view)
        assert expire_versions(spark, view, keep) == []
        assert current.first().id == spark.table(view).first().id == run
        assert [spark.table(name).first().id for name in versions(spark, view)] == [*range(run, -1, -1)][:keep]
    database, name = view.split(".")
    assert sum(table.name.startswith(name) for table in spark.catalog.listTables(database)) == keep + 1


def test_only_the_buckets_of_wanted_tickers_are_read(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(n) for n in range(20)]
    bars = bars_df(spark, [bar(f"T{i}", day, 1.0, 1.0, 1.0, float(i)) for i in range(200) for day in days])
    table = job_table(spark, "ticker_bars")
    create_ticker_table(bars, table)
    assert spark.table(table).count() == bars.count()
    found = rows_of_tickers(spark, table, spark.createDataFrame([("T7",), ("T7",), ("none",)], "ticker string"))
    assert found.columns == bars.columns and found.count() == len(days)
    rows = found.collect()
    assert {row.ticker for row in rows} == {"T7"}
    scanned = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ticker_bucket" in scanned or "ticker_bucket" in scanned.split("PartitionFilters")[1][:120]


def rows_scanned(frame) -> int:
    """Rows that left the file scans of a frame when it was collected."""
    def scans(plan):
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return scans(plan.executedPlan())
        if name.endswith("QueryStageExec"):
            return scans(plan.plan())
        own = [plan.metrics().apply("numOutputRows").value()] if name == "FileSourceScanExec" else []
        children = plan.children()
        return own + [found for i in range(children.size()) for found in scans(children.apply(i))]

    frame.collect()
    return sum(scans(frame._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize("compacted", [False, True])
def test_only_files_with_the_days_of_a_batch_are_read(spark, compacted):
    facts, counts = job_table(spark, f"facts_{compacted}"), job_table(spark, f"counts_{compacted}")
    create_daily_tables(spark, facts, counts)
    days = [DAY + dt.timedelta(n) for n in range(10)]
    for day in days:
        new = spark.range(30_000).select(F.concat(F.lit("T"), "id").alias("ticker"), F.lit(day).alias("day"), "id", F.lit("a").alias("author"))
        upsert(new, facts)
    if compacted:
        compact(spark, facts, "day")
    touched = spark.createDataFrame([("T7", days[3]), ("T8", days[3])], "ticker string, day date")
    found = facts_of_days(spark.table(facts), touched)
    assert rows_scanned(found) < 100_000  # of 300,000
    assert sorted(map(tuple, found.collect())) == [("T7", days[3], 7, "a"), ("T8", days[3], 8, "a")]


def test_key_ranges_are_read_in_parts():
    assert jdbc_options("SELECT 1") == jdbc_options("SELECT 1", KeyRange("id", 5, 9)) == {"query": "SELECT 1"}
    options = jdbc_options("SELECT id FROM posts", KeyRange("id", 1, 2001, 1000))
    assert options.pop("dbtable") == "(SELECT id FROM posts) AS found"
    assert options == {"partitionColumn": "id", "lowerBound": "1", "upperBound": "2002", "numPartitions": "3"}
