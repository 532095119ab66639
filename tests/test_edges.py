"""Edge cases: caps, nulls, ties, bad responses, widths, dirty symbols, report text, claims."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from tests.builders import bar, bars_df, post, posts_df, queue_df, responses_df, stored_df
from tickerwake.functions.formats import delta_text
from tickerwake.operators import queue as qu
from tickerwake.operators.mentions import first_mentions, text_order_first_mentions
from tickerwake.operators.quotes import flatten_candles, response_outcomes
from tickerwake.operators.results import conform_to_width, numbered_report
from tickerwake.operators.returns import returns_since_mention
from tickerwake.plans.jobs import JobTables, full_refresh_job, publish_report_job
from tickerwake.session import job_database
from tickerwake.sources.sinks import read_report

D = dt.date


def _ts(day):
    return day.strftime("%a %b %d 15:00:00 +0000 %Y")


def test_oldest_posts_cap_drops_late_tickers(spark):
    # 201 cashtag posts; only the newest names NEW.
    rows = [post(i, _ts(D(2021, 1, 1) + dt.timedelta(days=i)), ["OLD"]) for i in range(200)]
    rows.append(post(1000, _ts(D(2021, 12, 1)), ["NEW"]))
    posts = posts_df(spark, rows)
    assert {r.ticker for r in first_mentions(posts).collect()} == {"OLD", "NEW"}
    assert {r.ticker for r in text_order_first_mentions(posts, max_posts=200).collect()} == {"OLD"}


def test_null_close_only_nulls_close_delta(spark):
    posts = posts_df(spark, [post(1, _ts(D(2021, 1, 4)), ["X"])])
    bars = bars_df(spark, [bar("X", D(2021, 1, 4), 1.0, 2.0, 0.5, None), bar("X", D(2021, 1, 5), 2.0, 4.0, 1.0, 3.0)])
    r = returns_since_mention(first_mentions(posts), bars).collect()[0]
    assert r.close_delta is None
    assert (r.high_delta, r.low_delta, r.open_delta) == (1.0, 1.0, 1.0)


def test_tied_bars_same_answer_under_any_partitioning(spark):
    posts = posts_df(spark, [post(1, _ts(D(2021, 1, 4)), ["X"])])
    rows = [
        bar("X", D(2021, 1, 4), 2.0, 2.0, 2.0, 2.0),
        bar("X", D(2021, 1, 4), 1.0, 9.0, 1.0, 1.0),
        bar("X", D(2021, 1, 4), 1.0, None, 1.0, 1.0),
        bar("X", D(2021, 1, 6), 3.0, 3.0, 3.0, 3.0),
        bar("X", D(2021, 1, 6), 5.0, 1.0, 1.0, 1.0),
    ]
    answers = set()
    for n in (1, 3, 5):
        bars = bars_df(spark, rows).repartition(n)
        answers.add(tuple(returns_since_mention(first_mentions(posts), bars).collect()[0]))
    assert len(answers) == 1
    # Earliest: least tuple at 01-04 is (1, null, 1, 1); latest: greatest at 01-06 is (5, 1, 1, 1).
    (row,) = answers
    assert row[3:] == (None, 0.0, 0.0, 4.0)


def test_bad_responses_give_no_bars(spark):
    responses = responses_df(
        spark,
        [
            (1, "AAA", dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1), '{"candles": []}'),
            (2, "BBB", dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1), '{"error": 1}'),
            (3, "CCC", dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1), "{bad"),
            (4, "DDD", dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1), None),
            (5, "EEE", dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1), "<html></html>"),
            (6, "FFF", dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1), '{"candles":[{"open":1,"datetime":0}]}'),
        ],
    )
    outcomes = {r.request_id: (r.outcome, r.n_candles) for r in response_outcomes(responses).collect()}
    assert outcomes == {
        1: ("no_candles", 0), 2: ("no_candles", 0), 3: ("malformed", 0),
        4: ("malformed", 0), 5: ("malformed", 0), 6: ("ok", 1),
    }
    bars = flatten_candles(responses).collect()
    assert [(b.request_id, b.ticker, b.open, b.close) for b in bars] == [(6, "FFF", 1.0, None)]


def test_no_bars_gives_empty_typed_result(spark):
    posts = posts_df(spark, [post(1, _ts(D(2021, 1, 4)), ["X"])])
    bars = bars_df(spark, [bar("Y", D(2021, 1, 4), 1.0, 1.0, 1.0, 1.0)])
    result = returns_since_mention(first_mentions(posts), bars)
    assert result.count() == 0
    assert result.columns == [
        "author", "ticker", "first_mention_date", "high_delta", "low_delta", "close_delta", "open_delta"
    ]


def test_width_rejects_without_truncating(spark):
    posts = posts_df(spark, [post(1, _ts(D(2021, 1, 4)), ["GOOGLE", "IBM"])])
    bars = bars_df(spark, [bar(t, D(2021, 1, 4), 1.0, 1.0, 1.0, 1.0) for t in ("GOOGLE", "IBM")])
    flagged = {r.ticker: r.accepted for r in conform_to_width(returns_since_mention(first_mentions(posts), bars)).collect()}
    assert flagged == {"GOOGLE": False, "IBM": True}


def test_dirty_symbols_and_times(spark):
    # Made-up posts with deliberately broken entities and times.
    posts = posts_df(
        spark,
        [
            post(1, _ts(D(2021, 1, 4)), [], entities=False),
            post(2, _ts(D(2021, 1, 4)), [None, "  ", "　aapl\t", " AAPL", "msft "]),
            post(3, "Jan 04 15:00:00 +0000 2021", ["GONE"]),
            post(4, "", ["GONE"]),
            post(5, None, ["GONE"]),
            post(6, "Mon Jan 04 15:00:00 +0100 2021", ["GONE"]),
        ],
    )
    got = sorted((r.ticker, r.first_mention_date) for r in first_mentions(posts).collect())
    assert got == [("AAPL", D(2021, 1, 4)), ("MSFT", D(2021, 1, 4))]
    assert first_mentions(posts_df(spark, [])).count() == 0


def test_delta_text(spark):
    df = spark.createDataFrame([(0.0001,), (None,), (-2.0,), (float("nan"),), (float("inf"),)], "x double")
    assert [r[0] for r in df.select(delta_text("x")).collect()] == [
        "0.0001000000", None, "-2.0000000000", "NaN", "Infinity"
    ]


def _stored(n):
    return [
        ("a", f"T{i:04d}", D(2021, 1, 1), 0.1, 0.2, 0.3, 0.4, dt.datetime(2024, 1, 1)) for i in range(n)
    ]


def test_report_replaces_previous_and_has_one_header(spark):
    table = f"{job_database(spark)}.test_report"
    publish_report_job(stored_df(spark, _stored(1500)), table)
    got = publish_report_job(stored_df(spark, _stored(2)), table)
    assert got.count() == 2
    raw = spark.table(table)
    assert raw.where(F.col("line") == "line").count() == 1
    assert sorted(r.line for r in got.collect()) == [1, 2]


def test_report_lines_follow_order(spark):
    rows = _stored(30)
    numbered = numbered_report(stored_df(spark, rows).repartition(7))
    lines = sorted((r.line, r.ticker) for r in numbered.collect())
    assert [t for _, t in lines] == sorted(r[1] for r in rows)


def test_full_refresh_is_rerunnable(spark):
    db = job_database(spark)
    tables = JobTables.in_database(db)
    posts = posts_df(spark, [post(1, _ts(D(2021, 1, 4)), ["X"]), post(2, _ts(D(2021, 1, 5)), ["Y"])])
    bars = bars_df(spark, [bar("X", D(2021, 1, 4), 1.0, 2.0, 1.0, 2.0), bar("X", D(2021, 1, 6), 2.0, 3.0, 1.0, 3.0)])
    first = sorted(tuple(r) for r in full_refresh_job(spark, posts, bars, tables).collect())
    first_report = sorted(tuple(r) for r in read_report(spark, tables.report).collect())
    second = sorted(tuple(r) for r in full_refresh_job(spark, posts, bars, tables).collect())
    assert first == second and len(first) == 1
    assert sorted(tuple(r) for r in read_report(spark, tables.report).collect()) == first_report
    assert spark.table(tables.first_mentions).count() == 2


def test_claims_of_twenty_five_distinct_tickers(spark):
    rows = [("a", f"T{i:02d}", D(2021, 1, 1), "ready", dt.datetime(2021, 1, 2)) for i in range(25)]
    queue = queue_df(spark, rows)
    sizes = sorted(
        (r.batch, r.n) for r in qu.claim_batches(queue).groupBy("batch").agg(F.count("*").alias("n")).collect()
    )
    assert sizes == [(1, 10), (2, 10), (3, 5)]
    batch = qu.next_pending(queue)
    assert {r.status for r in batch.collect()} == {"ready"}
    marked = qu.mark_status(queue, batch)
    assert marked.where(F.col("status") == "busy").count() == 10


def test_claims_with_shared_tickers(spark):
    # Two authors share each ticker: a claim of 10 rows covers five tickers and busies both rows of each.
    rows = [(a, f"T{i:02d}", D(2021, 1, 1), "ready", dt.datetime(2021, 1, 2)) for i in range(12) for a in ("a", "b")]
    rows.append(("c", "T00", None, "ready", dt.datetime(2021, 1, 3)))
    got = qu.claim_batches(queue_df(spark, rows)).collect()
    per_batch = {}
    for r in got:
        per_batch.setdefault(r.batch, []).append((r.ticker, r.author))
    assert sorted(per_batch[1])[:3] == [("T00", "a"), ("T00", "b"), ("T00", "c")]
    assert len(per_batch[1]) == 10 and len(per_batch[2]) == 10 and len(per_batch[3]) == 4
    assert ("T04", "b") not in per_batch[1] + per_batch[2] + per_batch[3]


def test_positions_split_a_hot_group_of_copies(spark):
    from tickerwake.operators.ordering import with_position

    # A third of the rows are copies of one made-up bar.
    rows = [("HOT", 1)] * 3000 + [(f"T{i:04d}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "ticker string, n int").repartition(8)
    placed = with_position(df, [F.col("ticker").asc(), F.col("n").asc()], "pos")
    assert sorted(r.pos for r in placed.collect()) == list(range(1, 9001))
    per_task = placed.where(F.col("ticker") == "HOT").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) > 1


def test_failed_report_keeps_previous(spark):
    from tickerwake.sources.sinks import publish_report

    table = f"{job_database(spark)}.test_report_fail"
    good = publish_report_job(stored_df(spark, _stored(3)), table)
    before = sorted(tuple(r) for r in good.collect())
    rows = numbered_report(stored_df(spark, _stored(5)))
    # A made-up failure while the new report is being written.
    broken = rows.withColumn("author", F.when(F.col("line") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("author")))
    with pytest.raises(Exception):
        publish_report(broken, table)
    assert sorted(tuple(r) for r in read_report(spark, table).collect()) == before
