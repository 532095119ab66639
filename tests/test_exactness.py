"""Results that must be exact on awkward input: links, response bodies, report text, tables stored as folders."""

import os

import pytest

from tickerwake.functions.formats import delta_text
from tickerwake.operators.graph import connected_components
from tickerwake.operators.quotes import response_outcomes
from tickerwake.schemas import QUOTE_RESPONSES, TIMELINE_POSTS
from tickerwake.session import job_database
from tickerwake.sources.sinks import publish_report
from tickerwake.streaming.jobs import landed_stream


def test_a_long_chain_in_zigzag_order_is_one_component(spark):
    low, high = range(60), range(119, 59, -1)
    chain = [node for pair in zip(low, high, strict=True) for node in pair]
    links = [(f"T{a:03}", f"T{b:03}") for a, b in zip(chain, chain[1:], strict=False)]
    links += [("X", "X"), ("Y", None), ("Z1", "Z2"), ("Z2", "Z1")]
    got = {tuple(row) for row in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {(f"T{n:03}", "T000") for n in range(1, 120)} | {("Z2", "Z1")}


# Response bodies made up for this test.
BODIES = {
    '\n\t{"candles": [{"close": 1.5}]} \n': "ok",
    '{"candles": []}': "no_candles",
    '{"error": "unknown symbol"}': "no_candles",
    '{"candles": [{"close": 1.5}]} trailing': "malformed",
    '{"candles": [{"close": 1.5}]}]': "malformed",
    "{'candles': [{'close': 1.5}]}": "malformed",
    '{"candles": []}{"candles": []}': "malformed",
    '{"candles": []},{"candles": []}': "malformed",
    '[{"candles": [{"close": 1.5}]}]': "malformed",
    '{"candles": [{"close": 1.': "malformed",
    "<html>busy</html>": "malformed",
    "null": "malformed",
    "": "malformed",
    None: "malformed",
}


def test_only_one_whole_json_object_is_a_response(spark):
    rows = [(i, "ABC", None, None, body) for i, body in enumerate(BODIES)]
    got = response_outcomes(spark.createDataFrame(rows, "request_id long, ticker string, period_start timestamp, fetched_at timestamp, body string"))
    assert {row.request_id: row.outcome for row in got.collect()} == dict(enumerate(BODIES.values()))
    assert "body" in QUOTE_RESPONSES.fieldNames()


def test_report_text_survives_the_round_trip(spark):
    texts = ["  spaces  ", "", None, 'a "quoted" word', "two\nlines", "comma, and \\ backslash", "'", "author"]
    rows = [(text, str(i)) for i, text in enumerate(texts)]
    got = publish_report(spark.createDataFrame(rows, "author string, ticker string"), f"{job_database(spark)}.test_exact_report")
    assert sorted(map(tuple, got.collect()), key=lambda row: row[1]) == rows


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_small_deltas_have_no_exponent(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([(0.0,), (1e-8,), (-2.5e-7,), (0.0001,), (-2.0,), (1e-11,)], "x double")
        texts = [row[0] for row in rows.select(delta_text("x")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert texts == ["0.0000000000", "0.0000000100", "-0.0000002500", "0.0001000000", "-2.0000000000", "0.0000000000"]


def test_streams_read_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    posts = spark.read.schema(TIMELINE_POSTS).parquet(os.path.join(sf001, "timeline_posts.parquet"))
    posts.repartition(3).write.parquet(str(tmp_path / "timeline_posts.parquet"))
    for folder in (sf001, str(tmp_path)):
        seen = []
        stream = landed_stream(spark, folder, "timeline_posts", TIMELINE_POSTS)
        query = stream.writeStream.foreachBatch(lambda batch, _, seen=seen: seen.append(batch.count())).option(
            "checkpointLocation", str(tmp_path / f"progress-{len(folder)}")
        )
        query.trigger(availableNow=True).start().awaitTermination()
        assert sum(seen) == posts.count()
