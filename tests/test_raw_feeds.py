"""Raw timeline pages and claims on the live queue, by hand-worked rows."""

import datetime as dt
import json

from tests.oracle import assert_same_rows, spark_rows
from tickerwake.operators.coverage import crawl_coverage
from tickerwake.operators.pages import with_page_posts
from tickerwake.operators.queue import QUEUE_COLUMNS, claimed_batch
from tickerwake.plans import inputs
from tickerwake.plans import mention_queries as mq
from tickerwake.plans import queue_queries as qq
from tickerwake.plans import return_queries as rq
from tickerwake.plans.jobs import add_to_live_queue, claim_job, create_live_queue, job_table, live_queue, timeline_pages_job
from tickerwake.schemas import MENTION_QUEUE, TIMELINE_PAGES, TIMELINE_POSTS

EARLY, LATE = dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2)


def test_posts_of_usable_pages_only(spark):
    # Page bodies made up for this test.
    post = {"id": 1, "created_at": "Mon", "text": "aé\n$X", "retweet_count": 2, "entities": {"symbols": [{"text": "X", "indices": [3, 5]}]}}
    newer = post | {"text": "newer", "favorite_count": 5, "entities": None}
    bodies = [
        (1, EARLY, json.dumps([post, {"text": "no id"}, {"id": 2}])), (2, LATE, json.dumps([post, newer])), (3, EARLY, "[]"),
        (4, LATE, json.dumps(post)), (5, LATE, json.dumps([{"id": 9}, post])[:-3]), (6, LATE, "<html>"), (7, LATE, ""), (8, LATE, None),
        (9, LATE, json.dumps([{"id": 9}]) + " x"), (10, LATE, "null"), (11, LATE, '[{"id":1}], "x":[2]'), (12, LATE, '[{"id":1}]} x]'),
        (13, EARLY, '[1, {"id":3}, null, [4]]'),
    ]
    pages = spark.createDataFrame([(i, "ann", None, at, body) for i, at, body in bodies], TIMELINE_PAGES)
    quarantine = job_table(spark, "page_quarantine")
    got = timeline_pages_job(pages, job_table(spark, "page_posts"), quarantine)
    assert got.columns == TIMELINE_POSTS.fieldNames()
    rows = {row.id: row for row in got.collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[1].text, rows[1].repost_count, rows[1].favorite_count, rows[1].entities, rows[1].fetched_at) == ("newer", 2, 5, None, LATE)
    assert (rows[2].author, rows[2].text, rows[2].fetched_at) == ("ann", None, EARLY)
    assert sorted(row.page_id for row in spark.table(quarantine).collect()) == [4, 5, 6, 7, 8, 9, 10, 11, 12]


def test_claims_go_on_from_the_stored_queue(spark):
    day = dt.date(2023, 1, 1)
    rows = [("a", "T1", day, "ready", EARLY)] * 3 + [("b", "T1", None, "busy", EARLY), ("c", "T2", None, "ready", EARLY), ("d", "T3", day, None, LATE)]
    live = job_table(spark, "live_queue")
    create_live_queue(spark.createDataFrame(rows, MENTION_QUEUE), live)
    first = claim_job(spark, live, 2)
    assert claimed_batch(first).collect() == [rows[0], rows[0]]
    after = sorted((row.author, row.status or "", row.claimed) for row in first.collect())
    assert after == [("a", "busy", False), ("a", "busy", True), ("a", "busy", True), ("b", "busy", False), ("c", "ready", False), ("d", "", False)]
    assert claimed_batch(claim_job(spark, live, 2)).collect() == [rows[4]]
    assert claimed_batch(claim_job(spark, live, 2)).collect() == []
    assert spark.table(f"{live}_claims").count() == 2  # one row for the equal rows of the first claim, one for the second
    add_to_live_queue(spark.createDataFrame([("e", "T1", day, "ready", LATE)], MENTION_QUEUE), live)
    assert [row.author for row in live_queue(spark, live).where("status = 'ready'").collect()] == ["e"]
    assert [row.author for row in claimed_batch(claim_job(spark, live, 2)).collect()] == ["e"]
    assert sorted((row.author, row.status or "", row.claimed) for row in first.collect()) == after  # as that claim left it


def test_claims_equal_the_batches_of_draining_the_queue(spark, sf001):
    batches = qq.claim_batches(spark, sf001)
    first = qq.claim_from_queue(spark, sf001)
    assert first.count() == inputs.queue(spark, sf001).count()
    assert_same_rows(spark_rows(claimed_batch(first)), spark_rows(batches.where("batch = 1").select(*QUEUE_COLUMNS)))


def test_raw_feeds_give_the_returns_of_their_posts_and_bars(spark, sf001):
    from tickerwake.operators.mentions import first_mentions
    from tickerwake.operators.returns import returns_since_mention
    from tickerwake.plans import price_queries as pq

    got = rq.refresh_from_raw_feeds(spark, sf001)
    expected = returns_since_mention(first_mentions(mq.timeline_pages_ingest(spark, sf001)), pq.quote_ingest(spark, sf001))
    assert got.count() > 0
    assert_same_rows(spark_rows(got), spark_rows(expected))
    again = rq.refresh_from_raw_feeds(spark, sf001)
    assert_same_rows(spark_rows(got), spark_rows(again))  # the first run's frame is still readable


def test_crawl_coverage_joins_what_pages_cover(spark):
    # Page bodies made up for this test.
    body = lambda *ids: json.dumps([{"id": i} for i in ids])
    pages = [
        ("gap", None, body(100, 90)), ("gap", 89, body(85, 80)), ("gap", 89, body(85, 80)), ("gap", 70, body(60)), ("gap", 50, "<html>"),
        ("whole", None, body(9, 7)), ("whole", 6, body(5)), ("whole", 4, "[]"), ("none", None, "[]"), ("broken", 5, "[{"),
        ("ids", 9, '[{"text":"no id"}]'), ("nested", None, body(50, 1)), ("nested", 30, body(20, 10)), ("nested", 60, body(52, 51)),
    ]
    frame = spark.createDataFrame([(i, author, max_id, EARLY, text) for i, (author, max_id, text) in enumerate(pages)], TIMELINE_PAGES)
    got = {tuple(row) for row in crawl_coverage(with_page_posts(frame)).collect()}
    assert got == {
        ("gap", 100, 80, 79, True), ("gap", 70, 60, 59, False), ("whole", 9, None, None, True), ("none", None, None, None, True),
        ("broken", None, None, None, False), ("ids", None, None, None, False), ("nested", 60, 1, 0, True),
    }
