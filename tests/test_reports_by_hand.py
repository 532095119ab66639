"""Reports over a small data folder, with expected rows worked out by hand."""

import datetime as dt

import pytest

from tests.builders import FETCHED, bar, bars_df, post, posts_df, queue_df, stored_df
from tickerwake.plans import mention_queries as mq
from tickerwake.plans import price_queries as pq
from tickerwake.plans import queue_queries as qq
from tickerwake.plans import return_queries as rq
from tickerwake.plans import track_record_queries as tq
from tickerwake.schemas import BAR_VOLUMES, TICKER_LISTINGS, WATCHED_ACCOUNTS

JAN_4, JAN_5, FEB_1, FEB_2, FEB_3, APR_1 = [dt.date(2021, month, day) for month, day in ((1, 4), (1, 5), (2, 1), (2, 2), (2, 3), (4, 1))]


def at(day: dt.date, hour: int = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour))


def noon(day: dt.date) -> str:
    return day.strftime("%a %b %d 12:00:00 +0000 %Y")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: UP trebles and DOWN falls to a quarter; nobody names BAD, whose bars are faulty."""
    posts = [
        post(1, noon(JAN_4), ["UP"]), post(2, noon(JAN_5), ["up "]), post(3, noon(FEB_2), ["DOWN"]), post(4, noon(FEB_3), ["NONE"]),
        post(5, noon(JAN_5), ["UP"], "b"), post(6, noon(JAN_5), ["DOWN"], "b"), post(7, noon(APR_1), ["LATE"], "b"),
        post(8, "yesterday", ["UP"], "b"), post(9, noon(FEB_1), ["GAP"], "c"), post(10, noon(FEB_1), ["WHO"], "c"),
        post(11, noon(FEB_1), ["GAP"], "d"), post(11, noon(FEB_1), ["GAP"], "d"),
    ]
    first_up = bar("UP", JAN_4, 10.0, 12.0, 8.0, 10.0)
    bars = [
        first_up, first_up, bar("UP", JAN_5, 20.0, 24.0, 10.0, 20.0), bar("UP", FEB_3, 30.0, 36.0, 15.0, 30.0),
        bar("DOWN", JAN_5, 8.0, 8.0, 8.0, 8.0), bar("DOWN", FEB_2, 4.0, 4.0, 4.0, 4.0), bar("DOWN", FEB_3, 2.0, 2.0, 1.0, 2.0),
        *[bar("BAD", JAN_4, 1.0, 1.0, 1.0, 1.0)] * 2, bar("BAD", JAN_4, 2.0, 0.0, None, 1.0),
    ]
    queue = [
        ("a", "UP", JAN_4, "busy", FETCHED), ("a", "UP", None, "busy", FETCHED), ("b", "DOWN", JAN_5, "busy", FETCHED),
        ("b", "LATE", APR_1, "busy", FETCHED), ("a", "DOWN", FEB_2, "ready", FETCHED), ("a", "DOWN", FEB_3, None, FETCHED),
    ]
    stored = [
        ("a", "UP", JAN_4, 2.0, 0.875, 2.0, 2.0, FETCHED), ("b", "UP", JAN_5, 0.5, 0.5, 0.25, 0.5, FETCHED),
        ("z", "OLD", JAN_4, 0.0, 0.0, 0.0, 0.0, FETCHED),
    ]
    accounts = [(name, 1, name, 1, FETCHED, active) for name, active in (("a", True), ("b", False), ("e", True))]
    listings = [("NONE", "Tech", JAN_4, FEB_3), ("GAP", None, None, None), ("UP", "Tech", JAN_4, None)]
    volumes = [("UP", at(JAN_4), 10), ("UP", at(JAN_4), 10), ("UP", at(JAN_5), 0), ("DOWN", at(FEB_2), 75), ("DOWN", at(JAN_5), None)]
    tables = {
        "timeline_posts": posts_df(spark, posts),
        "price_bars": bars_df(spark, bars),
        "mention_queue": queue_df(spark, queue),
        "stored_returns": stored_df(spark, stored),
        "watched_accounts": spark.createDataFrame(accounts, WATCHED_ACCOUNTS),
        "ticker_listings": spark.createDataFrame(listings, TICKER_LISTINGS),
        "bar_volumes": spark.createDataFrame(volumes, BAR_VOLUMES),
    }
    path = tmp_path_factory.mktemp("landed")
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{name}.parquet")
    return str(path)


EXPECTED = {
    rq.author_scorecard: [("a", 2, 2, 0.75, 0.75, 0.5), ("b", 2, 2, -0.125, -0.125, 0.5)],
    rq.monthly_cohort_returns: [("2021-01", 3, 2, 1.75 / 3, 1.75 / 3), ("2021-02", 1, 1, -0.5, -0.5), (None, 4, 2, 0.3125, 0.3125)],
    rq.max_excursion_since_mention: [
        ("a", "UP", JAN_4, 2.6, -0.2), ("a", "DOWN", FEB_2, 0.0, -0.75), ("b", "UP", JAN_5, 0.8, -0.5), ("b", "DOWN", JAN_5, 0.0, -0.875),
    ],
    rq.return_series_since_mention: [
        ("a", "UP", at(JAN_4), 0.0), ("a", "UP", at(JAN_4), 0.0), ("a", "UP", at(JAN_5), 1.0), ("a", "UP", at(FEB_3), 2.0),
        ("a", "DOWN", at(FEB_2), 0.0), ("a", "DOWN", at(FEB_3), -0.5), ("b", "UP", at(JAN_5), 0.0), ("b", "UP", at(FEB_3), 0.5),
        ("b", "DOWN", at(JAN_5), 0.0), ("b", "DOWN", at(FEB_2), -0.5), ("b", "DOWN", at(FEB_3), -0.75),
    ],
    rq.stale_results: [("b", "UP", "changed"), ("z", "OLD", "gone"), ("a", "DOWN", "new"), ("b", "DOWN", "new")],
    tq.author_hit_rate_trend: [
        ("a", "2021-Q1", 3, 2, 1, 0.5), ("b", "2021-Q1", 2, 2, 1, 0.5), ("b", "2021-Q2", 1, 0, 0, None), ("c", "2021-Q1", 2, 0, 0, None),
        ("d", "2021-Q1", 1, 0, 0, None),
    ],
    tq.unpriced_reasons: [
        ("a", "NONE", FEB_3, "not_listed"), ("b", "LATE", APR_1, "pending"), ("c", "GAP", FEB_1, "feed_gap"), ("c", "WHO", FEB_1, "unknown"),
        ("d", "GAP", FEB_1, "feed_gap"),
    ],
    # UP weighs 10 * 10 and DOWN 4 * 75.
    tq.traded_value_weighted_returns: [("a", 2, 2, 0.125), ("b", 2, 0, None)],
    tq.recover_lost_claims: [
        ("a", "UP", JAN_4, "busy", FETCHED, "done"), ("a", "UP", None, "busy", FETCHED, "done"), ("b", "DOWN", JAN_5, "ready", FETCHED, "lost"),
        ("b", "LATE", APR_1, "busy", FETCHED, "unpriced"), ("a", "DOWN", FEB_2, "ready", FETCHED, None), ("a", "DOWN", FEB_3, None, FETCHED, None),
    ],
    mq.top_mentioned_tickers: [(1, "UP", 2, 3), (2, "DOWN", 2, 2), (3, "GAP", 2, 2), (4, "LATE", 1, 1), (5, "NONE", 1, 1), (6, "WHO", 1, 1)],
    mq.ticker_first_callers: [
        ("UP", "a", at(JAN_4, 12), 2), ("DOWN", "b", at(JAN_5, 12), 2), ("NONE", "a", at(FEB_3, 12), 1), ("LATE", "b", at(APR_1, 12), 1),
        ("GAP", "c", at(FEB_1, 12), 2), ("GAP", "d", at(FEB_1, 12), 2), ("WHO", "c", at(FEB_1, 12), 1),
    ],
    pq.bar_quality_report: [
        ("UP", 4, 3, 1, 0, 0, 0, at(JAN_4), at(FEB_3)), ("DOWN", 3, 3, 0, 0, 0, 0, at(JAN_5), at(FEB_3)),
        ("BAD", 3, 1, 1, 1, 1, 1, at(JAN_4), at(JAN_4)),
    ],
    qq.queue_status_counts: [("busy", 4, 3, 3, JAN_4), ("ready", 1, 1, 1, FEB_2), (None, 1, 1, 1, FEB_3)],
    qq.repeated_queue_pairs: [("a", "UP", 2, 1, JAN_4, JAN_4, ["busy"]), ("a", "DOWN", 2, 2, FEB_2, FEB_3, ["ready"])],
    qq.account_coverage: [
        ("a", True, True, 4, FETCHED, None), ("b", True, False, 4, FETCHED, "inactive_landing"), ("c", False, None, 2, FETCHED, "unlisted"),
        ("d", False, None, 1, FETCHED, "unlisted"), ("e", True, True, 0, None, "no_posts"),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report(spark, folder, query):
    got = sorted(map(tuple, query(spark, folder).collect()), key=str)
    expected = sorted(EXPECTED[query], key=str)
    assert len(got) == len(expected)
    for row, wanted in zip(got, expected):
        assert row == tuple(pytest.approx(value) if isinstance(value, float) else value for value in wanted)
