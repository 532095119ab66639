"""Track-record reports on small cases worked out by hand."""

import datetime as dt

import pytest

from tests.builders import bar, bars_df
from tickerwake.operators.returns import returns_since_mention
from tickerwake.operators.track_record import lead_over_sector, paper_portfolio, sector_returns

DAYS = [dt.date(2021, 1, day) for day in (4, 5, 6)]


@pytest.fixture(scope="module")
def bars(spark):
    closes = {"UP": (10.0, 20.0, 30.0), "GAP": (4.0, None, 2.0), "ENDS": (None, 5.0), "FREE": (0.0, 1.0, 1.0)}
    rows = [bar(ticker, day, 1.0, 1.0, 1.0, close) for ticker, prices in closes.items() for day, close in zip(DAYS, prices)]
    return bars_df(spark, [*rows, rows[0]])


def mentions(spark, *rows):
    return spark.createDataFrame(rows, "author string, ticker string, first_mention_date date")


def test_portfolio_holds_each_stake_from_its_base_bar(spark, bars):
    named = mentions(
        spark, ("a", "UP", DAYS[1]), ("a", "GAP", DAYS[0]), ("b", "ENDS", DAYS[1]), ("b", "FREE", DAYS[0]), ("c", "ENDS", DAYS[0]),
        ("c", "NONE", DAYS[0]),
    )
    got = sorted((r.author, r.bar_ts.date(), r.n_positions, r.value) for r in paper_portfolio(named, bars).collect())
    assert got == [
        ("a", DAYS[0], 1, 1.0),
        ("a", DAYS[1], 2, 1.0),
        ("a", DAYS[2], 2, 1.0),
        ("b", DAYS[1], 1, 1.0),
        ("b", DAYS[2], 1, 1.0),
    ]


def test_sector_peers_include_tickers_nobody_named(spark, bars):
    listed = [("UP", "Tech"), ("GAP", "Tech"), ("FREE", "Tech"), ("ENDS", "Other")]
    listings = spark.createDataFrame(listed, "ticker string, sector string")
    named = mentions(spark, ("a", "UP", DAYS[0]), ("b", "ENDS", DAYS[1]), ("b", "UP", DAYS[2]))
    got = sorted(map(tuple, sector_returns(returns_since_mention(named, bars), bars, listings).collect()))
    # UP trebles and GAP halves from the first day; on the last day nothing moves any more.
    assert got == [("a", "Tech", 1, 2.0, 0.75), ("b", "Other", 1, 0.0, 0.0), ("b", "Tech", 1, 0.0, 0.0)]


def test_unlisted_tickers_have_no_peers(spark, bars):
    listings = spark.createDataFrame([("GAP", None)], "ticker string, sector string")
    named = mentions(spark, ("a", "UP", DAYS[0]), ("a", "GAP", DAYS[0]))
    got = sector_returns(returns_since_mention(named, bars), bars, listings).collect()
    assert [tuple(row) for row in got] == [("a", None, 2, 0.75, None)]


def test_lead_over_sector_leaves_the_ticker_itself_out(spark):
    closes = {
        "OWN": (1.0, 9.0, 9.0, 9.0),  # its own jump on the second day is no move of its peers
        "P1": (10.0, 10.0, 11.0, 11.0),
        "P2": (10.0, 10.0, 10.0, 11.0),  # as large a move as that of P1, but later
        "ALONE": (1.0, 2.0, 3.0, 4.0),
        "ZERO": (0.0, 5.0, 5.0, 5.0),  # no change can be told from 0
        "STILL": (1.0, 1.0, 1.0, 1.0),
    }
    days = [dt.date(2021, 1, day) for day in (4, 5, 6, 7)]
    rows = [bar(ticker, day, 1.0, 1.0, 1.0, close) for ticker, prices in closes.items() for day, close in zip(days, prices)]
    rows += [rows[0], bar("P1", dt.date(2021, 3, 1), 1.0, 1.0, 1.0, 99.0)]  # too far from all but one mention
    listed = [("OWN", "Tech"), ("P1", "Tech"), ("P2", "Tech"), ("ALONE", "One"), ("ZERO", "Flat"), ("STILL", "Flat"), ("NONE", None)]
    listings = spark.createDataFrame(listed, "ticker string, sector string")
    named = mentions(
        spark, ("a", "OWN", days[0]), ("b", "OWN", days[3]), ("b", "P1", days[0]), ("c", "ALONE", days[0]), ("c", "STILL", days[0]),
        ("c", "NONE", days[0]), ("c", "UNLISTED", days[0]), ("d", "OWN", dt.date(2021, 1, 30)),
    )
    got = sorted(map(tuple, lead_over_sector(named, bars_df(spark, rows), listings).collect()))
    # The peers of OWN moved on the third day, those of P1 on the second.
    assert got == [
        ("a", "Tech", 1, 1, 2.0), ("b", "Tech", 2, 2, 0.0), ("c", "Flat", 1, 0, None), ("c", "One", 1, 0, None), ("d", "Tech", 1, 1, 30.0),
    ]
