"""A hand-worked case: one author, seven posts, five tickers, ten bars."""

import datetime as dt

import pytest

from tests.builders import bar, bars_df, post, posts_df
from tickerwake.operators.mentions import first_mentions, text_order_first_mentions
from tickerwake.operators.returns import returns_since_mention, unpriced_mentions

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    posts = posts_df(
        spark,
        [
            post(106, "Fri Jan 08 15:00:00 +0000 2021", ["AAPL"]),
            post(105, "Thu Jan 07 15:00:00 +0000 2021", []),
            post(104, "Wed Jan 06 23:59:59 +0000 2021", ["msft", "MSFT", "NOPE"]),
            post(103, "Tue Jan 05 15:00:00 +0000 2021", ["ZERO", "ONE"]),
            post(102, "Mon Jan 04 15:00:00 +0000 2021", ["aapl"]),
            post(101, "Mon Jan 04 15:00:00 +0000 2021", ["aapl"]),
            post(100, "Sat Jan 02 12:00:00 +0000 2021", ["TSLA"]),
        ],
    )
    bars = bars_df(
        spark,
        [
            bar("AAPL", D(2021, 1, 4), 100.0, 125.0, 80.0, 120.0),
            bar("AAPL", D(2021, 1, 8), 150.0, 200.0, 100.0, 132.0),
            bar("MSFT", D(2021, 1, 5), 1.0, 1.0, 1.0, 1.0),
            bar("MSFT", D(2021, 1, 6), 200.0, 250.0, 160.0, 200.0),
            bar("MSFT", D(2021, 1, 8), 140.0, 200.0, 120.0, 180.0),
            bar("ONE", D(2021, 1, 5), 5.0, 5.0, 5.0, 5.0),
            bar("TSLA", D(2021, 1, 4), 10.0, 20.0, 5.0, 10.0),
            bar("TSLA", D(2021, 1, 8), 20.0, 30.0, 20.0, 25.0),
            bar("ZERO", D(2021, 1, 5), 0.0, 2.0, 0.0, 1.0),
            bar("ZERO", D(2021, 1, 8), 1.0, 3.0, 0.0, 2.0),
        ],
    )
    return posts, bars


def _rows(df):
    cols = ["ticker", "first_mention_date", "high_delta", "low_delta", "close_delta", "open_delta"]
    return {r["ticker"]: tuple(r[c] for c in cols[1:]) for r in df.select(*cols).collect()}


def test_time_order(golden):
    posts, bars = golden
    got = _rows(returns_since_mention(first_mentions(posts), bars))
    assert got == {
        "AAPL": (D(2021, 1, 4), pytest.approx(0.6), pytest.approx(0.25), pytest.approx(0.1), pytest.approx(0.5)),
        "MSFT": (D(2021, 1, 6), pytest.approx(-0.2), pytest.approx(-0.25), pytest.approx(-0.1), pytest.approx(-0.3)),
        "ONE": (D(2021, 1, 5), 0.0, 0.0, 0.0, 0.0),
        "TSLA": (D(2021, 1, 2), pytest.approx(0.5), pytest.approx(3.0), pytest.approx(1.5), pytest.approx(1.0)),
        "ZERO": (D(2021, 1, 5), pytest.approx(0.5), None, pytest.approx(1.0), None),
    }


def test_unpriced(golden):
    posts, bars = golden
    got = [tuple(r) for r in unpriced_mentions(first_mentions(posts), bars).collect()]
    assert got == [("a", "NOPE", D(2021, 1, 6))]


def test_text_order(golden):
    posts, bars = golden
    got = _rows(returns_since_mention(text_order_first_mentions(posts, max_posts=200), bars))
    assert got["AAPL"] == (D(2021, 1, 8), 0.0, 0.0, 0.0, 0.0)
    assert got["MSFT"][0] == D(2021, 1, 6) and got["TSLA"][0] == D(2021, 1, 2)
