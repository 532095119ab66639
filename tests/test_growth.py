"""Products of mentions and days are made where they are used, not moved or held."""

import datetime as dt
from itertools import groupby

import pytest

from tests.builders import bar, bars_df
from tests.test_plans import executed_plan
from tickerwake.operators.returns import bars_since_mention, return_series, returns_since_mention
from tickerwake.operators.track_record import paper_portfolio, sector_returns
from tickerwake.session import use_utc

DAYS = [dt.date(2021, 1, day) for day in (4, 5, 6)]


@pytest.fixture(scope="module")
def bars(spark):
    return bars_df(use_utc(spark), [bar(ticker, day, 1.0, 1.0, 1.0, 2.0) for day in DAYS for ticker in ("UP", "GAP")])


@pytest.fixture(scope="module")
def named(spark):
    rows = [(author, ticker, DAYS[0]) for author in "abc" for ticker in ("UP", "GAP")]
    return spark.createDataFrame(rows, "author string, ticker string, first_mention_date date")


def final_steps(df) -> list[str]:
    """The lines of the plan that ran, the last step first."""
    return executed_plan(df).split("== Initial Plan ==")[0].splitlines()


def steps_after(steps: list[str], *words: str) -> str:
    """The steps that work on the result of the last one that has all the words."""
    at = next(i for i, step in enumerate(steps) if all(word in step for word in words))
    return "\n".join(steps[:at])


def test_worth_of_each_stake_and_day_is_not_shuffled(bars, named):
    assert "Exchange hashpartitioning" not in steps_after(final_steps(paper_portfolio(named, bars)), "Generate", "close")


def test_return_paths_are_not_shuffled(bars, named):
    assert "Exchange hashpartitioning" not in steps_after(final_steps(return_series(named, bars)), "Join", "bar_ts", ">=")


def test_days_of_a_sector_become_rows_after_its_tickers_are_spread(spark, bars, named):
    listings = spark.createDataFrame([("UP", "Tech"), ("GAP", "Tech")], "ticker string, sector string")
    steps = final_steps(sector_returns(returns_since_mention(named, bars), bars, listings))
    at = next(i for i, step in enumerate(steps) if "Generate explode(days" in step)
    moved = next(i for i, step in enumerate(steps) if i > at and "Exchange hashpartitioning(ticker" in step)
    assert not any("Join" in step for step in steps[at:moved])


def test_mentions_of_a_bar_stand_together(bars, named):
    rows = bars_since_mention(named, bars).collect()
    runs = [key for key, _ in groupby((row.ticker, row.bar_ts) for row in rows)]
    assert len(rows) == 18
    assert len(runs) == len(set(runs)) == 6
