"""Physical plans: no Python UDFs, no nested-loop or cartesian joins, no single-partition exchange."""

import pytest

from tickerwake.plans import mention_queries as mq
from tickerwake.plans import price_queries as pq
from tickerwake.plans import queue_queries as qq
from tickerwake.plans import return_queries as rq
from tickerwake.plans import inputs
from tickerwake.operators.mentions import first_mentions
from tickerwake.operators.returns import returns_since_mention

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"]


def executed_plan(df) -> str:
    """The final adaptive plan after running ``df``."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf001):
    posts, bars = inputs.posts(spark, sf001), inputs.bars(spark, sf001)
    df = returns_since_mention(first_mentions(posts), bars)
    plan = executed_plan(df)
    for word in FORBIDDEN + ["SinglePartition"]:
        assert word not in plan
    # The first mentions are computed once, and posts are never shuffled by their id.
    assert "ReusedExchange" in plan
    assert "hashpartitioning(id" not in plan
    # Only the symbol text is read from the nested entities.
    assert "indices" not in plan


@pytest.mark.parametrize(
    "query",
    [
        mq.first_mention,
        mq.sort_mentions,
        mq.mention_ordinal,
        mq.oldest_posts,
        rq.author_scorecard,
        rq.max_excursion_since_mention,
        rq.unpriced_tickers,
        pq.sort_bars_desc,
        pq.quote_ingest,
        qq.row_counts,
        mq.ticker_first_callers,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_or_nested_loops(spark, sf001, query):
    plan = executed_plan(query(spark, sf001))
    for word in FORBIDDEN:
        assert word not in plan, word
