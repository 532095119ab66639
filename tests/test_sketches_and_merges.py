"""Approximate answers within their error bounds, components against union-find, merges against SQL."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_rows, spark_rows
from tickerwake.operators import analytics as a
from tickerwake.operators.graph import ticker_components
from tickerwake.operators.mentions import first_mentions
from tickerwake.operators.returns import returns_since_mention
from tickerwake.plans import inputs
from tickerwake.plans.jobs import append_results_job
from tickerwake.plans.sql_parts import CURRENT_STORED, FIRST_MENTIONS, POST_SYMBOLS, RETURNS_SINCE_FIRST_MENTION, returns_from
from tickerwake.session import job_database
from tickerwake.sources.sinks import overwrite_table

RUN_TIME = dt.datetime(2030, 1, 1, 12, 0, 0)
RUN_TIME_SQL = "TIMESTAMP '2030-01-01 12:00:00'"
FOLDERS = ["sf0.01", "odd"]


def _fresh(spark, data_dir):
    return returns_since_mention(first_mentions(inputs.posts(spark, data_dir)), inputs.bars(spark, data_dir))


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
def test_approx_authors_within_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {row.ticker: row.approx_authors for row in a.approx_authors_per_ticker(inputs.posts(spark, data_dir)).collect()}
    exact = dict(duckdb_rows(
        f"WITH {POST_SYMBOLS} SELECT ticker, count(DISTINCT author) FROM post_symbols WHERE ticker IS NOT NULL GROUP BY ticker",
        data_dir,
    ))
    assert set(got) == set(exact)
    errors = [abs(got[t] - exact[t]) / exact[t] for t in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", FOLDERS + ["sf0.1"])
def test_approx_quantiles_within_rank_bound(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    fresh = _fresh(spark, data_dir)
    values = {}
    for row in fresh.where(F.col("close_delta").isNotNull()).collect():
        values.setdefault(row.author, []).append(row.close_delta)
    got = a.approx_return_quantiles(fresh).collect()
    assert {g.author for g in got} == set(values)
    for g in got:
        xs = sorted(values[g.author])
        n = len(xs)
        assert g.n_scored == n
        slack = max(1, math.ceil(0.01 * n))
        for p, q in ((0.25, g.q25), (0.5, g.q50), (0.75, g.q75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def _components_brute_force(spark, data_dir):
    rows = duckdb_rows(
        f"WITH {POST_SYMBOLS} SELECT id, list(DISTINCT ticker) FROM post_symbols WHERE ticker IS NOT NULL GROUP BY id",
        data_dir,
    )
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, tickers in rows:
        for t in tickers:
            parent.setdefault(t, t)
        for t in tickers[1:]:
            ra, rb = find(tickers[0]), find(t)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    out = []
    for members in groups.values():
        least = min(members)
        out += [(t, least, len(members)) for t in members]
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_components_match_union_find(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = spark_rows(ticker_components(inputs.posts(spark, data_dir)))
    assert_same_rows(got, _components_brute_force(spark, data_dir))


_RESULT_COLUMNS = "author, ticker, first_mention_date, high_delta, low_delta, close_delta, open_delta"

MERGE_SQL = f"""WITH {CURRENT_STORED}, {FIRST_MENTIONS}, {returns_from('fm')}
SELECT {_RESULT_COLUMNS}, computed_at FROM current c
WHERE NOT EXISTS (SELECT 1 FROM returns f WHERE f.author = c.author AND f.ticker = c.ticker)
UNION ALL
SELECT {_RESULT_COLUMNS}, {RUN_TIME_SQL} FROM returns"""

APPEND_SQL = f"""WITH {FIRST_MENTIONS}, {returns_from('fm')}
SELECT {_RESULT_COLUMNS}, timezone('UTC', computed_at) FROM stored_returns
UNION ALL
SELECT {_RESULT_COLUMNS}, {RUN_TIME_SQL} FROM returns"""

UPSERT_QUEUE_SQL = f"""WITH {FIRST_MENTIONS},
s AS (SELECT author, ticker, min(first_mention_date) AS d, bool_or(status = 'busy') AS busy,
        min(timezone('UTC', queued_at)) AS q FROM mention_queue GROUP BY ALL)
SELECT coalesce(s.author, fm.author), coalesce(s.ticker, fm.ticker),
  CASE WHEN s.d IS NULL THEN fm.first_mention_date WHEN fm.first_mention_date IS NULL THEN s.d
       ELSE least(s.d, fm.first_mention_date) END,
  CASE WHEN coalesce(s.busy, false) THEN 'busy' ELSE 'ready' END,
  coalesce(s.q, {RUN_TIME_SQL})
FROM s FULL JOIN fm ON s.author = fm.author AND s.ticker = fm.ticker"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_append_results(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    table = f"{job_database(spark)}.test_appended_results"
    overwrite_table(inputs.stored_returns(spark, data_dir), table)
    appended = append_results_job(_fresh(spark, data_dir), F.lit(RUN_TIME), table)
    assert_same_rows(spark_rows(appended), duckdb_rows(APPEND_SQL, data_dir))


def test_scaling_prices_by_two_keeps_returns(spark, sf001):
    posts, bars = inputs.posts(spark, sf001), inputs.bars(spark, sf001)
    mentions = first_mentions(posts)
    doubled = bars.select("ticker", "bar_ts", *[(F.col(p) * 4).alias(p) for p in ("open", "high", "low", "close")])
    assert_same_rows(spark_rows(returns_since_mention(mentions, doubled)), spark_rows(returns_since_mention(mentions, bars)))


def test_duplicated_and_shuffled_posts_change_nothing(spark, sf001):
    posts, bars = inputs.posts(spark, sf001), inputs.bars(spark, sf001)
    noisy = posts.unionByName(posts.sample(fraction=0.3, seed=7)).repartition(13)
    base = returns_since_mention(first_mentions(posts), bars)
    again = returns_since_mention(first_mentions(noisy), bars)
    assert_same_rows(spark_rows(again), duckdb_rows(RETURNS_SINCE_FIRST_MENTION, sf001))
    assert_same_rows(spark_rows(base), spark_rows(again))


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_into_results_table(spark, data_root, folder):
    from tickerwake.plans.jobs import create_results_table, merge_results_job

    data_dir = os.path.join(data_root, folder)
    table = f"{job_database(spark)}.test_merged_results"
    create_results_table(spark, table, inputs.stored_returns(spark, data_dir))
    merged = merge_results_job(_fresh(spark, data_dir), F.lit(RUN_TIME), table)
    assert_same_rows(spark_rows(merged), duckdb_rows(MERGE_SQL, data_dir))
    # Merging the same rows again changes nothing.
    again = merge_results_job(_fresh(spark, data_dir), F.lit(RUN_TIME), table)
    assert_same_rows(spark_rows(again), duckdb_rows(MERGE_SQL, data_dir))


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_into_queue_table(spark, data_root, folder):
    from tickerwake.plans.jobs import create_queue_table, upsert_queue_job
    from tickerwake.sources.sinks import compact

    data_dir = os.path.join(data_root, folder)
    table = f"{job_database(spark)}.test_queue"
    create_queue_table(spark, table, inputs.queue(spark, data_dir))
    new = first_mentions(inputs.posts(spark, data_dir))
    merged = upsert_queue_job(new, F.lit(RUN_TIME), table)
    assert_same_rows(spark_rows(merged), duckdb_rows(UPSERT_QUEUE_SQL, data_dir))
    compact(spark, table)
    assert_same_rows(spark_rows(spark.table(table)), duckdb_rows(UPSERT_QUEUE_SQL, data_dir))
    assert_same_rows(spark_rows(merged), duckdb_rows(UPSERT_QUEUE_SQL, data_dir))  # the earlier frame stays readable


@pytest.mark.parametrize("folder", FOLDERS)
def test_priced_and_unpriced_cover_first_mentions_once(spark, data_root, folder):
    from tickerwake.operators.returns import unpriced_mentions

    data_dir = os.path.join(data_root, folder)
    mentions = first_mentions(inputs.posts(spark, data_dir))
    bars = inputs.bars(spark, data_dir)
    keys = ["author", "ticker", "first_mention_date"]
    priced = [tuple(r) for r in returns_since_mention(mentions, bars).select(*keys).collect()]
    unpriced = [tuple(r) for r in unpriced_mentions(mentions, bars).select(*keys).collect()]
    everything = [tuple(r) for r in mentions.select(*keys).collect()]
    assert not set(priced) & set(unpriced)
    assert sorted(priced + unpriced) == sorted(everything)
