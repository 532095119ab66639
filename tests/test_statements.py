"""Each query against the DuckDB statement of its result, on a regular and on a deliberately dirty data folder."""

import os

import pytest

from tests.oracle import assert_same_rows, duckdb_rows, spark_rows
from tickerwake.plans import coverage_queries as cq
from tickerwake.plans import mention_queries as mq
from tickerwake.plans import price_queries as pq
from tickerwake.plans import queue_queries as qq
from tickerwake.plans import return_queries as rq
from tickerwake.plans import track_record_queries as tq
from tickerwake.streaming import queries as sq

CASES = [
    (mq.timeline_scan, mq.TIMELINE_SCAN_SQL),
    (cq.missing_price_history, cq.MISSING_PRICE_HISTORY_SQL),
    (cq.account_reports, cq.ACCOUNT_REPORTS_SQL),
    (sq.live_returns, rq.RETURNS_SINCE_FIRST_MENTION_SQL),
    (qq.expire_result_versions, qq.EXPIRE_RESULT_VERSIONS_SQL),
    (mq.project_posts, mq.PROJECT_POSTS_SQL),
    (mq.filter_has_symbols, mq.FILTER_HAS_SYMBOLS_SQL),
    (mq.filter_nonempty_symbols, mq.FILTER_NONEMPTY_SYMBOLS_SQL),
    (mq.shape_columns, mq.SHAPE_COLUMNS_SQL),
    (mq.symbol_texts, mq.SYMBOL_TEXTS_SQL),
    (mq.join_symbols, mq.JOIN_SYMBOLS_SQL),
    (mq.split_symbols, mq.SPLIT_SYMBOLS_SQL),
    (mq.explode_symbols, mq.EXPLODE_SYMBOLS_SQL),
    (mq.normalize_ticker, mq.NORMALIZE_TICKER_SQL),
    (mq.mention_date, mq.MENTION_DATE_SQL),
    (mq.distinct_posts, mq.DISTINCT_POSTS_SQL),
    (mq.distinct_mentions, mq.DISTINCT_MENTIONS_SQL),
    (mq.oldest_posts, mq.OLDEST_POSTS_SQL),
    (mq.first_mention, mq.FIRST_MENTION_SQL),
    (mq.mention_ordinal, mq.MENTION_ORDINAL_SQL),
    (mq.sort_mentions, mq.SORT_MENTIONS_SQL),
    (mq.ticker_first_callers, mq.TICKER_FIRST_CALLERS_SQL),
    (mq.top_mentioned_tickers, mq.TOP_MENTIONED_TICKERS_SQL),
    (mq.first_mentions, mq.FIRST_MENTIONS_JOB_SQL),
    (mq.timeline_ingest, mq.TIMELINE_INGEST_SQL),
    (rq.returns_since_first_mention, rq.RETURNS_SINCE_FIRST_MENTION_SQL),
    (rq.full_refresh, rq.FULL_REFRESH_SQL),
    (rq.unpriced_tickers, rq.UNPRICED_TICKERS_SQL),
    (rq.bars_since_mention, rq.BARS_SINCE_MENTION_SQL),
    (rq.return_series_since_mention, rq.RETURN_SERIES_SINCE_MENTION_SQL),
    (rq.max_excursion_since_mention, rq.MAX_EXCURSION_SINCE_MENTION_SQL),
    (rq.reference_mode_returns, rq.REFERENCE_MODE_RETURNS_SQL),
    (rq.author_scorecard, rq.AUTHOR_SCORECARD_SQL),
    (rq.close_returns_at_horizons, rq.CLOSE_RETURNS_AT_HORIZONS_SQL),
    (rq.ticker_hit_rate_by_horizon, rq.TICKER_HIT_RATE_BY_HORIZON_SQL),
    (mq.author_lead_time, mq.AUTHOR_LEAD_TIME_SQL),
    (rq.monthly_cohort_returns, rq.MONTHLY_COHORT_RETURNS_SQL),
    (rq.returns_from_queue, rq.RETURNS_FROM_QUEUE_SQL),
    (rq.conform_to_schema, rq.CONFORM_TO_SCHEMA_SQL),
    (rq.stale_results, rq.STALE_RESULTS_SQL),
    (pq.price_endpoints, pq.PRICE_ENDPOINTS_SQL),
    (pq.relative_change, pq.RELATIVE_CHANGE_SQL),
    (pq.sort_bars_desc, pq.SORT_BARS_DESC_SQL),
    (pq.bar_quality_report, pq.BAR_QUALITY_REPORT_SQL),
    (pq.parse_quote_json, pq.PARSE_QUOTE_JSON_SQL),
    (pq.filter_valid_responses, pq.FILTER_VALID_RESPONSES_SQL),
    (pq.flatten_candles, pq.FLATTEN_CANDLES_SQL),
    (pq.union_batches, pq.UNION_BATCHES_SQL),
    (pq.quote_ingest, pq.QUOTE_INGEST_SQL),
    (pq.quote_history_scan, pq.QUOTE_HISTORY_SCAN_SQL),
    (pq.quote_feed_divergence, pq.QUOTE_FEED_DIVERGENCE_SQL),
    (qq.filter_pending, qq.FILTER_PENDING_SQL),
    (qq.next_pending, qq.NEXT_PENDING_SQL),
    (qq.mark_status, qq.MARK_STATUS_SQL),
    (qq.queue_status_counts, qq.QUEUE_STATUS_COUNTS_SQL),
    (qq.repeated_queue_pairs, qq.REPEATED_QUEUE_PAIRS_SQL),
    (qq.dedup_stored_returns, qq.DEDUP_STORED_RETURNS_SQL),
    (qq.sql_source, qq.SQL_SOURCE_SQL),
    (qq.row_counts, qq.ROW_COUNTS_SQL),
    (qq.stringify, qq.STRINGIFY_SQL),
    (qq.publish_report, qq.PUBLISH_REPORT_SQL),
    (qq.report_sink, qq.REPORT_SINK_SQL),
    (qq.claim_batches, qq.CLAIM_BATCHES_SQL),
    (qq.ticker_comention_components, qq.TICKER_COMENTION_COMPONENTS_SQL),
    (qq.account_coverage, qq.ACCOUNT_COVERAGE_SQL),
    (tq.author_hit_rate_trend, tq.AUTHOR_HIT_RATE_TREND_SQL),
    (tq.unpriced_reasons, tq.UNPRICED_REASONS_SQL),
    (tq.traded_value_weighted_returns, tq.TRADED_VALUE_WEIGHTED_RETURNS_SQL),
    (tq.recover_lost_claims, tq.RECOVER_LOST_CLAIMS_SQL),
    (tq.author_sector_returns, tq.AUTHOR_SECTOR_RETURNS_SQL),
    (tq.author_sector_benchmark_lag, tq.AUTHOR_SECTOR_BENCHMARK_LAG_SQL),
    (tq.author_paper_portfolio, tq.AUTHOR_PAPER_PORTFOLIO_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statement(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(query(spark, data_dir)), duckdb_rows(sql, data_dir))


def test_results_survive_later_jobs(spark, data_root):
    """A job's returned table does not change when other jobs run afterwards in the session."""
    data_dir = os.path.join(data_root, "sf0.01")
    fresh = rq.returns_since_first_mention(spark, data_dir)
    report = qq.publish_report(spark, data_dir)
    for later in (rq.returns_from_queue, rq.conform_to_schema, rq.append_table, rq.merge_results, rq.full_refresh):
        later(spark, data_dir)
    assert_same_rows(spark_rows(fresh), duckdb_rows(rq.RETURNS_SINCE_FIRST_MENTION_SQL, data_dir))
    assert_same_rows(spark_rows(report), duckdb_rows(qq.PUBLISH_REPORT_SQL, data_dir))


def test_claim_batches_over_many_rounds(spark, data_root):
    """The larger queue needs more pointer-doubling rounds than the small folders."""
    data_dir = os.path.join(data_root, "sf0.1")
    assert_same_rows(spark_rows(qq.claim_batches(spark, data_dir)), duckdb_rows(qq.CLAIM_BATCHES_SQL, data_dir))
