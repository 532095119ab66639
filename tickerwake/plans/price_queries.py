"""Queries over price bars and raw price-history responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerwake.operators import bars as b
from tickerwake.operators import quotes as q
from tickerwake.operators.queue import quote_history
from tickerwake.plans import inputs
from tickerwake.plans.jobs import create_bar_tables, job_table, quote_ingest_job
from tickerwake.plans.sql_parts import BARS, clean

_ENDS = f"""{BARS},
r AS (SELECT *,
  row_number() OVER (PARTITION BY ticker ORDER BY bar_ts, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST,
                     close NULLS FIRST) AS rf,
  row_number() OVER (PARTITION BY ticker ORDER BY bar_ts DESC, open DESC NULLS LAST, high DESC NULLS LAST,
                     low DESC NULLS LAST, close DESC NULLS LAST) AS rl
  FROM bars),
e AS (SELECT ticker,
  max(bar_ts) FILTER (WHERE rf = 1) AS first_bar_ts, max(open) FILTER (WHERE rf = 1) AS first_open,
  max(high) FILTER (WHERE rf = 1) AS first_high, max(low) FILTER (WHERE rf = 1) AS first_low,
  max(close) FILTER (WHERE rf = 1) AS first_close,
  max(bar_ts) FILTER (WHERE rl = 1) AS last_bar_ts, max(open) FILTER (WHERE rl = 1) AS last_open,
  max(high) FILTER (WHERE rl = 1) AS last_high, max(low) FILTER (WHERE rl = 1) AS last_low,
  max(close) FILTER (WHERE rl = 1) AS last_close
  FROM r GROUP BY ticker)"""

PRICE_ENDPOINTS_SQL = f"WITH {_ENDS} SELECT * FROM e"

RELATIVE_CHANGE_SQL = f"""WITH {_ENDS}
SELECT ticker,
  CASE WHEN first_high <> 0 THEN (last_high - first_high) / first_high END AS high_delta,
  CASE WHEN first_low <> 0 THEN (last_low - first_low) / first_low END AS low_delta,
  CASE WHEN first_close <> 0 THEN (last_close - first_close) / first_close END AS close_delta,
  CASE WHEN first_open <> 0 THEN (last_open - first_open) / first_open END AS open_delta
FROM e"""

SORT_BARS_DESC_SQL = f"""WITH {BARS}
SELECT ticker, bar_ts, open, high, low, close,
  CAST(row_number() OVER (PARTITION BY ticker ORDER BY bar_ts DESC, open DESC NULLS LAST, high DESC NULLS LAST,
                          low DESC NULLS LAST, close DESC NULLS LAST) AS INTEGER) AS pos
FROM bars"""

BAR_QUALITY_REPORT_SQL = f"""WITH {BARS},
tup AS (SELECT ticker, bar_ts, open, high, low, close, count(*) AS c FROM bars GROUP BY ALL),
days AS (SELECT ticker, bar_ts, count(*) AS ntup FROM tup GROUP BY ALL),
base AS (SELECT ticker, count(*) AS n_rows, count(DISTINCT bar_ts) AS n_days,
  count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS n_null_rows,
  count(*) FILTER (WHERE open = 0 OR high = 0 OR low = 0 OR close = 0) AS n_zero_rows,
  min(bar_ts) AS first_bar_ts, max(bar_ts) AS last_bar_ts FROM bars GROUP BY ticker),
rep AS (SELECT ticker, CAST(sum(c - 1) AS BIGINT) AS n_exact_repeats FROM tup GROUP BY ticker),
conf AS (SELECT ticker, count(*) FILTER (WHERE ntup >= 2) AS n_conflict_days FROM days GROUP BY ticker)
SELECT ticker, n_rows, n_days, n_exact_repeats, n_conflict_days, n_null_rows, n_zero_rows, first_bar_ts, last_bar_ts
FROM base JOIN rep USING (ticker) JOIN conf USING (ticker)"""

_CANDLES_TYPE = (
    '{"candles":[{"datetime":"BIGINT","open":"DOUBLE","close":"DOUBLE","high":"DOUBLE","low":"DOUBLE"}]}'
)

_PARSED = f"""parsed AS (
  SELECT request_id, ticker, fetched_at, ok,
    from_json(CASE WHEN ok THEN body END, '{_CANDLES_TYPE}').candles AS candles
  FROM (SELECT *, coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS ok FROM quote_responses))"""

_CANDLE_ROWS = f"""{_PARSED},
usable AS (SELECT * FROM parsed WHERE ok AND len(candles) > 0),
candle_rows AS (
  SELECT request_id, CAST(pos AS INTEGER) AS pos, ticker, fetched_at, epoch_ms(c.datetime) AS bar_ts,
    c.open AS open, c.high AS high, c.low AS low, c.close AS close
  FROM (SELECT request_id, ticker, fetched_at, generate_subscripts(candles, 1) AS pos, unnest(candles) AS c
        FROM usable))"""

PARSE_QUOTE_JSON_SQL = f"WITH {_PARSED} SELECT request_id, ticker, candles, ok AS parse_ok FROM parsed"

FILTER_VALID_RESPONSES_SQL = f"""WITH {_PARSED}
SELECT request_id, ticker,
  CASE WHEN NOT ok THEN 'malformed' WHEN coalesce(len(candles), 0) > 0 THEN 'ok' ELSE 'no_candles' END AS outcome,
  CAST(CASE WHEN ok AND coalesce(len(candles), 0) > 0 THEN len(candles) ELSE 0 END AS INTEGER) AS n_candles
FROM parsed"""

FLATTEN_CANDLES_SQL = f"""WITH {_CANDLE_ROWS}
SELECT request_id, pos, ticker, bar_ts, open, high, low, close FROM candle_rows"""

UNION_BATCHES_SQL = f"""WITH {BARS}, {_CANDLE_ROWS}
SELECT ticker, bar_ts, open, high, low, close, 'table' AS source FROM bars
UNION ALL
SELECT ticker, bar_ts, open, high, low, close, 'response' AS source FROM candle_rows WHERE bar_ts IS NOT NULL"""

QUOTE_INGEST_SQL = f"""WITH {_CANDLE_ROWS},
c AS (SELECT *, {clean('ticker')} AS t FROM candle_rows WHERE bar_ts IS NOT NULL)
SELECT t AS ticker, bar_ts, open, high, low, close, request_id FROM (
  SELECT *, row_number() OVER (PARTITION BY t, bar_ts ORDER BY fetched_at DESC, request_id DESC, pos DESC) AS rn
  FROM c WHERE t IS NOT NULL)
WHERE rn = 1"""

QUOTE_HISTORY_SCAN_SQL = f"""WITH {BARS},
req AS (SELECT ticker, min(first_mention_date) AS d FROM mention_queue
        WHERE status = 'ready' AND first_mention_date IS NOT NULL GROUP BY ticker)
SELECT b.ticker, b.bar_ts, b.open, b.high, b.low, b.close
FROM bars b JOIN req ON b.ticker = req.ticker AND b.bar_ts >= CAST(req.d AS TIMESTAMP)"""


def price_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's earliest and latest bar over its whole history."""
    return b.price_endpoints(inputs.bars(spark, data_dir))


def relative_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the relative change of each price from its earliest to its latest bar."""
    return b.relative_changes(inputs.bars(spark, data_dir))


def sort_bars_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar with its position in its ticker's history, latest first."""
    return b.sort_bars_desc(inputs.bars(spark, data_dir))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, counts of the bar problems that affect returns."""
    return b.bar_quality(inputs.bars(spark, data_dir))


def parse_quote_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw response body decoded to its candle list, with a parse flag."""
    return q.parse_quote_json(inputs.responses(spark, data_dir))


def filter_valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw response labelled usable, without candles, or malformed."""
    return q.response_outcomes(inputs.responses(spark, data_dir))


def flatten_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar row per candle of each usable response."""
    return q.flatten_candles(inputs.responses(spark, data_dir))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar table and the bars of usable responses as one price history."""
    decoded = q.response_price_history(inputs.responses(spark, data_dir))
    return b.union_price_history(inputs.bars(spark, data_dir), decoded)


def quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode responses into the bar table, quarantining unusable ones; return the bars."""
    bars, quarantine = job_table(spark, "bars"), job_table(spark, "quote_quarantine")
    create_bar_tables(spark, bars, quarantine)
    return quote_ingest_job(spark, inputs.responses(spark, data_dir), bars, quarantine)


QUOTE_FEED_DIVERGENCE_SQL = f"""WITH {BARS}, q AS ({QUOTE_INGEST_SQL}),
t AS (SELECT ticker, bar_ts, close AS table_close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, bar_ts
    ORDER BY open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST) AS rn FROM bars) WHERE rn = 1)
SELECT t.ticker, t.bar_ts, t.table_close, q.close AS response_close,
  CASE WHEN t.table_close <> 0 THEN abs(q.close - t.table_close) / abs(t.table_close) END AS rel_gap,
  coalesce(CASE WHEN t.table_close <> 0 THEN abs(q.close - t.table_close) / abs(t.table_close) END > 0.05, true)
    AS diverges
FROM t JOIN q ON q.ticker = t.ticker AND q.bar_ts = t.bar_ts"""


def quote_feed_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days priced by both the bar table and the response feed, with their close gap flagged."""
    response = q.newest_response_bars(inputs.responses(spark, data_dir))
    return b.feed_divergence(inputs.bars(spark, data_dir), response)


def quote_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each queued ticker's bars from its earliest pending first-mention day on."""
    return quote_history(inputs.queue(spark, data_dir), inputs.bars(spark, data_dir))
