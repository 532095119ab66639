"""Price-history responses: decoding, validity labels, candles to bars, upsert of bars.

A usable response body is a JSON object whose ``candles`` is a non-empty array.
Bodies can be empty, HTML, truncated JSON or error objects; they are labelled,
never raised on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerwake.functions.json_text import OPTIONS, is_one_value, read_elements
from tickerwake.functions.symbols import clean_ticker
from tickerwake.functions.times import epoch_millis_to_ts
from tickerwake.operators.ordering import latest_per_key
from tickerwake.schemas import CANDLE, PRICE_COLUMNS

OK = "ok"
NO_CANDLES = "no_candles"
MALFORMED = "malformed"


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add ``parse_ok``, ``candles`` (null unless the body is an object) and ``outcome``; bodies are parsed once.

    Candles are read one by one, so that a broken one has nulls and costs no other.
    """
    # In brackets, a body in single quotes or without a value gives no object.
    objects = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<struct<candles:array<string>>>", OPTIONS)
    read = responses.withColumn("_object", F.get(objects, F.lit(0)))
    ok = F.coalesce(F.col("_object").isNotNull() & is_one_value(F.col("body")), F.lit(False))
    candles = F.when(F.col("parse_ok"), read_elements(F.col("_object.candles"), CANDLE))
    parsed = read.withColumn("parse_ok", ok).withColumn("candles", candles).drop("_object")
    n = F.coalesce(F.size("candles"), F.lit(-1))
    outcome = F.when(~F.col("parse_ok"), F.lit(MALFORMED)).when(n > 0, F.lit(OK)).otherwise(F.lit(NO_CANDLES))
    return parsed.withColumn("outcome", outcome)


def parse_quote_json(responses: DataFrame) -> DataFrame:
    """``request_id, ticker, candles, parse_ok``: each body decoded to its candle list."""
    return with_parsed_body(responses).select("request_id", "ticker", "candles", "parse_ok")


def response_outcomes(responses: DataFrame) -> DataFrame:
    """``request_id, ticker, outcome, n_candles``: ``ok``, ``no_candles`` or ``malformed``."""
    parsed = with_parsed_body(responses)
    n_candles = F.when(F.col("outcome") == OK, F.size("candles")).otherwise(F.lit(0)).cast("int")
    return parsed.select("request_id", "ticker", "outcome", n_candles.alias("n_candles"))


def candle_rows(parsed: DataFrame) -> DataFrame:
    """One bar row per candle of the usable responses of a parsed frame, with ``pos``."""
    rows = parsed.where(F.col("outcome") == OK).select(
        "request_id", "ticker", "fetched_at", F.posexplode("candles").alias("pos", "c")
    )
    return rows.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("pos"),
        "ticker",
        epoch_millis_to_ts(F.col("c.datetime")).alias("bar_ts"),
        *[F.col(f"c.{p}").alias(p) for p in PRICE_COLUMNS],
        "fetched_at",
    )


def flatten_candles(responses: DataFrame) -> DataFrame:
    """One bar row per candle of each usable response, with its 1-based position ``pos``."""
    parsed = with_parsed_body(responses.select("request_id", "ticker", "fetched_at", "body"))
    return candle_rows(parsed).drop("fetched_at")


def response_price_history(responses: DataFrame) -> DataFrame:
    """Candle rows of usable responses with a time, ticker as requested."""
    return flatten_candles(responses).where(F.col("bar_ts").isNotNull()).select("ticker", "bar_ts", *PRICE_COLUMNS)


def newest_response_bars(responses: DataFrame) -> DataFrame:
    """One bar per ``(ticker, bar_ts)`` from the usable responses: the newest response wins,
    then the greater request id, then the later candle.  Tickers are trimmed and upper-cased."""
    candles = candle_rows(with_parsed_body(responses)).where(F.col("bar_ts").isNotNull())
    candles = candles.withColumn("ticker", clean_ticker(F.col("ticker"))).where(F.col("ticker").isNotNull())
    order = [F.col("fetched_at").desc(), F.col("request_id").desc(), F.col("pos").desc()]
    return latest_per_key(candles, ["ticker", "bar_ts"], order).select(
        "ticker", "bar_ts", *PRICE_COLUMNS, "request_id"
    )
