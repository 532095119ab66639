"""Small made-up inputs with the landed tables' schemas."""

from __future__ import annotations

import datetime as dt

from tickerwake.schemas import MENTION_QUEUE, PRICE_BARS, QUOTE_RESPONSES, STORED_RETURNS, TIMELINE_POSTS

FETCHED = dt.datetime(2024, 1, 1)


def post(id, created_at, symbols, author="a", fetched_at=FETCHED, text="", reposts=0, likes=0, entities=True):
    """One landed timeline row; ``symbols`` are the entity texts (None for a null text)."""
    ents = {"symbols": [{"text": s, "indices": [0, 1]} for s in symbols]} if entities else None
    return (id, author, created_at, text, reposts, likes, ents, fetched_at)


def posts_df(spark, rows):
    return spark.createDataFrame(rows, TIMELINE_POSTS)


def bar(ticker, day, open, high, low, close):
    return (ticker, dt.datetime.combine(day, dt.time()), open, high, low, close)


def bars_df(spark, rows):
    return spark.createDataFrame(rows, PRICE_BARS)


def queue_df(spark, rows):
    return spark.createDataFrame(rows, MENTION_QUEUE)


def responses_df(spark, rows):
    return spark.createDataFrame(rows, QUOTE_RESPONSES)


def stored_df(spark, rows):
    return spark.createDataFrame(rows, STORED_RETURNS)
