"""Cashtag symbol handling: entity texts, the flattened symbol string, ticker cleaning.

Only the ``entities.symbols[].text`` values of a post name tickers; the post
body is never searched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space: spaces, tabs, newlines, no-break and
# ideographic spaces.  ``(?U)`` makes Java's ``\s`` follow Unicode.
_EDGE_WHITE_SPACE = r"(?U)^\s+|\s+$"

# Characters removed from the printed symbol list: the brackets and quotes of a
# printed Python list.
_LIST_PUNCTUATION = "[]'"


def symbol_texts(entities: Column | str = "entities") -> Column:
    """The ``text`` of each symbol entity in array order, nulls kept; ``[]`` when absent."""
    entities = F.col(entities) if isinstance(entities, str) else entities
    # Field extraction over the array (not a lambda) lets the scan prune the
    # other fields of each symbol entity.
    return F.coalesce(entities.getField("symbols").getField("text"), F.array().cast("array<string>"))


def has_symbol_text(entities: Column | str = "entities") -> Column:
    """True when at least one symbol entity carries non-null text (an empty string counts)."""
    entities = F.col(entities) if isinstance(entities, str) else entities
    texts = entities.getField("symbols").getField("text")
    return F.coalesce(F.exists(texts, lambda t: t.isNotNull()), F.lit(False))


def flatten_symbols(texts: Column) -> Column:
    """The non-null texts joined by ``', '`` with ``[``, ``]`` and ``'`` removed; ``''`` when none."""
    joined = F.array_join(F.filter(texts, lambda t: t.isNotNull()), ", ")
    return F.coalesce(F.translate(joined, _LIST_PUNCTUATION, ""), F.lit(""))


def split_symbols(flat: Column) -> Column:
    """Split a flattened symbol string at every comma, keeping spaces and empty pieces."""
    return F.split(flat, ",", -1)


def clean_ticker(raw: Column) -> Column:
    """Trim Unicode white space at both ends and upper-case; null when nothing is left."""
    cleaned = F.upper(F.regexp_replace(raw, _EDGE_WHITE_SPACE, ""))
    return F.when(cleaned != "", cleaned)


def clean_tickers(entities: Column | str = "entities") -> Column:
    """Cleaned tickers of a post in first-seen order, without nulls, blanks or repeats."""
    cleaned = F.transform(symbol_texts(entities), clean_ticker)
    return F.array_distinct(F.filter(cleaned, lambda t: t.isNotNull()))
