"""Strict reading of JSON texts that may be broken.

Spark's readers stop at the end of the first value and pass over what follows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A text in single quotes is no JSON.
OPTIONS = {"allowSingleQuotes": "false"}


def is_one_value(text: Column) -> Column:
    """Whether the text is one JSON value and nothing else; false for null.

    The text becomes a member of an object, before a member whose name holds the
    text's own digest.  Both names are found only if the value ends where the text does.
    """
    last = F.concat(F.lit("end-"), F.sha2(text, 256))
    wrapped = F.concat(F.lit('{"text":'), text, F.lit(',"'), last, F.lit('":0}'))
    return F.coalesce(F.json_object_keys(wrapped) == F.array(F.lit("text"), last), F.lit(False))


def read_elements(elements: Column, schema: StructType) -> Column:
    """An array of JSON texts, each read as ``schema``; one that is no object has only nulls."""
    nothing = F.from_json(F.lit("{}"), schema)
    return F.transform(elements, lambda text: F.coalesce(F.from_json(text, schema, OPTIONS), nothing))
