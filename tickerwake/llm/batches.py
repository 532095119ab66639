"""Python tasks over texts and vectors of any length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20


def bound_batches() -> None:
    """Bound the batches that Python tasks get by bytes instead of only by rows.

    Rows of this package's inputs can be long, and a task holds several copies
    of a batch.  The bound is a setting of the session.
    """
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def batched_udf(returns: str) -> Callable:
    """``pandas_udf`` over bounded batches."""
    bound_batches()
    return F.pandas_udf(returns)
