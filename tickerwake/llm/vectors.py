"""Embedding vectors as packed rows that tasks turn into matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerwake.llm.batches import batched_udf


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``id, dims, packed`` for the rows ``id, vector`` that a cosine or product can be taken of.

    A vector that is null, empty, all zero, or holds a null or non-finite
    component is left out, and so is a row without an id.  Of rows with the same
    id one is kept.  ``packed`` holds the components as doubles.
    """
    vector = F.col("vector").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where("id is not null and vector is not null").where(finite & F.exists(vector, lambda x: x != 0))

    @batched_udf("binary")
    def pack(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: np.asarray(row, float).tobytes())

    packed = usable.select("id", F.size("vector").alias("dims"), pack(vector).alias("packed"))
    return packed.groupBy("id").agg(F.min_by("dims", "packed").alias("dims"), F.min("packed").alias("packed"))


def matrix(packed: pd.Series) -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(packed)).reshape(len(packed), -1)
