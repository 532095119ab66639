"""Whitening of embeddings by exact statistics.

Vectors become integers, so that sums over them are exact in whatever order tasks
end.  The components are the eigenvectors of their scatter matrix, found by way of
its characteristic polynomial (``characteristic``); whitened, they have variance 1
and no covariance.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerwake.llm.batches import batched_udf, bound_batches
from tickerwake.llm.characteristic import (
    coefficient_bound,
    eigenvectors,
    join_remainders,
    largest_roots,
    polynomial_modulo,
    primes_below,
)
from tickerwake.session import new_work_dir

STEPS = 64  # integers per unit
ZERO = 1_000_000  # the integer of 0.0
_LARGEST = float(1 << 40)  # greater components count as this
_EXACT = 1 << 53  # up to here, doubles hold all integers


def with_integers(vectors: DataFrame) -> DataFrame:
    """``id, x``: the rows ``id, vector`` without null or non-finite entries, in integers."""
    vector = F.col("vector").cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    held = lambda c: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), STEPS * c))
    whole = F.transform(vector, lambda c: F.floor(held(c)).cast("long") + ZERO)
    return vectors.where("vector is not null").where(finite).select("id", whole.alias("x"))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_list()).astype(np.int64) - ZERO


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact matrix product, by doubles where they suffice."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if largest < _EXACT else a.astype(object) @ b.astype(object)


def _sums(fitted: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """For each length of vectors their number, their sum, and the sum of their outer products."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for dims, rows in batch.groupby(batch["x"].str.len()):
                x = np.column_stack([np.ones(len(rows), np.int64), _matrix(rows["x"])])
                totals[dims] = totals.get(dims, 0) + _product(x.T, x).astype(object)
        for dims, total in totals.items():
            yield pd.DataFrame({"dims": dims, "place": np.arange(total.size), "part": [Decimal(int(v)) for v in total.ravel()]})

    parts = fitted.mapInPandas(add_up, "dims int, place int, part decimal(38,0)")
    table = parts.groupBy("dims", "place").agg(F.sum("part").alias("total")).toPandas().sort_values("place")
    out = {}
    for dims, rows in table.groupby("dims"):
        moments = np.array([int(v) for v in rows["total"]], object).reshape(dims + 1, dims + 1)
        out[int(dims)] = int(moments[0, 0]), moments[0, 1:], moments[1:, 1:]
    return out


def _polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """The characteristic polynomial; tasks share the primes, whose number grows with the dimensions."""
    primes = primes_below(1 << 31, coefficient_bound(scatter))
    numbers = spark.createDataFrame([(i, prime) for i, prime in enumerate(primes)], "at int, prime long")

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 16):
                some = batch[first : first + 16]
                found = polynomial_modulo(scatter, some["prime"].to_numpy())
                yield pd.DataFrame({"at": some["at"].to_numpy(), "remainders": list(found)})

    rows = numbers.repartition(-(-len(primes) // 32)).mapInPandas(reduce, "at int, remainders array<long>").toPandas()
    return join_remainders(np.stack(rows.sort_values("at")["remainders"].to_list()), primes)


class Basis:
    """The components of the vectors of one length."""

    def __init__(self, spark: SparkSession, n: int, total: np.ndarray, products: np.ndarray, count: int) -> None:
        self.n, self.total = n, total
        scatter = n * products - np.outer(total, total)  # n * n times the covariance
        trace = int(np.trace(scatter)) if len(total) else 0
        roots = largest_roots(_polynomial(spark, scatter), count) if trace else []
        self.explained = np.array([root / (trace << bits) for root, bits in roots])
        deviations = np.array([np.sqrt(float(root) / 2.0**bits) / n for root, bits in roots])
        self.axes = eigenvectors(scatter, roots) / deviations[:, None]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x`` less the total, exactly."""
        fits = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.total), default=0) < 1 << 62
        return self.n * x - self.total.astype(np.int64) if fits else self.n * x.astype(object) - self.total

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x).astype(float) / self.n) @ self.axes.T


def _identity_error(fitted: DataFrame, bases: dict[int, Basis]) -> float:
    """The largest deviation of the whitened vectors' covariances from those of independent unit components."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, rows in batch.groupby(batch["x"].str.len()):
                white = bases[dims].whiten(_matrix(rows["x"]))
                moments = np.column_stack([np.ones(len(white)), white])
                yield pd.DataFrame({"dims": dims, "place": np.arange((white.shape[1] + 1) ** 2), "part": (moments.T @ moments).ravel()})

    parts = fitted.mapInPandas(add_up, "dims int, place int, part double")
    table = parts.groupBy("dims", "place").agg(F.sum("part").alias("total")).toPandas().sort_values("place")
    worst = 0.0
    for dims, rows in table.groupby("dims"):
        size = len(bases[dims].axes) + 1
        moments = rows["total"].to_numpy().reshape(size, size) / bases[dims].n
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        worst = max(worst, np.abs(covariance - np.eye(size - 1)).max(initial=0))
    return float(worst)


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` for each row ``id, vector`` and component.

    The components are fitted to the ``n`` distinct vectors.  ``deviation`` is the
    sum over dimensions of (n * x - total)**2, null where it is no 64-bit integer;
    ``explained`` is a component's share of all variance.  ``identity_error`` says
    how far the whitened vectors' covariance is from the identity.

    Rows whose vector is null or holds a null or non-finite entry are left out.
    Vectors of different lengths are fitted apart.  There are no more components
    than directions in which the vectors differ, so equal vectors have none.
    """
    spark = vectors.sparkSession
    bound_batches()
    rows = with_integers(vectors)
    folder = new_work_dir(spark, "whitening")
    rows.select("x").distinct().write.parquet(folder)
    fitted = spark.read.parquet(folder)
    bases = {dims: Basis(spark, *sums, components) for dims, sums in _sums(fitted).items()}
    error = _identity_error(fitted, bases)

    @batched_udf("n long, deviation long, whitened array<double>, explained array<double>")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame(index=batch.index, columns=["n", "deviation", "whitened", "explained"], dtype=object)
            for dims, some in batch.groupby(batch.str.len()):
                basis, x = bases[dims], _matrix(some)
                centred = basis.centred(x)
                squares = [int(row @ row) for row in (centred if _small(centred) else centred.astype(object))]
                out.loc[some.index, "n"] = basis.n
                out.loc[some.index, "deviation"] = pd.Series([s if s < 1 << 63 else None for s in squares], some.index, dtype=object)
                out.loc[some.index, "whitened"] = pd.Series(list(basis.whiten(x)), some.index)
                out.loc[some.index, "explained"] = pd.Series([basis.explained] * len(some), some.index)
            yield out

    placed = rows.select("id", place("x").alias("at"))
    both = F.arrays_zip(F.col("at.whitened").alias("whitened"), F.col("at.explained").alias("explained"))
    each = placed.select("id", "at.n", "at.deviation", F.posexplode(both).alias("place", "one"))
    component = (F.col("place") + 1).cast("int").alias("component")
    return each.select("id", component, "n", "deviation", "one.whitened", "one.explained", F.lit(error).alias("identity_error"))


def _small(rows: np.ndarray) -> bool:
    """Whether the squares of a row add up within 64 bits."""
    return rows.shape[1] * int(np.abs(rows).max(initial=0)) ** 2 < 1 << 63
