"""Nearest neighbours by largest inner product, with vantage-point trees.

Inner products become distances when each stored vector gets one more component
that brings all to the same length, and each query gets a zero there.  Every
shard of the stored vectors has a tree: a node keeps one vector and parts the
others by their distance from it.  By the triangle inequality a query can pass
over a part that lies further away than the neighbours it already has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerwake.llm.vectors import matrix, usable_vectors

SHARD = 16_384
QUERY_BLOCK = 4_096
LEAF = 512
_SLACK = 1e-9


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows of ``vectors`` with the largest inner product.

    Both inputs have columns ``id, vector``; a query never finds its own id.
    ``factor`` 1 finds exactly the nearest; with a larger one, a part of a tree is passed over
    already when ``factor`` times its distance exceeds that of the neighbours found.
    Ties go to the smaller id.  Vectors that are null, zero, or hold null or
    non-finite components take no part, and only vectors of equal length meet.
    """
    stored, asked = usable_vectors(vectors), usable_vectors(queries)
    shards = -(-vectors.count() // SHARD) or 1
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["dims", "shard", "block"]
    left = asked.withColumn("block", deal(blocks)).withColumn("shard", every(shards))
    right = stored.withColumn("shard", deal(shards)).withColumn("block", every(blocks))

    def search(some: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if some.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        shard = shard.sort_values("id")
        tree = VantageTree(shard["id"].to_numpy(), matrix(shard["packed"]))
        return tree.search(some["id"].to_numpy(), matrix(some["packed"]), k, factor)

    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, "query_id long, id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _lengths(rows: np.ndarray) -> np.ndarray:
    """The length of each row, also where squares of its components are too large or small for a double."""
    largest = np.abs(rows).max(axis=1)
    return largest * np.linalg.norm(rows / largest[:, None], axis=1)


class VantageTree:
    """A tree over the rows of a matrix, searched for many queries at once.

    Rows are taken as parts of the longest and queries as unit vectors, so that
    rounding does not depend on how long vectors are; scores are of the originals.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.originals = ids, rows
        self.rows = rows = rows / _lengths(rows).max()
        squares = (rows**2).sum(axis=1)
        self.longest = squares.max()
        self.points = np.column_stack([rows, np.sqrt(np.maximum(self.longest - squares, 0))])
        self.root = self._grow(np.arange(len(rows)))

    def _grow(self, members: np.ndarray) -> tuple:
        """``(members,)`` of a leaf, or ``(vantage point, radius, inner node, outer node)``."""
        if len(members) <= LEAF:
            return (members,)
        point = self.points[members[0]]
        distance = np.linalg.norm(self.points[members] - point, axis=1)
        radius = np.median(distance)
        inner = distance <= radius
        if inner.all():  # more than half are equally far, as copies are
            inner = distance < radius
            if not inner.any():
                return (members,)
        return point, radius, self._grow(members[inner]), self._grow(members[~inner])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> pd.DataFrame:
        self.query_ids, self.queries, self.factor = query_ids, queries / _lengths(queries)[:, None], factor
        self.query_squares = (self.queries**2).sum(axis=1)
        self.best = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), -1)
        self._visit(self.root, np.arange(len(queries)))
        row, column = np.nonzero(self.found >= 0)
        found = self.found[row, column]
        score = np.einsum("ij,ij->i", queries[row], self.originals[found])
        return pd.DataFrame({"query_id": query_ids[row], "id": self.ids[found], "score": score})

    def _visit(self, node: tuple, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if len(node) == 1:
            self._compare(node[0], asking)
            return
        point, radius, inner, outer = node
        squares = self.query_squares[asking] + self.longest - 2 * self.queries[asking] @ point[:-1]
        beyond = np.sqrt(np.maximum(squares, 0)) - radius
        inside = beyond <= 0
        self._visit(inner, asking[inside])
        self._visit(outer, asking[~inside])
        worst = self.query_squares[asking] + self.longest - 2 * self.best[asking, -1]
        open_still = np.abs(beyond) * self.factor <= np.sqrt(np.maximum(worst, 0)) + _SLACK
        self._visit(outer, asking[inside & open_still])
        self._visit(inner, asking[~inside & open_still])

    def _compare(self, members: np.ndarray, asking: np.ndarray) -> None:
        """Let the members of a leaf compete with what the queries have found."""
        k = self.best.shape[1]
        for at in range(0, len(members), LEAF):  # a leaf of copies may be longer
            some = members[at : at + LEAF]
            # Products of equal vectors may differ in the last digits; rounded, they tie.
            score = np.round(self.queries[asking] @ self.rows[some].T, 12)
            score[self.query_ids[asking][:, None] == self.ids[some]] = -np.inf
            score = np.concatenate([self.best[asking], score], axis=1)
            found = np.concatenate([self.found[asking], np.broadcast_to(some, (len(asking), len(some)))], axis=1)
            found = np.where(np.isneginf(score), -1, found)
            order = np.lexsort((found, -score), axis=1)[:, :k]
            self.best[asking] = np.take_along_axis(score, order, axis=1)
            self.found[asking] = np.take_along_axis(found, order, axis=1)
