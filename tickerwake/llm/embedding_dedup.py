"""Near-duplicate embeddings by int8 tile products with error bounds.

Vectors are dealt to tiles of bounded size, and each pair of tiles is multiplied
in a task of its own.  A unit vector u is rounded to s * q with q in int8, which
leaves an error of length e.  For two vectors the true cosine then differs from
s1 * s2 * (q1 . q2) by at most e1 + (1 + e1) * e2, so most pairs are decided by
the integer product, and only those within that distance of the threshold are
computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerwake.llm.links import LeastMembers
from tickerwake.llm.vectors import matrix, usable_vectors
from tickerwake.operators.graph import connected_components
from tickerwake.session import checkpoint_root

TILE = 8192
_ROWS = 256  # of a tile multiplied at once
_EXACT_PAIRS = 1 << 16
_ROUNDING = 1e-9  # more than the arithmetic itself can be off
_FLOAT32_DIMS = 1040  # up to here float32 holds every int8 product exactly


def similar_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``id, n_links, component`` for each id of ``vectors`` (``id, vector``).

    Two vectors of equal length are linked when their cosine is at least
    ``threshold``.  ``component`` is the least id reachable by links.  Vectors
    that have no cosine (null, zero, or with null or non-finite components) have
    no links and are components of their own.  Rows with the same id are one
    vector, and rows without an id are left out.
    """
    checkpoint_root(vectors.sparkSession)
    usable = usable_vectors(vectors).checkpoint()
    tiles = -(-usable.count() // TILE) or 1
    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other")
    dealt = usable.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")).select("*", other)
    pairs = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _linked(rows, threshold)

    found = (
        pairs.select("dims", "low", "high", "own", "id", "packed")
        .groupBy("dims", "low", "high")
        .applyInPandas(compare, "id long, partners long, least long")
        .checkpoint()
    )
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    counts = found.groupBy("id").agg(F.sum("partners").alias("partners"))
    return (
        vectors.select("id").dropna().distinct()
        .join(counts, "id", "left")
        .join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select("id", F.coalesce("partners", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )


def _linked(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """``id, partners, least`` of the rows with links in this pair of tiles."""
    rows = rows.sort_values(["own", "id"], ignore_index=True)
    units = matrix(rows["packed"])
    units = units / np.abs(units).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(units - scale[:, None] * codes, axis=1) + _ROUNDING

    first = int((rows["own"] == rows["low"]).sum())
    within = rows["low"].iat[0] == rows["high"].iat[0]
    right = np.arange(0 if within else first, len(rows))
    wide = np.float32 if units.shape[1] <= _FLOAT32_DIMS else np.float64
    right_codes = codes[right].astype(wide).T
    most = error[right].max(initial=0)
    least_scale = scale[right].astype(np.float32)

    partners = np.zeros(len(rows), np.int64)
    ids, order = np.unique(rows["id"].to_numpy(), return_inverse=True)
    groups = LeastMembers(len(ids))
    for at in range(0, first, _ROWS):
        left = np.arange(at, min(at + _ROWS, first))
        product = codes[left].astype(wide) @ right_codes
        product *= least_scale
        # Float32 scaling is off by less than a millionth; the bound leaves room for it.
        bound = (threshold - error[left] - (1 + error[left]) * most - 1e-6) / scale[left]
        a, b = np.nonzero(product >= bound[:, None].astype(wide))
        cosine = product[a, b] * scale[left[a]]
        a, b = left[a], right[b]
        once = a < b
        a, b, cosine = a[once], b[once], cosine[once]
        sure = cosine - (error[a] + (1 + error[a]) * error[b] + 1e-6) >= threshold
        unsure = np.flatnonzero(~sure)
        for part in np.split(unsure, range(_EXACT_PAIRS, len(unsure), _EXACT_PAIRS)):
            sure[part] = np.einsum("ij,ij->i", units[a[part]], units[b[part]]) >= threshold
        a, b = a[sure], b[sure]
        partners += np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows))
        groups.link(order[a], order[b])
    linked = partners > 0
    return pd.DataFrame({"id": rows["id"], "partners": partners, "least": ids[groups.least[order]]})[linked]
