"""Embedding groups and searches against comparing everything with everything."""

import numpy as np
import pytest

from tickerwake.llm import embedding_dedup, vector_search

SCHEMA = "id long, vector array<float>, label int"
# None of these has a direction.
ODD = [(900, None), (901, []), (902, [0.0] * 16), (903, [1.0] * 15 + [None]), (904, [float("nan")] * 16), (905, [float("inf")] * 16)]


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(40, 16))
    near = centres[draw.integers(0, 40, 400)] + draw.normal(size=(400, 16)) * 0.28  # many cosines close to 0.9
    return np.concatenate([near, near[:1].repeat(50, axis=0), near[5:7] * 3]).astype(np.float32)


def frame(spark, vectors: np.ndarray):
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)] + [(*row, 0) for row in ODD]
    return spark.createDataFrame([*rows, rows[3], (None, [1.0] * 16, 0), (950, [1.0] * 8, 0)], SCHEMA)


@pytest.mark.parametrize("tile", [64, 8192])
def test_embedding_groups(spark, monkeypatch, vectors, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    component = np.arange(len(units))
    while not np.array_equal(now := np.where(linked, component, len(units)).min(axis=1), component):
        component = now
    expected = {i: (int(linked[i].sum()) - 1, int(component[i])) for i in range(len(units))} | {i: (0, i) for i in [*range(900, 906), 950]}
    got = embedding_dedup.similar_vectors(frame(spark, vectors), 0.9).collect()
    assert len(got) == len(expected) and {row.id: (row.n_links, row.component) for row in got} == expected


@pytest.mark.parametrize("shard, leaf", [(100, 16), (16_384, 8)])
def test_search_finds_the_largest_products(spark, monkeypatch, vectors, shard, leaf):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    monkeypatch.setattr(vector_search, "LEAF", leaf)
    stored = frame(spark, vectors)
    got = vector_search.nearest_vectors(stored.where("id % 20 = 0"), stored, 7).orderBy("query_id", "rank").collect()
    expected = []
    for query in range(0, len(vectors), 20):
        product = vectors.astype(float) @ vectors[query].astype(float)
        order = [i for i in np.lexsort((np.arange(len(vectors)), -np.round(product, 9))) if i != query][:7]
        expected += [(query, rank + 1, i) for rank, i in enumerate(order)]
    assert [tuple(row)[:3] for row in got if row.query_id < 900] == expected
    assert {row.query_id for row in got} == set(range(0, len(vectors), 20))


def test_a_factor_trades_neighbours_for_time(vectors):
    ids = np.arange(len(vectors))
    tree = vector_search.VantageTree(ids, vectors.astype(float))
    exact, fast = (set(map(tuple, tree.search(ids[:50], tree.rows[:50], 5, f)[["query_id", "id"]].to_numpy())) for f in (1.0, 2.0))
    assert len(fast & exact) >= 0.9 * len(exact)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert embedding_dedup.similar_vectors(nothing).count() == 0
    assert vector_search.nearest_vectors(nothing, nothing).count() == 0
