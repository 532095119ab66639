"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The three letters of a trigram
are bound into one vector: the first is rotated by two places, the second by
one, and the three are multiplied.  A text's vector is the sum of its trigram
vectors, a language's prototype the sum of its texts' unit vectors, and a text
belongs to the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerwake.llm.batches import batched_udf
from tickerwake.llm.characters import LETTER, classes, code_points

DIMENSIONS = 1024
UNDETERMINED = "und"
GAP = 0x20  # stands for any run of characters that are not letters
_BITS = 21  # a code point fits
_PIECE = 1 << 18  # characters encoded together


@functools.lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    """The random vector of a letter; the same in every process."""
    return np.random.default_rng([11, code]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def trigrams(text: str | None) -> np.ndarray:
    """Each trigram of the lower-cased letters as one integer; a gap stands at both ends."""
    codes = code_points((text or "").lower())
    codes = np.where(classes()[codes] == LETTER, codes, GAP).astype(np.int64)
    codes = np.concatenate([[GAP], codes, [GAP]])
    codes = codes[np.concatenate([[True], (codes[1:] != GAP) | (codes[:-1] != GAP)])]
    return (codes[:-2] << 2 * _BITS) | (codes[1:-1] << _BITS) | codes[2:]


def _bind(grams: np.ndarray) -> np.ndarray:
    """The vectors of the trigrams, one row each."""
    letters, places = np.unique([grams >> 2 * _BITS, grams >> _BITS & (1 << _BITS) - 1, grams & (1 << _BITS) - 1], return_inverse=True)
    first, second, third = places.reshape(3, -1)
    table = np.array([letter_vector(int(c)) for c in letters]).reshape(-1, DIMENSIONS)
    return np.roll(table, 2, axis=1)[first] * np.roll(table, 1, axis=1)[second] * table[third]


def encode(texts: list[str | None]) -> np.ndarray:
    """The unit vector of each text; zero for a text without letters.

    Texts are taken in groups of bounded length, and a longer text in pieces,
    so that memory does not grow with either.
    """
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    group: list[tuple[int, np.ndarray]] = []
    held = 0

    def add_up() -> None:
        rows = np.repeat(np.arange(len(group)), [len(g) for _, g in group])
        codes, grams = pd.factorize(np.concatenate([g for _, g in group]))
        counts = np.bincount(rows * len(grams) + codes, minlength=len(group) * len(grams)).reshape(len(group), -1)
        np.add.at(out, [i for i, _ in group], counts.astype(np.float32) @ _bind(grams).astype(np.float32))

    for i, text in enumerate(texts):
        grams = trigrams(text)
        for at in range(0, len(grams), _PIECE):
            group.append((i, grams[at : at + _PIECE]))
            held += len(group[-1][1])
            if held >= _PIECE:
                add_up()
                group, held = [], 0
    if group:
        add_up()
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn_prototypes(labelled: DataFrame, max_texts: int = 20_000) -> dict[str, np.ndarray]:
    """The prototype of each language in ``labelled`` (``key, text, lang``).

    Rows without a text or language teach nothing.  Of more than ``max_texts``
    rows, a pseudorandom choice by key of about that many is used.
    """
    known = labelled.where("text is not null and lang is not null")
    share = int(min(1.0, max_texts / max(known.count(), 1)) * (1 << 30))
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                totals[lang] = totals.get(lang, 0) + encode(list(texts)).sum(axis=0, dtype=np.float64)
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "part": np.round(total, 4)})

    parts = chosen.select("lang", "text").mapInPandas(sums, "lang string, place int, part double")
    # As decimals the sums do not depend on the order in which tasks end.
    total = parts.groupBy("lang", "place").agg(F.sum(F.col("part").cast("decimal(20,4)")).cast("double").alias("total"))
    table = total.toPandas().pivot(index="lang", columns="place", values="total").sort_index()
    return {lang: row / max(np.linalg.norm(row), 1e-9) for lang, row in zip(table.index, table.to_numpy(float), strict=True)}


def language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``struct<lang, score>``: the language with the nearest prototype, and their cosine from 0 to 1.

    A text that is null or has no letter gets ``und`` and 0, as does any text
    when there are no prototypes.  Ties go to the first language by name.
    """
    names = [*sorted(prototypes), UNDETERMINED]
    matrix = np.array([prototypes[x] for x in names[:-1]], np.float32).reshape(-1, DIMENSIONS)

    @batched_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            vectors = encode(list(texts))
            cosines = np.column_stack([vectors @ matrix.T, np.full(len(vectors), -2.0)])
            best = np.where(vectors.any(axis=1), cosines.argmax(axis=1), len(names) - 1)
            score = np.clip(cosines[np.arange(len(best)), best].astype(float), 0, 1)
            yield pd.DataFrame({"lang": np.array(names, object)[best], "score": score})

    return predict(text)
