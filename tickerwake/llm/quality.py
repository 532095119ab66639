"""Text quality by attention over passages.

A text is a bag of passages.  Each passage is described by numbers that need no
dictionary, and a small network encodes it.  Gated attention weighs the encoded
passages, and the weighted mean is scored.  Only whole texts have labels, so
training finds out by itself which passages decide.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerwake.llm.batches import batched_udf
from tickerwake.llm.characters import LETTER, NUMBER, SPACE, classes, code_points

PASSAGE = 512  # code points
SYMBOL_GROUPS = 8
KINDS = 6 + SYMBOL_GROUPS
FEATURES = KINDS + 3
HIDDEN = 16
_BLOCK = PASSAGE * 2048  # code points described at once
_MIX = np.random.default_rng(5).integers(1, 1 << 62, 64, np.uint64) | np.uint64(1)


@functools.cache
def _kinds() -> np.ndarray:
    """Of every code point: capital A-Z, other letter below 128 or above, number, line end, space or symbol group."""
    table, codes = classes(), np.arange(len(classes()))
    capital, plain = (codes >= 65) & (codes <= 90), codes < 128
    letter = table == LETTER
    tests = [letter & capital, letter & plain, letter, table == NUMBER, codes == 10, table == SPACE]
    return np.select(tests, range(6), 6 + codes % SYMBOL_GROUPS).astype(np.int64)


def passages(text: str | None) -> np.ndarray:
    """One row of features per passage of the text; an empty text is one row of zeros."""
    codes = code_points(text or "")
    rows = [_describe(codes[at : at + _BLOCK]) for at in range(0, len(codes), _BLOCK)]
    return np.concatenate(rows) if rows else np.zeros((1, FEATURES), np.float32)


def _describe(codes: np.ndarray) -> np.ndarray:
    starts = np.arange(0, len(codes), PASSAGE)
    sizes = np.diff(np.append(starts, len(codes)))
    kinds = _kinds()[codes]
    kinds += np.repeat(np.arange(len(starts)) * KINDS, sizes)
    shares = np.bincount(kinds, minlength=len(starts) * KINDS).reshape(-1, KINDS) / sizes[:, None]

    gap = classes()[codes] == SPACE
    words = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    n_words = np.maximum(np.bincount(words // PASSAGE, minlength=len(starts)), 1)
    repeated = np.zeros(0, np.int64)
    if len(words):
        # A word's hash is the sum of its code points, each times a number for its place in the word.
        place = np.arange(words[0], len(codes)) - np.repeat(words, np.diff(np.append(words, len(codes))))
        mixed = codes[words[0] :] * _MIX[place % len(_MIX)]
        mixed[gap[words[0] :]] = 0
        hashes = np.add.reduceat(mixed, words - words[0])
        repeated = words[1:][hashes[1:] == hashes[:-1]]
    again = np.bincount(repeated // PASSAGE, minlength=len(starts)) / n_words
    return np.column_stack([shares, again, np.log1p(sizes / n_words) / 4, np.log1p(sizes) / 8]).astype(np.float32)


class AttentionModel:
    """The network, with its weights in ``w``."""

    def __init__(self, seed: int = 7) -> None:
        draw = np.random.default_rng(seed).normal
        self.shift, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.w = {
            "encode": draw(0, FEATURES**-0.5, (FEATURES, HIDDEN)),
            "encode_bias": np.zeros(HIDDEN),
            "look": draw(0, HIDDEN**-0.5, (HIDDEN, HIDDEN)),
            "gate": draw(0, HIDDEN**-0.5, (HIDDEN, HIDDEN)),
            "attend": draw(0, HIDDEN**-0.5, HIDDEN),
            "score": draw(0, HIDDEN**-0.5, HIDDEN),
            "score_bias": np.zeros(1),
        }

    def _forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple:
        w, sizes = self.w, np.diff(np.append(starts, len(rows)))
        x = (rows - self.shift) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        energy = (look * gate) @ w["attend"]
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        bag = np.add.reduceat(weight[:, None] * h, starts)
        return x, h, look, gate, weight, bag, _sigmoid(bag @ w["score"] + w["score_bias"]), sizes

    def predict(self, bags: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each bag of passages."""
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return self._forward(np.concatenate(bags), starts)[6] if bags else np.zeros(0)

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 150, rate: float = 0.03) -> AttentionModel:
        """Minimise the log loss over all bags with Adam."""
        rows, starts = np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])])
        self.shift, self.scale = rows.mean(axis=0), rows.std(axis=0) + 0.01
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        for step in range(1, steps + 1):
            for k, slope in self._slopes(rows, starts, labels).items():
                mean, square = moments[k]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                self.w[k] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return self

    def _slopes(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.w
        x, h, look, gate, weight, bag, score, sizes = self._forward(rows, starts)
        d_score = (score - labels) / len(labels)
        d_bag = np.repeat(d_score[:, None] * w["score"], sizes, axis=0)
        pull = (d_bag * h).sum(axis=1)
        d_energy = weight * (pull - np.repeat(np.add.reduceat(weight * pull, starts), sizes))
        d_look = d_energy[:, None] * w["attend"] * gate * (1 - look**2)
        d_gate = d_energy[:, None] * w["attend"] * look * gate * (1 - gate)
        d_h = (weight[:, None] * d_bag + d_look @ w["look"].T + d_gate @ w["gate"].T) * (1 - h**2)
        decay = 1e-4
        slopes = {
            "encode": x.T @ d_h,
            "encode_bias": d_h.sum(axis=0),
            "look": h.T @ d_look,
            "gate": h.T @ d_gate,
            "attend": (look * gate).T @ d_energy,
            "score": bag.T @ d_score,
            "score_bias": d_score.sum(keepdims=True),
        }
        return {k: v + decay * w[k] for k, v in slopes.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def learn_quality(labelled: DataFrame, max_texts: int = 4_000) -> AttentionModel:
    """Fit the model to ``labelled`` (``key, text, label`` with labels 0 and 1).

    Rows without a label teach nothing; a null text is an empty one.  Of more
    than ``max_texts`` rows, a pseudorandom choice by key of about that many is
    used, and only their passage features come to the driver.  Without any
    labelled row the model scores by its random start.
    """
    known = labelled.where("label in (0, 1)")
    share = int(min(1.0, max_texts / max(known.count(), 1)) * (1 << 30))
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share)

    @batched_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: passages(text).tobytes())

    rows = chosen.select("key", "label", features("text").alias("bag")).toPandas().sort_values("key")
    bags = [np.frombuffer(bag, np.float32).reshape(-1, FEATURES) for bag in rows["bag"]]
    return AttentionModel().fit(bags, rows["label"].to_numpy(float)) if bags else AttentionModel()


def quality(text: Column, model: AttentionModel) -> Column:
    """The probability that the whole text has label 1; a null text is an empty one."""

    @batched_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.predict([passages(text) for text in texts]), dtype=float)

    return score(text)
