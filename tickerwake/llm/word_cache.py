"""Token ids of long texts from those of their words, which repeat.

Many tokenizers never let a token reach over a single space between two words.
A text is then cut at such spaces, and only words not met lately go through the
tokenizer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

_MORE_SPACE = re.compile(r" \s|\s |\A | \Z")
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")
_HELD_BYTES = 160 << 20  # of remembered words and ids
_GROUP = 1 << 20  # characters of texts that are worked on together


def words(text: str) -> list[str]:
    """The text cut at every single space between two words; these spaces are left out, all else stays."""
    if _MORE_SPACE.search(text) is None:
        return text.split(" ")
    return [word[1:] for word in _BEFORE_WORD.split(" " + text)]


class WordCache(dict):
    """The ids of words, as bytes; None for a word that ``encode`` has none for."""

    def __init__(self, encode: Callable[[str], bytes | None]) -> None:
        self._encode, self._held = encode, 0

    def __missing__(self, word: str) -> bytes | None:
        ids = self[word] = self._encode(word)
        self._held += 150 + len(word) + len(ids or b"")
        return ids

    def ids(self, text: list[str]) -> bytes | None:
        """The ids of a text given as words, None if one of them has none."""
        if self._held > _HELD_BYTES:
            self.clear()
            self._held = 0
        parts = list(map(self.__getitem__, text))
        return None if None in parts else b"".join(parts)


def text_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The batches in slices of bounded length, each with its column ``text`` as a list; a null text is empty."""
    for batch in batches:
        texts = [text or "" for text in batch["text"].to_pylist()]
        part = np.cumsum([len(text) for text in texts]) // _GROUP
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)] if texts else []
        for first, last in zip(bounds, bounds[1:]):
            yield batch.slice(first, last - first), texts[first:last]
