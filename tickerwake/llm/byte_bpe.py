"""Byte-level BPE without a regular expression.

A text is first cut into pieces (contractions, words, numbers, runs of symbols,
white space), then the bytes of each piece are merged by rank.  The pieces are
what this split pattern matches::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A finite automaton finds where they start.  Its step on one character is a
function from states to states, and such functions compose associatively: many
stretches of text are stepped through side by side for all states at once, the
stretches' functions are composed by a parallel scan, and a second pass from the
now known states marks the starts.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column

from tickerwake.llm.batches import batched_udf
from tickerwake.llm.characters import LETTER, NUMBER, OTHER, SPACE, classes, code_points

# What a character is to the automaton, given the one or two after it.
LETTERS, NUMBERS, SYMBOLS, SHORT, LONG, GLUE, ALONE, BLANKS, END = range(9)
# What the open piece can still take.
NOTHING, MORE_LETTERS, MORE_NUMBERS, MORE_SYMBOLS, ANY_RUN, MORE_BLANKS, ONE_CHARACTER, TWO_CHARACTERS = range(8)
STATES = 8

_END_CODE = 0x110000  # put between texts; no character has it
_STRETCH = 256
_GROUP = 1 << 18  # characters whose pieces are found together
_CACHED_BYTES = 48 << 20  # of pieces and ids, with what Python needs for them
_CACHED_LENGTH = 64
_LONG_PIECE = 256  # bytes


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a piece starts, at ``character * STATES + state``."""
    opened = {
        LETTERS: MORE_LETTERS, NUMBERS: MORE_NUMBERS, SYMBOLS: MORE_SYMBOLS, SHORT: ONE_CHARACTER, LONG: TWO_CHARACTERS,
        GLUE: ANY_RUN, ALONE: NOTHING, BLANKS: MORE_BLANKS, END: NOTHING,
    }
    runs = {LETTERS: MORE_LETTERS, NUMBERS: MORE_NUMBERS, SYMBOLS: MORE_SYMBOLS, SHORT: MORE_SYMBOLS, LONG: MORE_SYMBOLS}
    goes_on = {(run, character): run for character, run in runs.items()}
    goes_on |= {(ANY_RUN, character): run for character, run in runs.items()}
    goes_on |= {(MORE_BLANKS, BLANKS): MORE_BLANKS}
    goes_on |= {(ONE_CHARACTER, character): NOTHING for character in opened}
    goes_on |= {(TWO_CHARACTERS, character): ONE_CHARACTER for character in opened}
    cells = [(state, character) for character in opened for state in range(STATES)]
    following = np.array([goes_on.get(cell, opened[cell[1]]) for cell in cells], np.intp)
    return following, np.array([cell not in goes_on for cell in cells])


def _characters(codes: np.ndarray) -> np.ndarray:
    """What each code point is to the automaton."""
    to_character = np.array([SYMBOLS, LETTERS, NUMBERS, BLANKS, END], np.uint8)
    kinds = _kinds()[codes]
    out = to_character[kinds]
    blanks = np.flatnonzero(kinds[:-1] == SPACE)
    last = blanks[(kinds[blanks + 1] != SPACE) & (kinds[blanks + 1] != END_KIND)]
    out[last] = np.where(codes[last] == 0x20, GLUE, ALONE)
    quotes = np.flatnonzero(codes[:-2] == ord("'"))
    one, two = codes[quotes + 1], codes[quotes + 2]
    out[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = one.astype(np.int64) << 32 | two
    out[quotes[np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return out


END_KIND = max(OTHER, LETTER, NUMBER, SPACE) + 1


@functools.cache
def _kinds() -> np.ndarray:
    return np.append(classes(), np.uint8(END_KIND))


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Positions in ``codes`` at which a piece starts; each end mark is a piece of its own."""
    following, starts = _automaton()
    width = -(-len(codes) // _STRETCH)
    steps = np.full(width * _STRETCH, END, np.intp)
    steps[: len(codes)] = _characters(codes)
    steps = np.ascontiguousarray(steps.reshape(width, _STRETCH).T) * STATES

    # The function of each stretch, then of everything up to and with it.
    function = np.tile(np.arange(STATES), (width, 1))
    for row, step in enumerate(steps):
        function = following.take(step[:, None] + function)
        if row % 16 == 15 and (function == function[:, :1]).all():
            function = function[:, :1]  # from here on, all states lead to the same one
    function = np.broadcast_to(function, (width, STATES)).copy()
    reach = 1
    while reach < width:
        function[reach:] = np.take_along_axis(function[reach:], function[:-reach], axis=1)
        reach *= 2

    state = np.append(NOTHING, function[:-1, NOTHING])
    marks = np.empty(steps.shape, bool)
    for row, step in enumerate(steps):
        cell = step + state
        marks[row] = starts.take(cell)
        state = following.take(cell)
    return np.flatnonzero(marks.T.ravel()[: len(codes)])


def pieces(texts: list[str]) -> Iterator[list[str]]:
    """The pieces of each text."""
    codes = np.concatenate([part for text in texts for part in (code_points(text), [_END_CODE, _END_CODE])]).astype(np.uint32)
    starts = piece_starts(codes)
    begin = 0
    for text in texts:
        first, last = np.searchsorted(starts, [begin, begin + len(text)])
        bounds = (starts[first : last + 1] - begin).tolist()
        yield [text[a:b] for a, b in pairwise(bounds)]
        begin += len(text) + 2


class Tokenizer:
    """Token ids of texts, and the bytes of ids, by a rank file's merges."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        size = max(self.ranks.values()) + 1
        self.lengths, self.places = np.zeros(size, np.int64), np.zeros(size, np.int64)
        at = 0
        for token, rank in self.ranks.items():
            self.lengths[rank], self.places[rank] = len(token), at
            at += len(token)
        self.octets = np.frombuffer(b"".join(self.ranks), np.uint8)
        self.cache: dict[str, bytes] = {}
        self.cached = 0

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        group: list[str] = []
        held = 0
        for text in texts:
            group.append(text or "")
            held += len(group[-1])
            if held >= _GROUP:
                out += [b"".join(map(self._ids, parts)) for parts in pieces(group)]
                group, held = [], 0
        return out + [b"".join(map(self._ids, parts)) for parts in (pieces(group) if group else ())]

    def _ids(self, piece: str) -> bytes:
        ids = self.cache.get(piece)
        if ids is None:
            ids = np.array(self._merge(piece.encode("utf-8", "surrogatepass")), "<u4").tobytes()
            if len(piece) <= _CACHED_LENGTH:
                if self.cached > _CACHED_BYTES:
                    self.cache.clear()
                    self.cached = 0
                self.cache[piece] = ids
                self.cached += 170 + len(piece) + len(ids)
        return ids

    def _merge(self, octets: bytes) -> list[int]:
        """Join the neighbours of lowest rank, the leftmost of equals, until none is left."""
        ranks = self.ranks
        if octets in ranks:
            return [ranks[octets]]
        n = len(octets)
        if n > _LONG_PIECE:
            return self._merge_long(octets)
        bounds, none = list(range(n + 1)), len(self.lengths)
        joined = [ranks.get(octets[i : i + 2], none) for i in range(n - 1)]
        while joined and (least := min(joined)) != none:
            i = joined.index(least)
            del bounds[i + 1], joined[i]
            if i < len(joined):
                joined[i] = ranks.get(octets[bounds[i] : bounds[i + 2]], none)
            if i:
                joined[i - 1] = ranks.get(octets[bounds[i - 1] : bounds[i + 1]], none)
        return [ranks[octets[a:b]] for a, b in pairwise(bounds)]

    def _merge_long(self, octets: bytes) -> list[int]:
        """The same with a queue, whose time does not grow with the square of the length."""
        ranks, n = self.ranks, len(octets)
        end = list(range(1, n + 1))  # of the part that starts here; 0: joined to an earlier one
        before = list(range(-1, n - 1))
        queue = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(octets[i : i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, stop = heapq.heappop(queue)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (rank := ranks.get(octets[i : end[stop]])) is not None:
                    heapq.heappush(queue, (rank, i, end[stop]))
            if i:
                left = before[i]
                if (rank := ranks.get(octets[left:stop])) is not None:
                    heapq.heappush(queue, (rank, left, stop))
        return [ranks[octets[i:stop]] for i, stop in enumerate(end) if stop]

    def offsets(self, ids: bytes) -> bytes:
        """Where the bytes of each token start in the text, as little-endian unsigned 32-bit integers."""
        lengths = self.lengths[np.frombuffer(ids, "<u4")]
        return (np.cumsum(lengths) - lengths).astype("<u4").tobytes()

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """The bytes of the tokens, each put at its offset from the first."""
        tokens, starts = np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<u4").astype(np.int64)
        if not len(tokens):
            return b""
        lengths = self.lengths[tokens]
        shifts = np.repeat(self.places[tokens] - (starts - starts[0]), lengths)
        return self.octets[shifts + np.arange(len(shifts))].tobytes()


@functools.lru_cache(maxsize=2)
def tokenizer(rank_file: bytes) -> Tokenizer:
    """One tokenizer per process and rank file, so that its cache outlives a task."""
    return Tokenizer(rank_file)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The content of a rank file (``base64-token rank`` lines); the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(text: Column, rank_file: bytes) -> Column:
    """``struct<ids, offsets>`` of the whole text, both packed as little-endian unsigned 32-bit integers.

    A null text is an empty one and has no ids.  Special tokens are ordinary text.
    """

    @batched_udf("ids binary, offsets binary")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = tokenizer(rank_file)
        for texts in batches:
            ids = own.encode(list(texts))
            yield pd.DataFrame({"ids": ids, "offsets": [own.offsets(x) for x in ids]}, dtype=object)

    return ids_of(text)


def decode(tokens: Column, rank_file: bytes) -> Column:
    """The UTF-8 bytes of what ``encode`` returned."""

    @batched_udf("binary")
    def bytes_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        own = tokenizer(rank_file)
        for rows in batches:
            yield pd.Series([own.decode(*row) for row in zip(rows["ids"], rows["offsets"], strict=True)], dtype=object)

    return bytes_of(tokens)


def encode_and_decode(text: Column, rank_file: bytes) -> Column:
    """``struct<ids, octets>``: what ``encode`` and then ``decode`` return, by one Python worker for both."""

    @batched_udf("ids binary, octets binary")
    def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = tokenizer(rank_file)
        for texts in batches:
            ids = own.encode(list(texts))
            yield pd.DataFrame({"ids": ids, "octets": [own.decode(x, own.offsets(x)) for x in ids]}, dtype=object)

    return round_trip(text)
