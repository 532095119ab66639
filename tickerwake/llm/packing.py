"""Packing token sequences into as few full-length ones as possible.

A configuration says how many pieces of each length share a sequence.  The least
(fractional) number of configurations that hold all pieces is a linear program
over the histogram of lengths.  It is solved by multiplicative weights: a piece
weighs by its length at first, and less the more of its length are covered, and a knapsack program finds the heaviest configuration.  The solution is
rounded to whole sequences, and what is left goes where it fits best.

The histogram has at most as many entries as a sequence has tokens, so this is
small however many pieces there are.  Tasks then look up the place of each piece
from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import bisect
import functools
import json
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickerwake.llm.batches import batched_udf, bound_batches
from tickerwake.llm.word_cache import WordCache, text_groups
from tickerwake.session import new_work_dir

END = 0  # the id behind every text
_ROUNDS = 100
_SHARPNESS = 4.0  # how fast the weight of a length falls as it is covered
_SMALL = 8  # pieces shorter than one part in so many of a sequence only fill gaps

_LATIN = regex.compile(r"[!-~\u00a1-\u024f]+")  # no white space, and every letter is one composed character

Contents = tuple[tuple[int, int], ...]  # (length, pieces of that length) of one sequence


def best_configuration(values: np.ndarray, counts: np.ndarray, capacity: int) -> dict[int, int]:
    """The pieces of greatest total value that fit into a sequence, as ``length: copies``.

    ``values`` and ``counts`` are by length; no more copies than ``counts`` are used.
    """
    best = np.zeros(capacity + 1)
    items = []
    for length in np.flatnonzero(counts[: capacity + 1]).tolist():
        copies, together = min(int(counts[length]), capacity // length), 1
        while copies:  # 1, 2, 4 ... copies at once make up every number of copies
            together = min(together, copies)
            size = together * length
            with_it = best[:-size] + together * values[length]
            taken = with_it > best[size:]
            best[size:] = np.where(taken, with_it, best[size:])
            items.append((length, together, taken))
            copies -= together
            together *= 2
    chosen: dict[int, int] = {}
    room = capacity
    for length, together, taken in reversed(items):
        size = together * length
        if size <= room and taken[room - size]:
            chosen[length] = chosen.get(length, 0) + together
            room -= size
    return chosen


def solve(counts: np.ndarray, capacity: int, power: float, rounds: int = _ROUNDS) -> dict[Contents, float]:
    """Configurations and how often to use each, to cover ``counts`` (by length) but for the small pieces.

    A piece weighs its length to the ``power`` at first.  After ``rounds`` some
    lengths may be covered only in part.
    """
    lengths = np.arange(len(counts))
    wanted = np.where(lengths * _SMALL >= capacity, counts, 0)
    covered = np.zeros(len(counts))
    amounts: dict[Contents, float] = {}
    for _ in range(rounds):
        open_still = np.where(covered < 1, wanted, 0)
        if not open_still.any():
            break
        found = best_configuration((lengths / capacity) ** power * np.exp(-_SHARPNESS * covered), open_still, capacity)
        amount = min(counts[length] / copies for length, copies in found.items())
        for length, copies in found.items():
            covered[length] += amount * copies / counts[length]
        contents = tuple(sorted(found.items(), reverse=True))
        amounts[contents] = amounts.get(contents, 0) + amount
    return amounts


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, Contents]]:
    """``(sequences, contents)``: how many sequences hold which pieces; together exactly ``counts``.

    The program is solved from two starts, since squared lengths suit tables with
    many pieces that can't share a sequence; the plan with fewer sequences is taken.
    """
    plans = [_round(solve(counts, capacity, power), counts, capacity) for power in (1, 2)]
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def _round(amounts: dict[Contents, float], counts: np.ndarray, capacity: int) -> list[tuple[int, Contents]]:
    """Whole sequences by the solution as far as there are pieces, then every piece left where it fits best."""
    left = counts.astype(np.int64).copy()
    open_ones: dict[int, list[tuple[int, Contents]]] = {}  # by free room
    for contents, amount in sorted(amounts.items(), key=lambda item: -item[1]):
        times = min([int(np.ceil(amount)), *[int(left[length]) // copies for length, copies in contents]])
        if times:
            for length, copies in contents:
                left[length] -= times * copies
            open_ones.setdefault(capacity - sum(length * copies for length, copies in contents), []).append((times, contents))
    rooms = sorted(open_ones)
    for length in np.flatnonzero(left)[::-1].tolist():
        rest = int(left[length])
        while rest:
            at = bisect.bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            copies = min(room // length, rest)
            times, contents = open_ones[room].pop() if at < len(rooms) else (rest // copies, ())
            filled = min(times, rest // copies)
            if times > filled:
                open_ones[room].append((times - filled, contents))
            elif at < len(rooms) and not open_ones[room]:
                del rooms[at]
            new_room = room - copies * length
            if not open_ones.setdefault(new_room, []):
                bisect.insort(rooms, new_room)
            open_ones[new_room].append((filled, (*contents, (length, copies))))
            rest -= filled * copies
    return [one for room in sorted(open_ones) for one in open_ones[room]]


def _places(plan: list[tuple[int, Contents]]) -> np.ndarray:
    """A row for each length of each plan entry: length, first piece, copies, first sequence, offset; in that order."""
    rows, first = [], 0
    for times, contents in plan:
        offset = 0
        for length, copies in contents:
            rows.append((length, times * copies, copies, first, offset))
            offset += length * copies
        first += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    ends = np.cumsum(table[:, 1])
    starts = ends - table[:, 1]
    new_length = np.concatenate([[True], table[1:, 0] != table[:-1, 0]])[: len(table)]
    table[:, 1] = starts - np.maximum.accumulate(np.where(new_length, starts, 0))
    return table


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies in sequences of ``capacity`` tokens.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; the sequences are
    numbered from 0 and filled from offset 0 without gaps.  The rows are written
    once, so that their numbers stay the same when a task runs again.
    """
    spark = pieces.sparkSession
    folder = new_work_dir(spark, "packing")
    numbered = pieces.sortWithinPartitions("length").withColumn("_part", F.spark_partition_id())
    numbered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    # A partition's pieces of one length have consecutive numbers.
    runs = stored.groupBy("_part", "length").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))

    counts = np.zeros(capacity + 1, np.int64)
    for length, size in runs.groupBy("length").agg(F.sum("_size")).collect():
        counts[length] = size
    table = _places(plan_sequences(counts, capacity))
    keys = table[:, 0] << 48 | table[:, 1]

    @batched_udf("sequence_id long, offset long")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for lengths, numbers in batches:
            length, number = lengths.to_numpy(np.int64), numbers.to_numpy(np.int64)
            _, start, copies, sequence, offset = table[np.searchsorted(keys, length << 48 | number, "right") - 1].T
            sequence_of, copy = np.divmod(number - start, copies)
            yield pd.DataFrame({"sequence_id": sequence + sequence_of, "offset": offset + copy * length})

    number = F.col("_row") - F.col("_first") + F.col("_before")
    placed = stored.join(runs, ["_part", "length"]).withColumn("_place", place(F.col("length"), number))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def word_encoder(tokenizer: bytes) -> Callable[[str], bytes]:
    """The ids of a word by a tokenizer as ``cut_texts`` takes it.

    Preparing a word costs the tokenizer several times as much as finding its
    tokens.  So Latin words are lower-cased and cut here, by the pattern in the
    file, and only their parts are looked up; all other words, and those with a
    special token, go through the whole tokenizer.
    """
    own = Tokenizer.from_str(tokenizer.decode())
    settings = json.loads(tokenizer)
    parts = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    special = [token["content"] for token in settings["added_tokens"]]
    octets, model = ByteLevel(add_prefix_space=False, use_regex=False), own.model

    def encode(word: str) -> bytes:
        if _LATIN.fullmatch(word) is None or any(token in word for token in special):
            return np.array(own.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        found = parts.findall(word.lower())
        if not word.isascii():  # ASCII characters stand for their own bytes
            found = [octets.pre_tokenize_str(part)[0][0] for part in found]
        return np.array([token.id for part in found for token in model.tokenize(part)], "<u4").tobytes()

    return encode


@functools.lru_cache(maxsize=1)
def _ids(tokenizer: bytes) -> WordCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return WordCache(word_encoder(tokenizer))


def cut_texts(texts: DataFrame, tokenizer: bytes, capacity: int) -> DataFrame:
    """``key, piece, start, length, ids`` for each row ``key, text``: its tokens and an end mark.

    Only texts of more than ``capacity`` tokens are cut, into pieces of that many;
    the last one may be shorter.  ``tokenizer`` is a file of ``tokenizers`` that lower-cases
    texts, cuts them by a pattern that drops white space and codes the bytes of each part
    by BPE; ``ids`` are packed as little-endian unsigned 32-bit integers.  A null
    text is an empty one and has the end mark alone.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, some in text_groups(batches):
            cut_up = [text.replace("\n", " ").split(" ") for text in some]  # white space has no tokens, so it may part words anywhere
            ids = [x + END.to_bytes(4, "little") for x in map(_ids(tokenizer).ids, cut_up)]
            pieces = [(row, at) for row, x in enumerate(ids) for at in range(0, len(x), 4 * capacity)]
            row, at = np.array(pieces).T
            cut_ids = [ids[i][a : a + 4 * capacity] for i, a in pieces]
            columns = {"piece": at // (4 * capacity), "start": at // 4, "length": [len(x) // 4 for x in cut_ids]}
            numbers = {name: pa.array(x, pa.int32() if name == "piece" else pa.int64()) for name, x in columns.items()}
            yield pa.RecordBatch.from_pydict({"key": batch["key"].take(pa.array(row))} | numbers | {"ids": pa.array(cut_ids, pa.binary())})

    bound_batches()
    schema = StructType([texts.schema["key"], *StructType.fromDDL("piece int, start long, length long, ids binary")])
    return texts.select("key", "text").mapInArrow(cut, schema)
