"""Where the tokens of two tokenizers end together.

Each tokenizer's tokens of a text end at ascending byte offsets.  The shorter
list of ends is looked up in the longer one by galloping: steps that double
until they pass the end looked for, then binary search between the last two.
Ends found in both cut the text into groups of tokens that cover the same bytes,
and link the two tokens that end there.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tickerwake.llm.batches import bound_batches
from tickerwake.llm.word_cache import WordCache, text_groups, words
from tickerwake.session import new_work_dir

_ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:int>>"


def gallop(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of the ascending ``wanted``, the place of the first of the ascending ``ends`` that is not smaller.

    Each search starts where that of an earlier element ended.  First every
    2**k-th element is looked for, then those halfway between, and so on, so that
    the searches of a level run side by side.
    """
    found = np.zeros(len(wanted) + 1, np.int64)
    padded = np.append(ends, np.iinfo(np.int64).max)
    stride = 1 << len(wanted).bit_length()
    while stride := stride >> 1:
        at = np.arange(stride, len(found), 2 * stride)
        low, target = found[at - stride], wanted[at - 1]
        high, ahead, step = low.copy(), np.arange(len(at)), 1
        while len(ahead := ahead[padded[high[ahead]] < target[ahead]]):
            low[ahead] = high[ahead] + 1
            high[ahead] = np.minimum(high[ahead] + step, len(ends))
            step *= 2
        ahead = np.flatnonzero(low < high)
        while len(ahead):
            middle = (low[ahead] + high[ahead]) // 2
            below = padded[middle] < target[ahead]
            low[ahead[below]] = middle[below] + 1
            high[ahead[~below]] = middle[~below]
            ahead = ahead[low[ahead] < high[ahead]]
        found[at] = low
    return found[1:]


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in two ascending lists of the values that they share."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    found = gallop(a, b)
    shared = np.flatnonzero(np.append(b, -1)[found] == a)
    return shared, found[shared]


class Side:
    """One tokenizer: the ids of words that stand behind a space, and the bytes of each token."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]) -> None:
        def spelled_ids(word: str) -> bytes | None:
            ids = encode(word)
            spelled = b"".join([tokens[i] for i in ids])
            return np.array(ids, "<u4").tobytes() if spelled == b" " + word.encode() else None

        self.cache = WordCache(spelled_ids)
        self.lengths = np.array([len(token) for token in tokens])


def byte_level_side(file: bytes) -> Side:
    """A byte-level BPE in the JSON format of ``tokenizers``; special tokens in texts are plain text."""
    own = Tokenizer.from_str(file.decode())
    own.encode_special_tokens = True
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes that stand for themselves
    others = [octet for octet in range(256) if octet not in printed]
    octets = {chr(c): c for c in printed} | {chr(256 + i): c for i, c in enumerate(others)}
    names = [own.id_to_token(i) or "" for i in range(own.get_vocab_size())]
    tokens = [bytes(octets[c] for c in name) if all(c in octets for c in name) else name.encode() for name in names]
    return Side(lambda word: own.encode(" " + word, add_special_tokens=False).ids, tokens)


def piece_side(file: bytes) -> Side:
    """A sentencepiece model, which itself puts a space before a text; U+2581 stands for a space in its pieces."""
    own = sentencepiece.SentencePieceProcessor(model_proto=file)
    names = [own.id_to_piece(i) for i in range(own.get_piece_size())]
    tokens = [bytes([int(name[3:5], 16)]) if own.is_byte(i) else name.replace("\u2581", " ").encode() for i, name in enumerate(names)]
    return Side(own.encode, tokens)


@functools.lru_cache(maxsize=1)
def _sides(byte_level: bytes, pieces: bytes) -> tuple[Side, Side]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return byte_level_side(byte_level), piece_side(pieces)


def align(texts: list[str], a: Side, b: Side) -> dict[str, pa.Array]:
    """The alignment of each text, which stands behind a space."""
    both = []
    for text in texts:
        cut = words(text) if text else []
        found = a.cache.ids(cut), b.cache.ids(cut)
        both.append((b"", b"") if None in found else found)
    ids = [np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in zip(*both, strict=True)]
    sizes = [np.array([len(x) // 4 for x in side]) for side in zip(*both, strict=True)]
    # Both tokenizers spell the same bytes, so offsets run on from text to text.
    ends = common_ends(np.cumsum(a.lengths[ids[0]]), np.cumsum(b.lengths[ids[1]]))
    text_of = np.repeat(np.arange(len(texts)), sizes[0])[ends[0]]
    return {
        "n_a": pa.array(sizes[0], pa.int64()),
        "n_b": pa.array(sizes[1], pa.int64()),
        "n_groups": pa.array(np.bincount(text_of, minlength=len(texts)), pa.int64()),
        "groups": _group_texts(ids, sizes, ends),
        "links": _link_lists(ids[0][ends[0]], ids[1][ends[1]], text_of, len(texts)),
    }


def _group_texts(ids: list[np.ndarray], sizes: list[np.ndarray], ends: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3``: the ids of each group, written for all texts at once.

    Every id is a row of digits and the sign behind it, with zeros that are left out.
    """
    order, signs = [], []
    for own, other, sign in ((0, 1, "|"), (1, 0, ";")):
        last = np.zeros(len(ids[own]) + 1, np.int64)
        last[ends[own] + 1] = 1
        group = np.cumsum(last)[:-1]
        # Before an id of a group stand the other side's ids of earlier groups, and for b those of its own group.
        before = np.concatenate([[0], ends[other] + 1])[group + own]
        order.append(np.arange(len(ids[own])) + before)
        signs.append(np.where(last[1:] == 1, ord(sign), ord(",")))
    signs[1][np.cumsum(sizes[1])[sizes[1] > 0] - 1] = 0
    numbers = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    width = len(str(max([x.max() for x in ids if len(x)], default=0)))
    rows = np.zeros((len(numbers), width + 1), np.uint8)
    for own in (0, 1):
        numbers[order[own]] = ids[own]
        rows[order[own], width] = signs[own]
    for place in range(width):
        power = 10 ** (width - 1 - place)
        digit = numbers // power
        rows[:, place] = np.where((digit > 0) | (power == 1), digit % 10 + ord("0"), 0)
    written = rows != 0
    lengths = np.concatenate([[0], np.cumsum(written.sum(axis=1))])
    offsets = lengths[np.concatenate([[0], np.cumsum(sizes[0] + sizes[1])])]
    return pa.LargeStringArray.from_buffers(len(sizes[0]), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(rows[written])).cast(pa.string())


def _link_lists(a: np.ndarray, b: np.ndarray, text_of: np.ndarray, n_texts: int) -> pa.Array:
    """The distinct links of each text, with how often each occurs."""
    n_b = int(b.max(initial=0)) + 1
    n_pairs = (int(a.max(initial=0)) + 1) * n_b
    links, times = np.unique(text_of * n_pairs + a * n_b + b, return_counts=True)
    offsets = np.concatenate([[0], np.cumsum(np.bincount(links // n_pairs, minlength=n_texts))])
    columns = [links % n_pairs // n_b, links % n_b, times]
    items = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in columns], ["a", "b", "n"])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), items)


def align_texts(texts: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """``key, n_a, n_b, n_groups, groups, links`` for each row ``key, text``.

    ``byte_level`` is the file of tokenizer a, ``pieces`` that of b.  ``groups``
    lists the ids of each group like ``a1,a2|b1;a3|b2,b3``, ``links`` the distinct
    pairs of ids that end together and how often.  A text that is null, empty, or
    not spelled by its tokens (one with U+2581, say) has no tokens.
    """

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, some in text_groups(batches):
            yield pa.RecordBatch.from_pydict({"key": batch["key"]} | align(some, *_sides(byte_level, pieces)))

    bound_batches()
    schema = StructType([texts.schema["key"], *StructType.fromDDL(_ALIGNED)])
    return texts.select("key", "text").mapInArrow(aligned, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``.

    A pair of ids counts its links in all texts.  ``n_best`` are a text's links
    whose count is the highest of their token b, ``count_sum`` adds up the counts.
    ``aligned`` is written once, since it is read for the counts and for the texts.

    Of two tokens that end together one ends with the other, so there are at most
    as many pairs as both vocabularies have bytes; that bounds what is broadcast.
    """
    spark = aligned.sparkSession
    folder = new_work_dir(spark, "alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    pairs = stored.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = F.max("count").over(Window.partitionBy("b"))
    counts = pairs.select("a", "b", "count", (F.col("count") == highest).alias("best"))
    found = stored.select("row", F.inline("links")).join(F.broadcast(counts), ["a", "b"])
    best = F.sum(F.when(F.col("best"), F.col("n")).otherwise(0))
    scores = found.groupBy("row").agg(F.sum("n").alias("n_links"), best.alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return stored.drop("links").join(scores, "row", "left").drop("row").na.fill(0, ["n_links", "n_best", "count_sum"])
