"""Near-duplicate texts by SimHash fingerprints, found with covering bit masks.

A fingerprint bit is the majority of that bit over the hashes of the text's
shingles.  Two fingerprints at most r bits apart must agree on all bits of one
of 2^(r+1) - 1 masks: every bit position has a code of r + 1 bits, a mask holds
the positions whose code has an odd overlap with the mask's own number, and for
any r positions some number overlaps evenly with all their codes.  So comparing
only texts that agree under a mask misses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerwake.llm.batches import batched_udf
from tickerwake.llm.links import LeastMembers
from tickerwake.operators.graph import connected_components
from tickerwake.session import checkpoint_root

BITS = 64
TILE = 2048  # fingerprints of one bucket that are compared with as many others at once
_HASHED = 1 << 16  # shingles whose bits are counted at once
_HELD_LINKS = 1 << 20


def text_fingerprint(text: str | None, shingle: int = 4) -> int:
    """The signed 64-bit fingerprint of a text.

    A-Z are lower-cased, words are parted by ASCII white space, and a shingle is
    ``shingle`` words joined by spaces, counted as often as it occurs.  A text
    with fewer words is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    total = max(len(words) - shingle + 1, min(len(words), 1))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, total, _HASHED):
        size = min(_HASHED, total - at)
        hashes = (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(at, at + size))
        octets = np.fromiter(hashes, "<u8", size).view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """``text_fingerprint`` of a column."""

    @batched_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text, shingle) for text in texts], dtype="int64")

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks of which one leaves out any given ``radius`` bit positions."""
    numbers = 2 ** (radius + 1)
    codes = np.random.default_rng(3).permutation(np.arange(BITS) % (numbers - 1) + 1)
    masks = []
    for number in range(1, numbers):
        odd = np.array([(int(code) & number).bit_count() % 2 for code in codes], np.uint8)
        masks.append(int(np.packbits(odd, bitorder="little").view("<i8")[0]))
    return masks


def near_duplicates(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """``key, fingerprint, component`` for rows ``key, fingerprint``.

    Rows are linked when their fingerprints differ in at most ``max_distance``
    bits; ``component`` is the least key reachable by links.  Rows with a null
    key or fingerprint are left out, and repeated rows stay repeated.

    Equal fingerprints are first folded into one.  Buckets of fingerprints that
    agree under a mask are cut into tiles of bounded size, every pair of tiles
    is compared in a task of its own, and a task returns at most one link per
    fingerprint instead of all pairs.
    """
    checkpoint_root(fingerprints.sparkSession)
    rows = fingerprints.select("key", "fingerprint").dropna().checkpoint()
    classes = rows.groupBy("fingerprint").agg(F.min("key").alias("node")).checkpoint()
    masked = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in covering_masks(max_distance)))
    keyed = classes.select("node", "fingerprint", F.posexplode(masked).alias("mask", "bucket"))
    crowded = keyed.groupBy("mask", "bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / TILE).cast("long")
    own, other = F.col("own"), F.col("other")
    tiles = (
        keyed.join(crowded, ["mask", "bucket"])
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select(F.xxhash64("mask", "bucket", F.least(own, other), F.greatest(own, other)).alias("tile"), "node", "fingerprint")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame()
        for batch in batches:
            held = pd.concat([kept, batch])
            whole = (held["tile"] != held["tile"].iloc[-1]).to_numpy()  # the last tile may go on in the next batch
            kept = held[~whole]
            yield _links(held[whole], max_distance)
        yield _links(kept, max_distance)

    links = tiles.repartition("tile").sortWithinPartitions("tile").mapInPandas(compare, "a long, b long")
    joined = connected_components(links)
    named = classes.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return rows.join(named, "fingerprint").select("key", "fingerprint", "component")


def _links(rows: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    """Links ``a, b`` that join all rows of a tile within the distance; rows come sorted by tile."""
    if rows.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    tile, prints = rows["tile"].to_numpy(), rows["fingerprint"].to_numpy("int64").view(np.uint64)
    nodes, place = np.unique(rows["node"].to_numpy(), return_inverse=True)
    groups = LeastMembers(len(nodes))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    at, step = np.arange(len(tile)), 0
    while True:  # each row with the one that stands 1, 2, 3... places further in its tile
        step += 1
        at = at[: np.searchsorted(at, len(tile) - step)]
        at = at[tile[at] == tile[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_distance]
        found.append((place[near], place[near + step]))
        if not len(at) or sum(len(a) for a, _ in found) > _HELD_LINKS or len(found) == 64:
            groups.link(*(np.concatenate(side) for side in zip(*found, strict=True)))
            found = []
        if not len(at):
            break
    least = groups.least
    apart = least != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[apart], "b": nodes[least[apart]]})
