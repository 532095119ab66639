"""Mixing sources to target weights, block by block.

The words of each source form one long stream, cut into blocks of fixed length.
A source's share of the mix is a number of passes over its stream; the last pass
usually stops early.  In every pass a pseudorandom permutation maps slot numbers
to block numbers, so no shuffle or sort of the data is needed to draw blocks
without repetition, and each slot goes to an output shard by a draw of its own,
which gives every shard multinomial counts of the sources.  Documents and slots
meet by block number.  All of it is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerwake.session import checkpoint_root

WHITE_SPACE = r"\x20\x09-\x0D"
BLOCK_WORDS = 2048
SHARD_WORDS = 1 << 22
_BUCKET_ROWS = 10_000
_SLOTS_PER_TASK_ROW = 10_000
_WALKS = 32


def count_words(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``name, source, source_size, number, target`` for rows ``name, source, source_size``, one per source.

    Sources take the weights in turn by code point, null last, and share the sum
    of all sizes by weight.  No target exceeds ``most`` times its source's size:
    what is left over goes to the others by weight.  Sorted by how soon they
    reach that limit, the sources at it come first; the first source that stays
    below tells how many words a unit of weight gets.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(by_name)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn - 1) % len(weights) + 1)
    limited = sizes.select("*", turn.alias("number"), weight.alias("weight"), (most * F.col("source_size")).alias("limit"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    levels = limited.withColumn("level", left / F.sum("weight").over(onward))
    below = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))
    unit = F.max(below).over(everywhere)
    target = F.least(F.col("limit").cast("double"), F.coalesce(unit * F.col("weight"), F.col("limit").cast("double")))
    return levels.select("name", "source", "source_size", "number", target.alias("target"))


def _permuted(slot: Column, size: Column, seed: Column) -> Column:
    """The place of ``slot`` in a pseudorandom permutation of 0 to ``size`` - 1.

    A Feistel network permutes a grid barely larger than ``size``.  A number that
    lands outside is permuted again until it lands inside; fewer than sqrt(size)
    cells are outside, so 32 turns always suffice below a thousand blocks, and
    beyond that fail with a probability under 2^-150.
    """
    rows = F.ceil(F.sqrt(size)).cast("long")
    columns = F.ceil(size / rows).cast("long")

    def step(cell: Column) -> Column:
        row, column = F.floor(cell / columns), cell % columns
        for turn in range(2):
            row = F.pmod(row + F.pmod(F.xxhash64(column, seed, F.lit(2 * turn)), rows), rows)
            column = F.pmod(column + F.pmod(F.xxhash64(row, seed, F.lit(2 * turn + 1)), columns), columns)
        return row * columns + column

    walk = lambda cell, turn: F.when((turn > 0) & (cell < size), cell).otherwise(step(cell))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_WALKS)), slot, walk)


def draw_slots(targets: DataFrame, shards: int, block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """``name, pass, block, words, shard``: how many leading words of which block each slot of the mix takes.

    The slots of a source take its target, rounded to whole words.  The words
    after its last full block come at the end of every pass, and the last slot
    of all is cut to size.
    """
    full = F.floor(F.col("source_size") / block_words)
    takes = F.round("target").cast("long")
    passes = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((takes - 1) / F.col("source_size")))).alias("pass")
    each = targets.where(takes > 0).select("name", "number", "source_size", full.alias("full"), takes.alias("takes"), passes)
    left = F.least("source_size", F.col("takes") - F.col("pass") * F.col("source_size"))
    each = each.withColumn("left", left).withColumn("slots", F.ceil(F.col("left") / block_words))
    # A large source's slots are made by many tasks: first rows that stand for ten thousand each, then the slots.
    spans = each.withColumn("span", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / _SLOTS_PER_TASK_ROW))))
    first = F.col("span") * _SLOTS_PER_TASK_ROW
    slots = spans.repartition("number", "pass", "span").withColumn(
        "slot", F.explode(F.sequence(first, F.least(first + _SLOTS_PER_TASK_ROW, "slots") - 1))
    )
    key = F.xxhash64("number", "pass", F.lit(seed))
    block = F.when(F.col("slot") < F.col("full"), _permuted(F.col("slot"), F.col("full"), key)).otherwise(F.col("full"))
    words = F.least(F.lit(block_words), F.col("left") - F.col("slot") * block_words)
    shard = F.pmod(F.xxhash64("number", "pass", "slot", F.lit(seed + 1)), F.lit(shards))
    return slots.select("name", "pass", block.alias("block"), words.alias("words"), shard.alias("shard"))


def mix_sources(
    documents: DataFrame, shard_words: int = SHARD_WORDS, block_words: int = BLOCK_WORDS, weights: tuple[int, ...] = (5, 2, 1), most: int = 3
) -> DataFrame:
    """``key, size, source_size, target, parts`` for each row ``key, source, size``.

    ``parts`` lists what the mix takes of the document: ``pass, start, words,
    shard``, with word numbers from 0.  A pass takes a word at most once, and
    there are at most ``most`` passes.  There are as many shards as give each about
    ``shard_words`` words.  An empty document has no parts.  Repeated
    rows are documents of their own, and reruns draw the same mix.
    """
    checkpoint_root(documents.sparkSession)
    # Sizes come from the texts, which are read once for them.
    rows = documents.select("key", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")).checkpoint()
    n_rows, n_words = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets, shards = -(-n_rows // _BUCKET_ROWS) or 1, -(-n_words // shard_words) or 1
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = rows.withColumns({"name": name, "bucket": F.pmod(F.xxhash64("key", "size"), F.lit(buckets))})
    sums = rows.groupBy("name", "bucket").agg(F.first("source").alias("source"), F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    sizes = sums.groupBy("name").agg(F.first("source").alias("source"), F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sizes, weights, most)
    starts = starts.join(targets.drop("source"), "name").select("name", "bucket", "bucket_start", "source_size", "target")

    # Each document's place in its source's stream.
    in_bucket = Window.partitionBy("name", "bucket").orderBy("key", "size")
    running = F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.drop("source").join(starts, ["name", "bucket"]).withColumns(
        {"row": F.row_number().over(in_bucket), "from": F.col("bucket_start") + running - F.col("size")}
    )
    blocks = F.sequence(F.floor(F.col("from") / block_words), F.floor((F.col("from") + F.col("size") - 1) / block_words))
    pieces = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, blocks)))
    met = pieces.join(draw_slots(targets, shards, block_words), ["name", "block"], "left")
    block_start = F.col("block") * block_words
    start = F.greatest("from", block_start)
    words = F.least(F.col("from") + F.col("size"), block_start + F.col("words")) - start
    part = F.struct("pass", (start - F.col("from")).alias("start"), words.alias("words"), "shard")
    return (
        met.groupBy("name", "bucket", "row", "key", "size", "source_size", "target")
        .agg(F.array_sort(F.collect_list(F.when(F.col("pass").isNotNull() & (words > 0), part))).alias("parts"))
        .select("key", "size", "source_size", "target", "parts")
    )


def take_words(text: Column, size: Column, parts: Column) -> Column:
    """The text of consecutive ``parts`` (``start, words``) of a text of ``size`` words; the whole text if they cover it."""
    taken = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total + part["words"])
    trimmed = F.regexp_replace(text, f"^[{WHITE_SPACE}]+", "")
    words = F.split(trimmed, f"(?<=[{WHITE_SPACE}])(?=[^{WHITE_SPACE}])")
    cut = F.flatten(F.transform(parts, lambda part: F.slice(words, (part["start"] + 1).cast("int"), part["words"].cast("int"))))
    return F.when(taken == size, text).otherwise(F.array_join(cut, ""))
