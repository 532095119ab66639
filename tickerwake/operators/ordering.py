"""Row positions in a total order, computed without funnelling rows through one task.

A global position needs the size of every earlier partition.  The rows are
range-partitioned and sorted, tagged with their partition and in-partition
index, and checkpointed so the partition boundaries stay fixed; a table with
one row per partition then gives the offsets.  That table is bounded by the
partition count, so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerwake.session import checkpoint_root

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _partitions(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row when all rows are sorted by ``order``."""
    checkpoint_root(df.sparkSession)
    # Rows equal in every sort key are interchangeable; a row id as the last key
    # lets range partitioning split even a huge group of copies across tasks.
    full = list(order) + [F.col("_tie").asc()]
    tagged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(_partitions(df), *full)
        .sortWithinPartitions(*full)
        .drop("_tie")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row holding one (partition, size) pair per partition; each partition's
    # offset is the sum of the sizes before it.
    listed = sizes.agg(F.array_sort(F.collect_list(F.struct("_part", "_size"))).alias("_parts"))
    offsets = listed.select(
        F.inline(
            F.transform(
                "_parts",
                lambda p, i: F.struct(
                    p["_part"].alias("_part"),
                    F.aggregate(F.slice("_parts", 1, i), F.lit(0).cast("long"), lambda acc, q: acc + q["_size"]).alias(
                        "_offset"
                    ),
                ),
            )
        )
    )
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_part", "_row", "_offset")
    )


def with_position_within(
    df: DataFrame, groups: list[str], order: list[Column], name: str = "pos"
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, by ``order``.

    Groups of any size spread over several tasks: positions come from the global
    order, less the position where the group starts.
    """
    full_order = [F.col(g).asc() for g in groups] + list(order)
    placed = with_position(df, full_order, "_global")
    keys = [f"_group{i}" for i in range(len(groups))]
    starts = placed.groupBy(*[F.col(g).alias(k) for g, k in zip(groups, keys)]).agg(
        F.min("_global").alias("_start")
    )
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, keys)]
    return (
        placed.join(starts, cond)
        .withColumn(name, F.col("_global") - F.col("_start") + 1)
        .drop("_global", "_start", *keys)
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key by ``order``; ties are left to Spark.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a key with many copies is cut down on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
