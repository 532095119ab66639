"""Connected components, and the groups of tickers named in the same posts.

A post naming k tickers links each of them to its least ticker (k - 1 links, a
star), which connects the same tickers as linking every pair would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerwake.functions.symbols import clean_tickers
from tickerwake.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of the undirected links ``a, b``: the least node reachable.

    Only nodes that have a link to another node are returned; links with a null
    end and self links count for nothing.  Each round lets every link jump over
    its smaller end to that end's least neighbour, and then ties all smaller
    neighbours of a node to the least of them.  That keeps components intact,
    roughly halves the distance to their least node, and ends when every node
    points straight at it.  A round groups and joins links by node, so a hot
    node's links are pre-aggregated or split and never gathered in one task.
    """
    checkpoint_root(links.sparkSession)
    current = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    seen = _fingerprint(current)
    while True:
        current = _tie_to_least(_jump(current)).checkpoint()
        now = _fingerprint(current)
        if now == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _jump(links: DataFrame) -> DataFrame:
    """Each link ``a > b`` becomes ``a`` and the least neighbour of ``b``, if that is smaller."""
    onward = _least_neighbour(links).withColumnRenamed("a", "b")
    return links.join(onward, "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct()


def _tie_to_least(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the least of these neighbours."""
    least = _least_neighbour(links)
    others = links.join(least, "a").where(F.col("b") != F.col("least"))
    return (
        others.select(F.col("b").alias("a"), F.col("least").alias("b"))
        .unionByName(least.select("a", F.col("least").alias("b")))
        .distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and hash sum: equal for equal sets of links."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())


def comention_links(posts: DataFrame) -> DataFrame:
    """``a, b``: each ticker of a post id beside the least ticker of that post."""
    per_row = posts.select("id", F.explode(clean_tickers("entities")).alias("a")).distinct()
    per_post = per_row.groupBy("id").agg(F.min("a").alias("b"))
    return per_row.join(per_post, "id").select("a", "b").distinct()


def ticker_components(posts: DataFrame) -> DataFrame:
    """``ticker, component, component_size``: component is the least ticker reachable."""
    tickers = posts.select(F.explode(clean_tickers("entities")).alias("ticker")).distinct()
    linked = connected_components(comention_links(posts)).withColumnRenamed("node", "ticker")
    labels = tickers.join(linked, "ticker", "left").select(
        "ticker", F.coalesce("component", "ticker").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("ticker", "component", "component_size")
