"""URL filtering by a sort-merge range join.

A host written backwards, as in ``org.example.blog.``, starts with the key of
every domain it belongs to, so a rule for a domain covers one interval of the
sorted keys.  URLs and rules are dealt to tasks by ranges of keys, sorted
together and swept once, with a stack of the rules whose interval is open.
"""

from __future__ import annotations

import bisect
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerwake.llm.batches import batched_udf

_SAMPLED_PER_TASK = 20
_HIGHEST = chr(0x10FFFF)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def _backwards(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``key, host, path, rule, verdict`` for each row ``key, url``.

    ``rules`` has rows ``host, path, verdict``.  A rule fits a URL whose host is
    the rule's or ends with a dot and the rule's, and whose path starts with the
    rule's.  The rule with the longest host and path together wins; of equally
    long ones the longer host, then ``block``.  Where none fits, ``rule`` is null
    and the verdict is ``otherwise``.  A null URL has an empty host and path.
    """
    spark = urls.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = urls.select("key", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # The path and a hash of the key keep a host with very many URLs from being one indivisible key.
    spread = F.concat(_backwards(F.col("host")), F.lit("\0"), "path", F.lit("\0"), F.hex(F.xxhash64("key")))
    keyed = named.withColumn("place", spread)
    share = min(1.0, tasks * _SAMPLED_PER_TASK / max(keyed.count(), 1))
    sampled = sorted(row.place for row in keyed.select("place").sample(share, seed=1).collect())
    bounds = sampled[_SAMPLED_PER_TASK::_SAMPLED_PER_TASK]

    @batched_udf("int")
    def range_of(places: pd.Series) -> pd.Series:
        return pd.Series([bisect.bisect_right(bounds, place) for place in places], dtype=np.int32)

    by_host = rules.groupBy("host").agg(F.array_sort(F.collect_set(F.struct("path", "verdict"))).alias("paths"))
    opening = by_host.withColumn("place", _backwards(F.col("host")))
    last = range_of(F.concat("place", F.lit(_HIGHEST)))
    opening = opening.withColumn("range", F.explode(F.sequence(range_of("place"), last)))
    together = keyed.withColumn("range", range_of("place")).unionByName(opening, allowMissingColumns=True)
    swept = together.repartition(tasks, "range").sortWithinPartitions("range", "place")

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active, current = [], None
        for batch in batches:
            urls_at, chosen = [], []
            columns = (batch.column(name).to_pylist() for name in ("range", "place", "host", "path", "paths"))
            for i, (part, place, host, path, paths) in enumerate(zip(*columns, strict=True)):
                if part != current:
                    active, current = [], part
                while active and not place.startswith(active[-1][0]):
                    active.pop()
                if paths is None:
                    urls_at.append(i)
                    chosen.append(_longest(active, path))
                else:
                    verdicts = {row["path"]: row["verdict"] for row in paths}  # "block" comes later and stays
                    active.append((place, host, verdicts, sorted({len(x) for x in verdicts}, reverse=True)))
            judged = batch.take(pa.array(urls_at, pa.int64())).select(["key", "host", "path"])
            rule, verdict = zip(*chosen, strict=True) if chosen else ((), ())
            out = [*judged.columns, pa.array(rule, pa.string()), pa.array([x or otherwise for x in verdict], pa.string())]
            yield pa.RecordBatch.from_arrays(out, names=["key", "host", "path", "rule", "verdict"])

    kind = dict(urls.dtypes)["key"]
    return swept.mapInArrow(sweep, f"key {kind}, host string, path string, rule string, verdict string")


def _longest(active: list[tuple], path: str) -> tuple[str | None, str | None]:
    """The longest rule on the stack that fits the path, and its verdict."""
    best, size = (None, None), -1
    for _, host, verdicts, lengths in reversed(active):  # longer hosts first
        for length in lengths:
            if len(host) + length <= size:
                break
            if length <= len(path) and path[:length] in verdicts:
                best, size = (host + path[:length], verdicts[path[:length]]), len(host) + length
                break
    return best
