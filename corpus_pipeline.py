"""From raw documents to tokens: the stages of a training corpus, each applied to what the one before kept.

Documents of low quality and those without a recognisable language go, one
document of every group of near-duplicates stays, sources are mixed to their
target weights, and the mix is encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerwake.llm import language_id, mixing, quality, simhash
from tickerwake.llm.queries import (
    LEAST_QUALITY,
    MOST_BITS,
    SHINGLE,
    language_prototypes,
    quality_model,
    read,
    token_digests,
)
from tickerwake.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score at least as high as ``LEAST_QUALITY``."""
    model = quality_model(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality.quality(F.col("text"), model) >= LEAST_QUALITY)


# Held-out documents with many letters have a cosine of at least 0.27 with their language, texts in other languages at most 0.17.
MANY_LETTERS, LEAST_LIKENESS = 500, 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, but for long ones in a language that no labelled document has.

    A short text may resemble its language little, so it always stays.  Without
    any labelled document, every text with a letter does.
    """
    prototypes = language_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.language(F.col("text"), prototypes)
    few_letters = F.length(F.regexp_replace("text", r"\P{L}", "")) < MANY_LETTERS
    return docs.where((found["lang"] != language_id.UNDETERMINED) & ((found["score"] >= LEAST_LIKENESS) | few_letters))


def row_key(docs: DataFrame) -> Column:
    """A key that documents share only if both id and text are equal; the id alone may be missing or repeated."""
    return F.xxhash64(docs["doc_id"], docs["doc_id"].isNull(), docs["text"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of every group of near-duplicates; one without an id only if none has one."""
    prints = docs.select(row_key(docs).alias("key"), simhash.fingerprint(F.col("text"), SHINGLE).alias("fingerprint"))
    grouped = simhash.near_duplicates(prints, MOST_BITS)
    ids = docs.select(row_key(docs).alias("key"), "doc_id").join(grouped.select("key", "component").distinct(), "key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "key"))
    kept = ids.groupBy("component").agg(first.alias("first")).select("first.key")
    return docs.join(kept, row_key(docs) == kept["key"], "left_semi").dropDuplicates(["doc_id", "text"])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What the mix takes of each document: one row for every pass that takes words of it.

    A pass that takes all words has the whole text.  Documents without words are
    not mixed.
    """
    sized = docs.select(row_key(docs).alias("key"), "source", mixing.count_words(F.col("text")).alias("size"))
    parts = mixing.mix_sources(sized).select("key", "size", F.explode("parts").alias("part"))
    passes = parts.groupBy("key", "size", "part.pass").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    taken = docs.join(passes, row_key(docs) == passes["key"])
    text = mixing.take_words(docs["text"], passes["size"], passes["parts"])
    changed = {"text": text.alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return taken.select([changed.get(name, docs[name]) for name in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The number and digest of each text's token ids, and the digest of what they decode to."""
    return token_digests(docs)


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
