"""One query per operator over the tables ``documents``, ``labels``, ``embeddings`` and ``pages`` of a data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerwake.llm import byte_bpe, language_id, licences, quality, simhash
from tickerwake.llm.embedding_dedup import similar_vectors
from tickerwake.llm.html_text import main_text
from tickerwake.llm.mixing import count_words, mix_sources
from tickerwake.llm.packing import cut_texts, pack
from tickerwake.llm.token_alignment import align_texts, count_links
from tickerwake.llm.url_rules import judge_urls
from tickerwake.llm.vector_search import nearest_vectors
from tickerwake.llm.whitening import whiten
from tickerwake.sources.tables import table_path

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
LEAST_QUALITY = 0.3
SHINGLE, MOST_BITS = 4, 4
LEAST_COSINE = 0.9
SEQUENCE = 2048
COMPONENTS = 16
NEIGHBOURS, EVERY_QUERY = 20, 20
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(key: str, folds: int) -> Column:
    """A row's fold, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, data_dir, "pages").select(F.col("page_id").alias("key"), "url", "html")
    return main_text(pages).select(F.col("key").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_prototypes(documents: DataFrame) -> dict:
    """Prototypes from the documents that are not held out."""
    learned = documents.where(fold("doc_id", LANGUAGE_FOLDS) != LANGUAGE_HELD_OUT)
    return language_id.learn_prototypes(learned.select(F.col("doc_id").alias("key"), "text", "lang"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read(spark, data_dir, "documents")
    found = language_id.language(F.col("text"), language_prototypes(documents))
    held_out = fold("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    judged = documents.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.AttentionModel:
    """A model fitted to the labelled documents that are not held out."""
    known = labels.where(fold("doc_id", QUALITY_FOLDS) != QUALITY_HELD_OUT).select("doc_id", F.col("quality").alias("label"))
    labelled = documents.select("doc_id", "text").join(known.dropDuplicates(["doc_id"]), "doc_id")
    return quality.learn_quality(labelled.select(F.col("doc_id").alias("key"), "text", "label"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    documents = read(spark, data_dir, "documents")
    model = quality_model(documents, read(spark, data_dir, "labels"))
    held_out = fold("doc_id", QUALITY_FOLDS) == QUALITY_HELD_OUT
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in a document, with its similarity to the known wording."""
    documents = read(spark, data_dir, "documents").select(F.col("doc_id").alias("key"), "text")
    return licences.find_licences(documents, licences.notice_templates(spark)).withColumnRenamed("key", "doc_id")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its group."""
    vectors = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    grouped = similar_vectors(vectors, LEAST_COSINE)
    kept = (F.col("id") == F.col("component")).alias("kept")
    return grouped.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), kept)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of its near-duplicates."""
    prints = simhash.fingerprint(F.col("text"), SHINGLE)
    documents = read(spark, data_dir, "documents").select(F.col("doc_id").alias("key"), prints.alias("fingerprint"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    grouped = simhash.near_duplicates(documents, MOST_BITS)
    return grouped.select(F.col("key").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from every document."""
    documents = read(spark, data_dir, "documents").select(F.col("doc_id").alias("key"), "source", count_words(F.col("text")).alias("size"))
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + part["words"])
    return mix_sources(documents).select(F.col("key").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed."""
    urls = read(spark, data_dir, "pages").select(F.col("page_id").alias("key"), "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(urls, rules).withColumnRenamed("key", "page_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return token_digests(read(spark, data_dir, "documents"))


def token_digests(documents: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for each row ``doc_id, text``."""
    coded = documents.select("doc_id", byte_bpe.encode_and_decode(F.col("text"), byte_bpe.read_ranks()).alias("coded"))
    n_tokens = (F.length("coded.ids") / 4).cast("long").alias("n_tokens")
    digests = [F.sha2(f"coded.{name}", 256).alias(alias) for name, alias in (("ids", "ids_sha256"), ("octets", "decoded_sha256"))]
    return coded.select("doc_id", n_tokens, *digests)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    vectors = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_vectors(vectors.where(F.col("id") % EVERY_QUERY == 0), vectors, NEIGHBOURS)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokens of every document line up, with a digest of the groups."""
    documents = read(spark, data_dir, "documents").select(F.col("doc_id").alias("key"), "text")
    aligned = align_texts(documents, read_tokenizer("byte_bpe_50k.json"), read_tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counted = count_links(aligned.select("key", "n_a", "n_b", "n_groups", "links", digest))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return counted.select(F.col("key").alias("doc_id"), *names)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in as few sequences as possible, with a checksum of their ids."""
    documents = read(spark, data_dir, "documents").select(F.col("doc_id").alias("key"), "text")
    pieces = cut_texts(documents, read_tokenizer("word_bpe_49k.json"), SEQUENCE)
    summed = pieces.select(F.col("key").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(summed, SEQUENCE)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first components of every embedding, whitened."""
    vectors = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whiten(vectors, COMPONENTS).withColumnRenamed("id", "vec_id")
