"""The source mix: targets, blocks, documents' parts, and the pipeline that uses it."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickerwake.llm import mixing

SCHEMA = "key long, source string, size long"


def poured(sizes: list[int], weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> list[float]:
    """Share out by weight, cap, and share what is left among the others, again and again."""
    targets, capped = [0.0] * len(sizes), set()
    while True:
        left = sum(sizes) - sum(most * sizes[i] for i in capped)
        free = {i: weights[i % len(weights)] for i in range(len(sizes)) if i not in capped}
        for i in range(len(sizes)):
            targets[i] = most * sizes[i] if i in capped else left * free[i] / sum(free.values())
        above = {i for i in free if targets[i] > most * sizes[i]}
        if not above:
            return targets
        capped |= above


def test_sources_meet_their_targets(spark):
    draw = random.Random(1)
    names = ["", "a", "b", "c", "é", "😀", None]  # by code point, null last
    scale = [3, 400, 5, 0, 60, 900, 40]
    rows = [(i, names[s], draw.randrange(2 * scale[s] + 1)) for i, s in enumerate(draw.choices(range(7), k=600))]
    rows += [(None, "a", 7), (1000, "b", None), (1001, "b", 0), (1001, "b", 0), (1002, "a", 50_000)]
    got = mixing.mix_sources(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", parts string"), block_words=16).collect()
    assert len(got) == len(rows)
    sizes = [sum(size or 0 for _, source, size in rows if source == name) for name in names]
    source_of = {key: source for key, source, _ in rows}
    for name, size, target in zip(names, sizes, poured(sizes), strict=True):
        own = [row for row in got if source_of[row.key] == name]
        assert all(row.source_size == size and row.target == pytest.approx(target) for row in own)
        assert sum(part.words for row in own for part in row.parts) == round(target)
    for row in got:
        taken = [(part["pass"], word) for part in row.parts for word in range(part.start, part.start + part.words)]
        assert len(taken) == len(set(taken)) <= 3 * row.size and all(word < row.size for _, word in taken)
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5), block_words=16).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 1025, 5000])
def test_slots_are_permuted(spark, size):
    places = spark.range(size).select(mixing._permuted(F.col("id"), F.lit(size), F.lit(9)).alias("place"))
    assert sorted(row.place for row in places.collect()) == list(range(size))


def test_taken_words_keep_their_white_space(spark):
    part = "struct<pass: int, start: long, words: long, shard: int>"
    rows = [(" a  b\nc d ", 4, [(0, 1, 2, 0)]), (" a  b\nc d ", 4, [(0, 0, 2, 0), (0, 2, 2, 0)]), ("a b c", 3, [(0, 0, 1, 0), (0, 2, 1, 0)])]
    frame = spark.createDataFrame(rows, f"text string, size long, parts array<{part}>")
    got = [row[0] for row in frame.select(mixing.take_words(F.col("text"), F.col("size"), F.col("parts"))).collect()]
    assert got == ["b\nc ", " a  b\nc d ", "a c"]


def test_short_texts_keep_their_language(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").limit(200)
    short = [(10**6 + i, text, "fr", "src0", None) for i, text in enumerate(["Êai ierenê, pas é.", "A.", "?!", "12", None])]
    kept = corpus_pipeline.keep_known_languages(spark, documents.unionByName(spark.createDataFrame(short, documents.schema)), sf001)
    assert {row.doc_id for row in kept.where("doc_id >= 1000000").collect()} == {10**6, 10**6 + 1}


def test_stages_work_on_what_is_left(spark, sf001, tmp_path):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").limit(300)
    text = "some odd words that stay as they are in this text"
    odd = [(10**6, None, None, None, None), (10**6 + 1, "", "en", "src0", 0), (None, text, "en", None, 5), (10**6 + 2, text, "en", None, 5)]
    odd += [odd[3]]
    documents = documents.unionByName(spark.createDataFrame(odd, documents.schema))
    documents = documents.withColumns({"key": F.lit("k"), "size": F.lit("s"), "parts": F.lit(1), "component": F.lit(2)})
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, documents, sf001)
        assert name == "tokens" or result.columns == documents.columns
        result.write.parquet(str(tmp_path / name))
        before, documents = documents, spark.read.parquet(str(tmp_path / name))
        if name == "near_duplicates":
            known = documents.where("doc_id is not null")
            assert known.count() == known.select("doc_id").distinct().count() < before.count()
    assert documents.count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, before.limit(0), sf001).count() == 0


def test_documents_with_missing_or_repeated_ids_are_mixed(spark, tmp_path):
    # Made-up documents.
    texts = {None: ["alpha beta gamma delta epsilon zeta", "one two three four five six"], 7: ["red green blue black white", "north south east west up"]}
    rows = [(key, text, "en", "s", len(text)) for key, own in texts.items() for text in own]
    frame = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(f"{tmp_path}/all")
    corpus_pipeline.keep_one_of_each(spark, spark.read.parquet(f"{tmp_path}/all"), "").write.parquet(f"{tmp_path}/kept")
    kept = spark.read.parquet(f"{tmp_path}/kept")
    assert sorted(row.text for row in kept.collect()) == sorted(row[1] for row in rows)
    assert sorted(row.text for row in corpus_pipeline.mix(spark, kept, "").collect()) == sorted(row[1] for row in rows)
