"""Language, quality, fingerprints, tokens and licences of texts, regular and odd ones."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from tickerwake.llm import byte_bpe, language_id, licences, quality, simhash

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = {"en": "the cat sat on that mat with them", "de": "der hund liegt nicht auf dem weichen kissen", "fr": "le chat est sur la chaise avec eux"}


def sentences(lang: str, seed: int, n: int = 30) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=n))


def test_languages_of_held_out_texts(spark):
    rows = [(i, sentences(lang, i), lang) for i, lang in enumerate(list(WORDS) * 20)]
    odd = [(900, None, "en"), (901, "12 !?", "de"), (902, sentences("en", 1), None), (903, "", "fr")]
    known = spark.createDataFrame(rows + odd, "key long, text string, lang string")
    prototypes = language_id.learn_prototypes(known)
    assert sorted(prototypes) == sorted(WORDS)
    new = [(lang, sentences(lang, 1000 + i)) for i, lang in enumerate(WORDS)] + [("und", None), ("und", ""), ("und", "42 ?")]
    new += [("fr", sentences("fr", 5, 100_000))]
    frame = spark.createDataFrame(new, "lang string, text string")
    got = frame.select("lang", language_id.language(F.col("text"), prototypes).alias("found")).collect()
    assert all(row.lang == row.found.lang and 0 <= row.found.score <= 1 for row in got)


def test_without_labelled_texts_no_language_is_determined(spark):
    nothing = spark.createDataFrame([], "key long, text string, lang string")
    prototypes = language_id.learn_prototypes(nothing)
    row = spark.createDataFrame([("some words",)], "text string").select(language_id.language(F.col("text"), prototypes).alias("x")).first()
    assert prototypes == {} and row.x.lang == "und"


def test_quality_learns_from_whole_texts_which_passages_are_bad(spark):
    good = [(i, sentences("en", i, 200), 1) for i in range(60)]
    # Made-up junk after a good beginning: only the label of the whole text says that something is wrong.
    bad = [(100 + i, sentences("en", i, 150) + " $$$ !!! ###" * 60, 0) for i in range(60)]
    odd = [(300, None, 1), (301, "", None)]
    model = quality.learn_quality(spark.createDataFrame(good + bad + odd, "key long, text string, label int"))
    new = [(1, sentences("en", 999, 300)), (0, sentences("en", 998, 300) + " $$$ !!! ###" * 80), (None, None), (None, "")]
    got = spark.createDataFrame(new, "label int, text string").select("label", quality.quality(F.col("text"), model).alias("p")).collect()
    assert got[0].p > 0.7 and got[1].p < 0.3 and got[2].p == got[3].p and all(0 <= row.p <= 1 for row in got)


def test_quality_slopes_agree_with_differences():
    draw = np.random.default_rng(0)
    rows, starts, labels = draw.normal(size=(9, quality.FEATURES)), np.array([0, 2, 6]), np.array([0.0, 1.0, 1.0])
    model = quality.AttentionModel()

    def loss() -> float:
        p = model._forward(rows, starts)[6]
        decay = sum((v**2).sum() for v in model.w.values()) * 1e-4 / 2
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)) + decay

    for name, slope in model._slopes(rows, starts, labels).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        model.w[name][at] += 1e-6
        more = loss()
        model.w[name][at] -= 2e-6
        assert slope[at] == pytest.approx((more - loss()) / 2e-6, rel=1e-3, abs=1e-7)
        model.w[name][at] += 1e-6


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparing_all_pairs(spark):
    draw = random.Random(4)
    centres = [draw.getrandbits(64) for _ in range(30)]
    prints = [c ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(7))) for c in centres for _ in range(12)] + [0, 0, 3]
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    frame = spark.createDataFrame([*signed, (None, 5), (7000, None), signed[0]], "key long, fingerprint long")
    component = list(range(len(prints)))
    for _ in prints:
        before = list(component)
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
        if component == before:
            break
    got = simhash.near_duplicates(frame, 4).collect()
    assert sorted((row.key, row.component) for row in got) == sorted([*enumerate(component), (0, 0)])


def test_large_buckets_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 5)
    chain = [(i, (1 << i) - 1) for i in range(60)]  # each one bit from the next
    got = simhash.near_duplicates(spark.createDataFrame(chain, "key long, fingerprint long"), 1)
    assert {row.component for row in got.collect()} == {0}


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_some_mask_leaves_out_any_few_positions(radius):
    masks = [mask & (1 << 64) - 1 for mask in simhash.covering_masks(radius)]
    draw = random.Random(radius)
    for _ in range(3000):
        differing = sum(1 << bit for bit in draw.sample(range(64), radius))
        assert any(mask & differing == 0 for mask in masks)


def test_fingerprints_follow_the_definition():
    texts = [None, "", " \t\n", "One", "A b C", "a b c d e É é", "x y " * 40_000, "non breaking space stays in words here"]
    for text in texts:
        assert simhash.text_fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)
    assert simhash.text_fingerprint("ONE two Three four") == simhash.text_fingerprint("one\ttwo  three\nfour ")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])


def test_tokens_equal_those_of_the_split_pattern(spark, ranks):
    own = byte_bpe.Tokenizer(ranks)
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=own.ranks, special_tokens={})
    draw, letters = random.Random(2), list("  \n\t'''sstrevelmdLl1²!?é漢  　😀\r")
    texts = ["".join(draw.choices(letters, k=draw.randrange(40))) for _ in range(5000)]
    texts += ["", " ", "a" * 3000, "'" * 2000, "<|endoftext|>", "we'll they're 'tis", "word " * 60_000]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert own.decode(ids, own.offsets(ids)) == text.encode()

    frame = spark.createDataFrame([("it's",), (None,), ("",)], "text string").select(byte_bpe.encode(F.col("text"), ranks).alias("t"))
    got = frame.select("t.ids", byte_bpe.decode(F.col("t"), ranks).alias("octets")).collect()
    assert [bytes(row.octets) for row in got] == [b"it's", b"", b""] and len(got[0].ids) == 8 and not got[1].ids


def test_offsets_decode_a_part_of_a_text(ranks):
    own = byte_bpe.Tokenizer(ranks)
    [ids] = own.encode(["some words here"])
    offsets = own.offsets(ids)
    assert own.decode(ids[4:8], offsets[4:8]) == b" words"


def test_licence_notices_by_line_and_paragraph(spark):
    texts = [
        (1, "Some prose.\nReleased under the MIT Licence, with changes.\nReleased under the MIT License."),
        (2, "Intro\n\nThis work is licensed under the\nGNU General Public License, version 3.\n\nMore"),
        (3, "The MIT campus is large.\n" + "released under the mit license " * 50),
        (4, None),
        (5, ""),
        (1, "Released under the MIT License."),
    ]
    found = licences.find_licences(spark.createDataFrame(texts, "key long, text string"), licences.notice_templates(spark))
    got = sorted((row.key, row.licence, round(row.similarity, 2)) for row in found.collect())
    assert got == [(1, "MIT", 1.0), (2, "GPL-3.0", 1.0), (3, "MIT", 1.0)]


def test_licence_notices_inside_longer_passages(spark):
    # Made-up notices.
    texts = [
        (1, "Copyright 2021 Jane Doe. All rights reserved. Released under the MIT License."),
        (2, "Released under the MIT License. Released under the MIT License."),
        (3, "Before. One two three\n\nfour five İ six.\n\nSeven eight after"),
        (4, "Some code, under the MIT\nLicense or not, " + "and so on " * 50 + "\nUnder the MIT License.\nMore"),
        (5, "The MIT released a license under the sun"),
    ]
    templates = licences.notice_templates(spark).union(spark.createDataFrame([("L", "one two three\n\nfour five i\u0307 six\n\nseven eight")]))
    found = licences.find_licences(spark.createDataFrame(texts, "key long, text string"), templates).collect()
    assert sorted((row.key, row.licence, round(row.similarity, 2), row.passage) for row in found) == [
        (1, "MIT", 1.0, "Released under the MIT License."),
        (2, "MIT", 1.0, "Released under the MIT License."),
        (3, "L", 1.0, "One two three\n\nfour five İ six.\n\nSeven eight"),
        (4, "MIT", 0.86, "Under the MIT License."),
    ]


def test_size_bounds_lose_no_licence(spark):
    words = [f"w{i}" for i in range(12)]
    passages = [" ".join(words[a:b]) for a in range(12) for b in range(a + 1, 13)]
    frame = spark.createDataFrame(list(enumerate(passages)), "key long, text string")
    templates = spark.createDataFrame([("L", " ".join(words[2:9]))], "licence string, notice string")
    got = {row.key for row in licences.find_licences(frame, templates, 0.7).collect()}
    pairs = lambda text: set(zip(text.split(), text.split()[1:], strict=False))
    own = pairs(" ".join(words[2:9]))
    assert got == {i for i, p in enumerate(passages) if pairs(p) and 2 * len(own & pairs(p)) / (len(own) + len(pairs(p))) >= 0.7}


def test_passages_exactly_on_the_threshold_are_found(spark):
    word = lambda size, i: f"t{size}w{i}"
    notice = lambda size: [word(size, i) for i in range(size + 1)]
    # Two thirds of a template's bigrams alone have a coefficient of 0.8.
    cut = {size: " ".join(notice(size)[: size * 2 // 3 + 1]) for size in (3, 6, 9, 12, 15, 18)}
    templates = spark.createDataFrame([(f"L{size}", " ".join(notice(size))) for size in cut], "licence string, notice string")
    frame = spark.createDataFrame(list(cut.items()), "key long, text string")
    found = licences.find_licences(frame, templates, 0.8).collect()
    assert sorted((row.key, row.licence, row.similarity) for row in found) == [(size, f"L{size}", 0.8) for size in cut]
    longer = spark.createDataFrame([(1, "It is released under the MIT License.")], "key long, text string")
    assert [row.licence for row in licences.find_licences(longer, licences.notice_templates(spark), 0.8).collect()] == ["MIT"]


def test_whole_licences_and_file_headers_are_found(spark):
    folder = Path(licences.__file__).with_name("licence_texts")
    whole = {path.stem: path.read_text("utf-8") for path in folder.glob("*.txt")}
    # Made-up files around the licences.
    texts = [(name, f"Notes\n\nCopyright (c) 2020 Jane Doe\n\n{text}\n\nThe end of the file") for name, text in whole.items()]
    short = "MIT License\n\nPermission is hereby granted, free of charge, " + whole["MIT"].split("free of charge,")[1]
    headers = [(f"header {i} {name}", "# " + text.replace(". ", ".\n# ") + "\nimport os") for i, (name, text) in enumerate(licences.FILE_HEADERS)]
    frame = spark.createDataFrame([*texts, ("plain MIT", short), *headers], "key string, text string")
    found = licences.find_licences(frame, licences.notice_templates(spark)).collect()
    assert sorted((row.key, row.licence) for row in found) == sorted((key, key.split()[-1]) for key, _ in [*texts, ("plain MIT", ""), *headers])
