"""Token alignment, packing and whitening against plain definitions, with odd rows."""

import bisect
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerwake.llm import queries, vector_search
from tickerwake.llm.characteristic import join_remainders, largest_roots, polynomial_modulo, primes_below
from tickerwake.llm.packing import cut_texts, pack, plan_sequences, word_encoder
from tickerwake.llm.token_alignment import align_texts, common_ends, count_links
from tickerwake.llm.whitening import whiten

TEXTS = [
    "The quick brown fox's 12,345 jumps.", "two  spaces and   three", "line\nbreaks \n\n  and\ttabs ", " leading", "trailing ", " ", "\n", "naïve Straße 東京 🎉",
    "<|endoftext|> and <s> are text", "a piece▁mark", "A" * 700, "word " * 900, "don't we'll x'", " no-break　wide", "é combining", "", None,
    "word " * 900, "\x1c\x1d odd \x00 zero",
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, text, "x", 0) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0]], "key long, text string, piece string, a int").repartition(3)


@pytest.fixture(scope="module")
def files():
    return {name: queries.read_tokenizer(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json")}


def expected_links(files):
    """Per text the groups and links, by looking every end up in a dictionary."""
    a, b = Tokenizer.from_str(files["byte_bpe_50k.json"].decode()), sentencepiece.SentencePieceProcessor(model_proto=files["piece_bpe_32k.model"])
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    octets = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(sorted(set(range(256)) - set(plain)))}
    for text in TEXTS:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ((), ())
        spelled = [bytes(octets[c] for c in a.id_to_token(i)) for i in ids[0]], [
            bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]
        ]
        if not text or any(b"".join(tokens) != (" " + text).encode() for tokens in spelled):
            yield 0, 0, "", []
            continue
        ends = {int(end): i for i, end in enumerate(np.cumsum([len(token) for token in spelled[0]]))}
        groups, links, last = [], [], (0, 0)
        for j, end in enumerate(np.cumsum([len(token) for token in spelled[1]])):
            if (i := ends.get(int(end))) is not None:
                groups.append("|".join(",".join(map(str, side)) for side in (ids[0][last[0] : i + 1], ids[1][last[1] : j + 1])))
                links.append((ids[0][i], ids[1][j]))
                last = i + 1, j + 1
        yield len(ids[0]), len(ids[1]), ";".join(groups), links


def test_alignment(spark, texts, files):
    expected = [*expected_links(files), next(expected_links(files))]
    counts = Counter(link for *_, links in expected for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    aligned = align_texts(texts, files["byte_bpe_50k.json"], files["piece_bpe_32k.model"])
    got = sorted(tuple(row[c] for c in ("key", "n_a", "n_b", "groups", "n_groups", "n_links", "n_best", "count_sum")) for row in count_links(aligned).collect())
    assert got == sorted(
        (i % len(TEXTS), n_a, n_b, groups, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for i, (n_a, n_b, groups, links) in enumerate(expected)
    )
    assert sum(row[1] > 0 for row in got) > 12
    assert count_links(align_texts(texts.limit(0), files["byte_bpe_50k.json"], files["piece_bpe_32k.model"])).count() == 0


def test_common_ends_by_galloping():
    draw = np.random.default_rng(3)
    for sizes in [(0, 5), (1, 1), (3, 4000), (900, 1000), (4000, 50)]:
        a, b = (np.unique(draw.integers(0, 5000, n)) for n in sizes)
        _, *expected = np.intersect1d(a, b, return_indices=True)
        assert all(np.array_equal(x, y) for x, y in zip(common_ends(a, b), expected, strict=True))


@pytest.mark.parametrize("capacity", [16, 2048])
def test_cutting_and_packing(texts, files, capacity):
    own = Tokenizer.from_str(files["word_bpe_49k.json"].decode())
    expected = Counter()
    for key, text in [*enumerate(TEXTS), (0, TEXTS[0])]:
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), capacity):
            expected[key, at // capacity, at, len(ids[at : at + capacity]), zlib.crc32(np.array(ids[at : at + capacity], "<u4").tobytes())] += 1
    pieces = cut_texts(texts, files["word_bpe_49k.json"], capacity).select("key", "piece", "start", "length", F.crc32("ids"))
    packed = pack(pieces, capacity).collect()
    assert Counter(tuple(row)[:5] for row in packed) == expected
    check_sequences(packed, capacity)
    assert pack(pieces.limit(0), capacity).count() == 0


def test_words_are_encoded_as_by_the_whole_tokenizer(files):
    own, encode = Tokenizer.from_str(files["word_bpe_49k.json"].decode()), word_encoder(files["word_bpe_49k.json"])
    latin = [word for c in map(chr, range(0x21, 0x250)) for word in (c, f"a{c}b", f"A'S{c}1", f"{c}'T9{c}{c}")]
    for word in [*latin, "", "x<|endoftext|>y", "<|ENDOFTEXT|>", "we'd've", "ΣΑΣ", "e\u0301a", "a\x85b", "\x1c", "東京"]:
        assert np.frombuffer(encode(word), "<u4").tolist() == own.encode(word, add_special_tokens=False).ids, word


def check_sequences(packed, capacity):
    """Every sequence is filled from 0 without gaps and overlaps; returns their number."""
    filled = defaultdict(int)
    for row in sorted(packed, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= capacity
    return len(filled)


def test_few_sequences_hold_many_pieces(spark):
    draw = np.random.default_rng(1)
    lengths = np.minimum(draw.lognormal(3.5, 0.8, 20_000).astype(int) + 1, 256)
    lengths[:7000] = 171  # one hot length, which fits only once
    pieces = spark.createDataFrame([(int(n),) for n in lengths], "length long").repartition(5)
    used = check_sequences(pack(pieces, 256).collect(), 256)
    rooms: list[int] = []  # of sequences filled one piece at a time, longest first, each where it fits best
    for length in sorted(lengths.tolist(), reverse=True):
        at = bisect.bisect_left(rooms, length)
        bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else 256) - length)
    assert used <= len(rooms)
    plan = plan_sequences(np.bincount(lengths, minlength=257), 256)
    assert sum(times for times, _ in plan) == used


def test_roots_of_the_exact_polynomial():
    matrix = np.diag([9, 9, 4, 0]).astype(object)  # a double root, and zero
    primes = primes_below(1 << 31, 10**6)
    polynomial = join_remainders(polynomial_modulo(matrix, np.array(primes)), primes)
    assert polynomial == [0, -324, 153, -22, 1]
    assert [float(root) / 2.0**bits for root, bits in largest_roots(polynomial, 9)] == pytest.approx([9, 9, 4], rel=1e-15)


@pytest.mark.parametrize("dims, rows", [(12, 300), (12, 5), (1, 9)])
def test_whitening(spark, dims, rows):
    vectors = np.random.default_rng(dims).normal(size=(rows, dims)) @ np.diag(np.linspace(1, 3, dims))
    vectors = np.concatenate([vectors, vectors[:1].repeat(40, axis=0)])  # copies count once
    odd = [(900, None), (901, [None] * dims), (902, [float("nan")] * dims), (903, [float("inf")] * dims), (904, [])]
    table = spark.createDataFrame([*[(i, v.tolist()) for i, v in enumerate(vectors)], *odd], "id long, vector array<double>").withColumn("n", F.lit("x"))
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.atleast_2d(np.cov(fitted.T.astype(float), bias=True)))
    rank = min(4, dims, n - 1)
    values, axes = values[::-1], axes[:, ::-1][:, :rank]
    white = (x - total / n) @ axes / np.sqrt(values[:rank])
    got = whiten(table, 4).collect()
    assert len(got) == len(vectors) * rank
    for row in got:
        assert abs(row.whitened) == pytest.approx(abs(white[row.id, row.component - 1]), abs=1e-7)
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
        assert (row.n, row.deviation) == (n, ((n * x[row.id] - total) ** 2).sum())
        assert row.identity_error < 1e-9


def test_equal_vectors_have_no_components(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "id long, vector array<double>")
    assert whiten(table).count() == 0 and whiten(table.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [1e-8, 1.0, 1e8])
def test_search_at_any_length(spark, scale):
    vectors = np.random.default_rng(2).normal(size=(300, 8)) * scale
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = vector_search.nearest_vectors(table.where("id < 20"), table, 5).orderBy("query_id", "rank").collect()
    products = vectors @ vectors[:20].T
    np.fill_diagonal(products, -np.inf)
    assert [row.id for row in found] == np.argsort(-products, axis=0)[:5].T.ravel().tolist()
