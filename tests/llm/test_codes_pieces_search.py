"""Vector codes, word pieces and ranked search against plain versions, on small made-up
rows with odd ones among them."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from oddsflow.llm import ranked_search, vector_codes, word_pieces

DOCS = "doc_id long, text string, token_ids string, id string, n string, cells string"


def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in enumerate(texts)], DOCS).repartition(3)


def prose(seed, n):
    r = np.random.default_rng(seed)
    return " ".join("".join(r.choice(list("aabcdeinorst"), r.integers(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary():
    return word_pieces.WordPieces(word_pieces.vocabulary_file())


# Made up: control strings, broken apostrophes, rare scripts and characters without a place in Unicode.
PIECE_TEXTS = [
    None, "", " \n\t", "a" * 3000, prose(1, 80).replace(" ", ""), "don't I'LL they'Re x's", "ΑΣΑΣ İI ẞ é é",
    "<|endoftext|>a<|startoftext|> <|endoftext|> <|end", "中文测试 😀👍🏽 áé 123½", "a\x1c.b \x85\xa0c\x1f", "՘x \U00010940",
    "same", "same", prose(2, 400), "~" * 70 + "!?" * 9,
]


def test_word_pieces_match_the_public_library(spark, vocabulary):
    public = tokenizers.Tokenizer.from_file(word_pieces.vocabulary_file())
    rows = {r["doc_id"]: r for r in word_pieces.decode(word_pieces.encode(documents(spark, PIECE_TEXTS), vocabulary), vocabulary).collect()}
    for i, text in enumerate(PIECE_TEXTS):
        ids = public.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["token_ids"] == ids
        assert rows[i]["decoded"] == public.decode(ids, skip_special_tokens=False)
    assert word_pieces.encode(documents(spark, ["a"]).limit(0), vocabulary).count() == 0


def test_words_that_begin_alike_share_their_nodes(vocabulary):
    asked = []
    apart = vocabulary.apart
    vocabulary.apart = lambda a, b: asked.append((a, b)) or apart(a, b)
    try:
        vocabulary.encode_words(["thermodynamic"])
        alone = len(asked)
        asked.clear()
        vocabulary.encode_words(["thermodynamic", "thermodynamical", "thermodynamics"])
        assert len(asked) < 2 * alone
    finally:
        del vocabulary.apart


def test_piece_digests(spark):
    import hashlib

    public = tokenizers.Tokenizer.from_file(word_pieces.vocabulary_file())
    rows = {r["doc_id"]: tuple(r)[1:] for r in word_pieces.piece_digests(documents(spark, PIECE_TEXTS)).collect()}
    for i, text in enumerate(PIECE_TEXTS):
        ids = public.encode(text or "", add_special_tokens=False).ids
        decoded = public.decode(ids, skip_special_tokens=False)
        assert rows[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def plain_codes(rows, parts, entries, rounds, scale):
    rows = sorted((i, [math.floor(scale * c) for c in x]) for i, x in rows)
    x = np.array([v for _, v in rows]).reshape(len(rows), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        square = ((x[:, :, None] - books[None]) ** 2).sum(3)
        near = square.argmin(2)
        for p, e in np.ndindex(books.shape[:2]) if step < rounds else ():
            if (near[:, p] == e).any():
                books[p, e] = x[near[:, p] == e, p].sum(0) // (near[:, p] == e).sum()
    return {i: (bytes(n.tolist()), int(s)) for (i, _), n, s in zip(rows, near, square.min(2).sum(1), strict=True)}, books


@pytest.mark.parametrize(("entries", "rounds"), [(16, 6), (40, 9), (300, 2)])
def test_vector_codes_match_plain_rounds(spark, entries, rounds):
    r = np.random.default_rng(3)
    good = np.concatenate((r.standard_normal((250, 8)), np.round(r.standard_normal((40, 8))), np.zeros((3, 8))))
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 7, [float("nan")] * 8, [float("-inf")] * 8]
    rows = [(i, v if v is None else [None if c is None else float(c) for c in v], i % 3 or None, "x", "y")
            for i, v in enumerate([*good, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, near string, error string")
    entries = min(entries, 255)
    codes, books = vector_codes.compress(table.repartition(3), 4, entries, rounds, 64)
    expected, plain = plain_codes([r[:2] for r in rows[:293]], 4, entries, rounds, 64)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in codes.collect()} == expected
    assert (books == plain).all()
    report = vector_codes.code_report(table)
    sums = report.groupBy((F.col("vec_id") % 3).alias("label")).agg(F.sum("error"), F.max("label_error"), F.min("label_error"))
    assert all(a == b == c for _, a, b, c in sums.collect())


def test_vector_codes_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, -0.5], None), (1, [0.5, -0.5], None)], "vec_id long, embedding array<float>, label int")
    assert [(r["code"], r["error"], r["label_error"]) for r in vector_codes.code_report(table).collect()] == [("00" * 8, 0, 0)] * 2
    assert vector_codes.code_report(table.limit(0)).count() == 0


def test_bounds_spare_most_distances(spark):
    """Once the entries hardly move, the kept bounds decide most parts alone."""
    r = np.random.default_rng(4)
    x = (r.integers(0, 12, (400, 2, 1)) * 1000 + r.integers(0, 50, (400, 2, 3))).astype(np.int64)
    books = np.stack([np.full((12, 3), 25) + 1000 * np.arange(12)[:, None]] * 2)
    near, low, asked, error = vector_codes.reassign(
        x, np.zeros((400, 2, 3), np.uint8), np.full((400, 2, 3), -np.inf, np.float32), books, np.zeros((2, 12)))
    assert (asked == 3).all()
    near, low, asked, again = vector_codes.reassign(x, near, low, books + 1, np.full((2, 12), 2.0))
    assert (asked == 0).all()
    assert (again == ((x[:, :, None] - books - 1) ** 2).sum(3).min(2)).all()


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(texts, items, k):
    terms = lambda t: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = [(i, Counter(terms(t))) for i, t in texts if terms(t)]
    n, total = len(docs), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    found = []
    for item, text in items.items():
        scores = []
        for i, c in docs:
            m = 100 - 50 + 50 * c.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                                for t in set(terms(text))), i))
        found += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0])[:k])]
    return sorted(found)


@pytest.mark.parametrize("cells", [8, 1])
def test_search_matches_plain_scores(spark, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "CELLS_PER_TERM", cells)  # few cells only loosen the bounds
    texts = [None, "", " -- ", "One one ONE two", "one", "one", "É é x1", "a " * 700 + "zebra", *(prose(s, 5 + 11 * s) for s in range(60))]
    items = {7: "one, two!", 8: "zebra é a", 9: "", 10: "absent", 11: prose(5, 40) + " " + prose(9, 9), 12: "a"}
    asked = spark.createDataFrame([(i, t, 1) for i, t in items.items()] + [(9, None, 2), (12, "A", 2)], "item_id long, text string, rank int")
    got = sorted(map(tuple, ranked_search.search(documents(spark, texts), asked, 10).collect()))
    assert got == plain_search(list(enumerate(texts)), items, 10)


def test_search_in_blocks_and_over_nothing(spark, monkeypatch):
    texts = [prose(s, 30) for s in range(40)]
    items = {i: prose(i, 12) for i in range(9)}
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    monkeypatch.setattr(ranked_search, "QUERIES_PER_BLOCK", 2)
    monkeypatch.setattr(ranked_search, "LOOKUPS_MOST", 100)
    got = sorted(map(tuple, ranked_search.search(documents(spark, texts), asked, 3).collect()))
    assert got == plain_search(list(enumerate(texts)), items, 3)
    assert ranked_search.search(documents(spark, texts).limit(0), asked).count() == 0
    assert ranked_search.search(documents(spark, texts), asked.limit(0)).count() == 0
