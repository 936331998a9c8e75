"""Word probabilities against plain sums over all segmentations."""

from __future__ import annotations

import math
from decimal import Decimal, getcontext

import numpy as np

from oddsflow.llm import language

getcontext().prec = 40
PIECES = sorted({bytes([b]) for b in range(97, 123)} | {bytes([b]) for b in range(128, 256)}
                | {b" ", b" a", b"ab", b"ba", b"abc", b" abca", b"cab", "\u4e2d".encode(), "\u4e2d\u6587".encode(), b"ab" * 12})


def segmentations(word):
    """Every way to cut ``word`` into pieces."""
    if not word:
        yield []
    for piece in PIECES:
        if word.startswith(piece):
            yield from ([piece, *rest] for rest in segmentations(word[len(piece):]))


def exact(word, p):
    """The same sum in long decimals, prefix by prefix."""
    reach = [Decimal(1)] + [Decimal(0)] * len(word)
    for end in range(1, len(word) + 1):
        reach[end] = sum((reach[end - len(x)] * q for x, q in p.items() if word[:end].endswith(x)), Decimal(0))
    return float(reach[-1].ln())


def test_words_of_any_length_sum_all_segmentations():
    r = np.random.default_rng(3)
    p = r.random((len(PIECES), 20)) ** 8 + 1e-7
    p /= p.sum(0)
    model = language.LanguageModel([f"l{i:02}" for i in range(20)], language.PieceTable(PIECES), p)
    texts = ["a", "abcabca", "ABcab", "\u4e2d\u6587" * 30, "abcab" * 7, "z" * 31, "z" * 32, "ab" * 900, "cabz" * 100]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ends = np.cumsum([len(t.encode()) for t in texts])
    starts = np.concatenate(([0], ends[:-1]))
    found = model.word_logs(data, starts, ends)
    for k in (0, 7, 19):
        chance = {x: Decimal(float(p[i, k])) for i, x in enumerate(PIECES)}
        for i, text in enumerate(texts):
            word = b" " + text.lower().encode()
            assert math.isclose(found[i, k], exact(word, chance), rel_tol=1e-9), (text, k)
            if len(word) < 10:
                every = sum(math.prod(chance[x] for x in cut) for cut in segmentations(word))
                assert math.isclose(found[i, k], float(every.ln()), rel_tol=1e-9)


def test_training_cuts_words_between_characters():
    text = ("\u4e2d\u6587" * 40 + " ab").encode()
    data = np.frombuffer(text, np.uint8)
    starts, ends, continued, at = language.word_parts(data, np.array([0, len(text)]))
    parts = [text[a:b].decode() for a, b in zip(starts, ends, strict=True)]
    assert "".join(parts) == "\u4e2d\u6587" * 40 + "ab" and list(at) == [0, len(parts)]
    assert [i for i, c in enumerate(continued) if not c] == [0, len(parts) - 1]


def test_every_language_is_learned(spark):
    """Words made up for the test: each of 320 languages has one of its own."""
    names = [f"{a}{b}" for a in "abcdefghijklmnop" for b in "abcdefghijklmnopqrst"]
    rows = [(i * 10 + k, f"{name * 4} {name * 4}", name) for i, name in enumerate(names) for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs, language.rank_file())
    assert model.languages == sorted(names)
    found = language.predict_languages(docs, model).collect()
    of = {i: name for i, _, name in rows}
    assert np.mean([r["lang_pred"] == of[r["doc_id"]] for r in found]) > 0.95
