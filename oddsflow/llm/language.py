"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by a
forward pass; a text's is the product over its words."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow.llm import wordhash as wh
from oddsflow.llm.common import read, stored, without_rejected

DOCS_PER_LANGUAGE = 1500
ROUNDS = 3
# Words of up to this many bytes are handled together with others of their length.
SHORT_WORD = 31
# Languages and bytes of long words that are handled at a time.
LANGUAGES_AT_ONCE = 16
BYTES_AT_ONCE = 1 << 18
FLOOR = 1e-7
UNKNOWN = "und"

_SCALE = np.uint64(0xD6E8FEB86659FD93)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the checksum of its id, taken
    as text, leaves 2 when divided by 4."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def letter_pieces(rank_file: str) -> list[bytes]:
    """Pieces of a tokenizer's rank file made of letters other than A-Z, with or
    without a leading space.  All single bytes are among them, so every word
    has a segmentation."""
    pieces = {bytes([b]) for b in np.flatnonzero(wh.LETTERS).tolist()} | {b" "}
    with open(rank_file, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0])
            body = np.frombuffer(piece.removeprefix(b" "), np.uint8)
            if len(body) and wh.LETTERS[body].all() and (wh.LOWER[body] == body).all():
                pieces.add(piece)
    return sorted(pieces)


class PieceTable:
    """Finds the pieces of the vocabulary inside many words at once."""

    def __init__(self, pieces: list[bytes]) -> None:
        keys = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            h = 0
            for b in piece:
                h = (h * int(wh.BASE) + int(wh.BYTE_VALUES[b])) % 2**64
            keys[i] = h
        keys *= _SCALE
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True
        self.longest = max(map(len, pieces))
        self.size = len(pieces)

    def find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashed strings are pieces, and the pieces' numbers."""
        key = h * _SCALE
        rows = np.flatnonzero(self.maybe[key >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, key[rows]), self.size - 1)
        right = self.keys[at] == key[rows]
        return rows[right], self.order[at[right]]

    def lattice(self, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """All pieces in words of equal length, one word per row of bytes: start,
        end, rows and piece numbers, by start."""
        n, width = letters.shape
        values = wh.BYTE_VALUES[letters]
        for start in range(width):
            h = np.zeros(n, np.uint64)
            for end in range(start + 1, min(width, start + self.longest) + 1):
                h = h * wh.BASE + values[:, end - 1]
                yield start, end, *self.find(h)


def word_parts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letter words of each text for training: start, end, whether a part continues a
    word, and the first part of each text.  Long words are cut between characters about
    every ``SHORT_WORD`` bytes."""
    starts, ends, at = wh.words(data, bounds, wh.LETTERS)
    parts = -(-(ends - starts) // SHORT_WORD)
    before = np.concatenate(([0], np.cumsum(parts)))
    k = np.arange(before[-1]) - np.repeat(before[:-1], parts)
    first = np.repeat(starts, parts) + k * SHORT_WORD
    for _ in range(3):
        first -= (k > 0) & (data[first] & 0xC0 == 0x80)
    last = np.append(first[1:], 0)
    last[before[1:] - 1] = ends
    return first, last, k > 0, before[at]


def by_length(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words grouped by length: their numbers and their bytes, one word per row."""
    size = ends - starts
    for n in np.unique(size):
        rows = np.flatnonzero(size == n)
        yield rows, letters[starts[rows][:, None] + np.arange(n)]


def log_sums(table: PieceTable, letters: np.ndarray, size: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Log probability of words of any length, summed over all segmentations.

    ``letters`` holds the words one after the other, the longest first, and ``size`` their
    lengths.  All words advance together, a byte at a time; probabilities are scaled up
    whenever they get small."""
    word = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(size) - size, size)
    values, h, found = wh.BYTE_VALUES[letters], np.zeros(len(letters), np.uint64), []
    for n in range(1, min(table.longest, int(size[0])) + 1):
        h = h[: len(letters) - n + 1] * wh.BASE + values[n - 1:]
        at, piece = table.find(h)
        inside = place[at] + n <= size[word[at]]
        at = at[inside]
        found.append((place[at] + n, word[at], np.full(len(at), n), piece[inside]))
    end, word, n, piece = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((word, end))
    end, word, n, piece = end[order], word[order], n[order], piece[order]
    ring = table.longest + 1
    reach = np.zeros((ring, len(size), p.shape[1]))
    reach[0] = 1
    logs = np.zeros(reach.shape[1:])
    cuts = np.searchsorted(end, np.arange(1, size[0] + 2))
    for e in range(1, size[0] + 1):
        now = slice(cuts[e - 1], cuts[e])
        # Every single byte is a piece, so each word that is this long has an entry.
        first = np.flatnonzero(np.diff(word[now], prepend=-1))
        sums = np.add.reduceat(reach[(e - n[now]) % ring, word[now]] * p[piece[now]], first, axis=0)
        reach[e % ring, : len(first)] = sums
        ended = size[: len(first)] == e
        if ended.any():
            logs[: len(first)][ended] += np.log(sums[ended])
        if e % 8 == 0 and sums.min() < 1e-150:
            scale = np.where((sums < 1e-150) & ~ended[:, None], 1e-100 / sums, 1)
            reach[:, : len(first)] *= scale
            logs[: len(first)] -= np.log(scale)
    return logs


def forward(table: PieceTable, letters: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, list]:
    """Probabilities of all prefixes (position, word, language), and the lattice."""
    reach = np.zeros((letters.shape[1] + 1, len(letters), p.shape[1]))
    reach[0] = 1
    lattice = []
    for start, end, rows, piece in table.lattice(letters):
        reach[end, rows] += reach[start, rows] * p[piece]
        lattice.append((start, end, rows, piece))
    return reach, lattice


def expected_counts(table: PieceTable, letters: np.ndarray, n: np.ndarray, p: np.ndarray) -> np.ndarray:
    """How often each piece is used, over all segmentations by their probability."""
    reach, lattice = forward(table, letters, p)
    back = np.zeros_like(reach)
    back[-1] = n / reach[-1]
    counts = np.zeros((table.size, p.shape[1]))
    for start, end, rows, piece in reversed(lattice):
        if not len(rows):
            continue
        step = p[piece] * back[end, rows]
        back[start, rows] += step
        used = reach[start, rows] * step
        for k in range(p.shape[1]):
            counts[:, k] += np.bincount(piece, used[:, k], table.size)
    return counts


class LanguageModel:
    """Piece probabilities by language."""

    def __init__(self, languages: list[str], table: PieceTable, p: np.ndarray) -> None:
        self.languages, self.table, self.p = languages, table, p

    def word_logs(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each word, a run of ``data``, in each language."""
        logs = np.zeros((len(starts), len(self.languages)))
        size = ends - starts + 1
        order = np.argsort(-size, kind="stable")
        size, starts = size[order], starts[order]
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        # Every word follows a space.
        letters = np.where(place == 0, 32, wh.LOWER[data[np.repeat(starts, size) + np.maximum(place, 1) - 1]]).astype(np.uint8)
        first = np.concatenate(([0], np.cumsum(size)))
        groups = [slice(k, k + LANGUAGES_AT_ONCE) for k in range(0, len(self.languages), LANGUAGES_AT_ONCE)]
        long, a = int(np.count_nonzero(size > SHORT_WORD + 1)), 0
        while a < long:
            b = min(long, max(a + 1, int(np.searchsorted(first, first[a] + BYTES_AT_ONCE, side="right")) - 1))
            for k in groups:
                logs[order[a:b], k] = log_sums(self.table, letters[first[a]: first[b]], size[a:b], self.p[:, k])
            a = b
        for rows, same in by_length(letters, first[long:-1], first[long + 1:]):
            for some in np.array_split(np.arange(len(rows)), len(rows) // 20_000 + 1):
                for k in groups:
                    logs[order[long + rows[some]], k] = np.log(forward(self.table, same[some], self.p[:, k])[0][-1])
        return logs

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and posterior probability of each text."""
        names, scores = [], []
        for first, data, bounds in wh.chunks(texts):
            starts, ends, at = wh.words(data, bounds, wh.LETTERS)
            _, one, which = np.unique(wh.hashes(data, starts, ends), return_index=True, return_inverse=True)
            logs = self.word_logs(data, starts[one], ends[one])
            total = np.zeros((len(bounds), len(self.languages)))
            full = np.flatnonzero(np.diff(at))
            if len(full):
                total[full] = np.add.reduceat(logs[which], at[:-1][full], axis=0)
            total = np.exp(total - total.max(1, keepdims=True))
            total /= total.sum(1, keepdims=True)
            ascii_letters = np.concatenate(([0], np.cumsum(wh.LETTERS[data] & (data < 128))))[bounds]
            for i in range(len(bounds) - 1):
                known = ascii_letters[i + 1] > ascii_letters[i] or any(
                    map(str.isalpha, data[bounds[i]: bounds[i + 1]].tobytes().decode("utf-8", "replace")))
                k = int(total[i].argmax())
                names.append(self.languages[k] if known else UNKNOWN)
                scores.append(float(total[i, k]) if known else 0.0)
        return names, np.array(scores)


def fit_languages(docs: DataFrame, rank_file: str, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn piece probabilities from the documents that are not held out.

    About ``docs_per_language`` documents of each language are used, chosen by a
    hash of their id.  Counts start equal and are estimated again ``ROUNDS`` times,
    each a job over the distinct words of that sample.  The model's size is the
    vocabulary times the languages.  None without any labelled text."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    amounts = known.groupBy("lang").count().collect()  # one row a language
    if not amounts:
        return None
    languages = sorted(r["lang"] for r in amounts)
    chosen = F.xxhash64("doc_id", F.lit("sample")) / float(2**63) < F.element_at(F.create_map(*[
        F.lit(x) for r in amounts for x in (r["lang"], 2.0 * docs_per_language / r["count"] - 1)]), F.col("lang"))
    table = PieceTable(letter_pieces(rank_file))
    number = {x: i for i, x in enumerate(languages)}

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = np.array([number[x] for x in batch.column(0).to_pylist()])
            for first, data, bounds in wh.chunks(batch.column(1)):
                starts, ends, continued, at = word_parts(data, bounds)
                of = np.repeat(language[first: first + len(bounds) - 1], np.diff(at))
                key = wh.hashes(data, starts, ends) + (2 * of + continued).astype(np.uint64)
                _, one, n = np.unique(key, return_index=True, return_counts=True)
                lower = wh.LOWER[data]
                words = [(b"" if inner else b" ") + lower[a:b].tobytes() for a, b, inner in zip(
                    starts[one].tolist(), ends[one].tolist(), continued[one].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(of[one].astype(np.int32)), pa.array(words, pa.binary()), pa.array(n)],
                                                 ["language", "word", "n"])

    words = stored(known.where(F.col("lang").isin(languages) & chosen).select("lang", "text").mapInArrow(
        count_words, "language int, word binary, n long").groupBy("language", "word").agg(F.sum("n").alias("n")), "words")
    used = pd.DataFrame({"piece": [], "language": [], "n": []})

    def probabilities(language: int, used: pd.DataFrame) -> np.ndarray:
        own = used[used["language"] == language]
        counts = np.bincount(own["piece"].astype(int), own["n"], table.size)
        p = counts / max(counts.sum(), 1e-300) + FLOOR
        return p / p.sum()

    for _ in range(ROUNDS):

        def expect(frames: Iterator[pd.DataFrame], used=used) -> Iterator[pd.DataFrame]:
            for f in frames:
                for k, rows in f.groupby("language"):
                    p, counts = probabilities(k, used)[:, None], np.zeros(table.size)
                    data = np.frombuffer(b"".join(rows["word"]), np.uint8)
                    ends = np.cumsum(rows["word"].str.len().to_numpy())
                    starts = np.concatenate(([0], ends[:-1]))
                    n = rows["n"].to_numpy(dtype=float)
                    for at, letters in by_length(data, starts, ends):
                        counts += expected_counts(table, letters, n[at][:, None], p)[:, 0]
                    piece = np.flatnonzero(counts)
                    yield pd.DataFrame({"piece": piece, "language": k, "n": counts[piece]})

        used = words.mapInPandas(expect, "piece long, language long, n double").groupBy("piece", "language").agg(
            F.sum("n").alias("n")).toPandas()  # at most the vocabulary times the languages
    p = np.stack([probabilities(k, used) for k in range(len(languages))], axis=1)
    return LanguageModel(languages, table, p)


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs (doc_id, text)``.

    Texts are read whole.  NULL texts and those without any letter are ``und``
    with score 0, as is everything without a model; ties go to the first
    language by name; repeated rows stay; other columns are ignored."""
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # vocabulary size times languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def run_predict_languages(spark: SparkSession, tables_root: str) -> DataFrame:
    """The language of every document."""
    docs = read(spark, tables_root, "documents")
    found = predict_languages(docs, fit_languages(docs, rank_file()))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents whose language is recognised with a score of ``least`` or more.
    All stay if no language can be learned, as do those without an id."""
    model = fit_languages(docs, rank_file())
    if model is None:
        return docs
    return without_rejected(docs, predict_languages(docs, model).select(
        "doc_id", ((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).alias("good")))
