"""BPE with word ends: encoding by a depth-first walk over the trie of distinct words.

Whatever follows, the pieces of a prefix depend on the prefix alone.  So every node of
the trie keeps just the last piece of its prefix: the only one that ends there and stays
apart from the last piece before it.  Sorted words visit the trie depth first, and words
that begin alike share the work for their common beginning."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from oddsflow.llm.common import read

WORD_END = "</w>"
WORDS_MOST = 400_000
PAIRS_MOST = 1_000_000
CHARACTERS_MOST = 1 << 21
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    itself where it is printable, else the next free one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _lengths_by_ending(pieces: Iterable[bytes]) -> dict[bytes, list[int]]:
    """The lengths of the pieces that fit each ending of one or two bytes, longest first."""
    found: dict[bytes, set[int]] = {}
    for piece in pieces:
        found.setdefault(piece[-2:], set()).add(len(piece))
    single = {bytes([b]) for b in range(256)}
    return {end: sorted(found.get(end, set()) | {1}, reverse=True) for end in single | {a + b for a in single for b in single}}


class WordPieces:
    """A vocabulary with ranked merges, read from a tokenizer file.

    The file must describe byte-level BPE whose words end in ``</w>``, with NFC and
    lower case before the split and special strings matched in the raw text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model, specials = described["model"], described["added_tokens"]
        steps = [n["type"] for n in described["normalizer"]["normalizers"]]
        split = described["pre_tokenizer"]["pretokenizers"][0]
        if model["end_of_word_suffix"] != WORD_END or steps != ["NFC", "Replace", "Lowercase"] or not split["invert"] or any(
                t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in specials):
            raise ValueError(f"{path} describes another kind of tokenizer")
        self.words = regex.compile(split["pattern"]["Regex"])
        # Libraries differ on characters that newer Unicode versions assign.  Texts with
        # such characters, or any beyond the first 65,536, are split by the library that
        # defines the vocabulary.
        free = np.array([unicodedata.category(chr(c)) == "Cn" for c in range(0x10000)] + [True])
        edges = np.flatnonzero(np.diff(free, prepend=False)).tolist() + [0x110000]
        self.unsure = re.compile("[" + "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2], edges[1::2], strict=True)) + "]")
        self.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.splitter = pre_tokenizers.Split(Regex(split["pattern"]["Regex"]), "removed", invert=True)
        self.special = {t["content"]: t["id"] for t in specials}
        self.pieces = model["vocab"] | self.special
        vocab = model["vocab"]
        self.merged = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        self._learn_spines(vocab)

    def _learn_spines(self, vocab: dict[str, int]) -> None:
        """For each piece: the parts it had at its left and right edge while it grew, each
        with the rank of the merge that swallowed it."""
        never = len(self.merged)
        self.left, self.right = ({i: [(i, never)] for i in vocab.values()} for _ in range(2))
        whole = dict.fromkeys(vocab.values(), True)
        for (a, b), (rank, piece) in self.merged.items():
            swallowed = lambda spine: [(p, min(end, rank)) for p, end in spine]
            self.left[piece] = [(piece, never), *swallowed(self.left[a])]
            self.right[piece] = [(piece, never), *swallowed(self.right[b])]
            # A piece is of use only if its own text is merged into it.
            whole[piece] = whole[a] and whole[b] and self.apart(a, b, rank)
        byte_of = byte_characters()
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for text, i in vocab.items():
            ends = len(text) > len(WORD_END) and text.endswith(WORD_END)
            if whole[i]:
                (self.final if ends else self.inner)[bytes(byte_of[c] for c in text.removesuffix(WORD_END * ends))] = i
        self.inner_lengths, self.final_lengths = map(_lengths_by_ending, (self.inner, self.final))

    def apart(self, a: int, b: int, before: int | None = None) -> bool:
        """Whether no merge (of a rank below ``before``) joins neighbours ``a`` and ``b``.

        Parts at their common edge would merge if the rank of that comes up while both
        are still there; of equal merges the leftmost goes first."""
        limit = len(self.merged) if before is None else before
        for x, x_end in self.right[a]:
            for y, y_end in self.left[b]:
                merge = self.merged.get((x, y))
                if merge and merge[0] < limit and merge[0] < x_end and merge[0] <= y_end:
                    return False
        return True

    def chunks(self, text: str) -> list[str]:
        """A text in lower case, cut where no word can go on: at white space and around
        special strings, which come as they are."""
        if "<|" in text:
            parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
            if len(parts) > 1:
                return [c for p in parts for c in ([p] if p in self.special else self.chunks(p))]
        if text.isascii():
            text = text.lower()
        elif self.unsure.search(text):
            text = self.normalizer.normalize_str(text)
        else:
            # Letters are lowered one by one: a sigma at a word's end isn't special.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # These four separate words for str.split, but not for the pattern.
        return [text] if SEPARATORS.search(text) else text.split()

    def words_of(self, chunk: str) -> list[str]:
        """The words of a chunk that is no special string."""
        if not chunk.isascii() and self.unsure.search(chunk):
            return [w for w, _ in self.splitter.pre_tokenize_str(chunk)]
        return self.words.findall(chunk)

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, one word after another, and where each one ends.

        ``words`` come in the order of their UTF-8 bytes.  ``last`` and ``start`` tell the
        piece that ends at each node on the path to the present word and where it begins,
        so only nodes new to the walk are computed."""
        known: dict[int, bool] = {}
        last, start = [-1], [0]
        ids: list[int] = []
        ends: list[int] = []
        before = b""

        def extend(word: bytes, end: int, pieces: dict[bytes, int], lengths: dict[bytes, list[int]]) -> None:
            for size in lengths[word[max(0, end - 2):end]]:
                piece = pieces.get(word[end - size:end]) if size <= end else None
                if piece is None:
                    continue
                if size < end:
                    pair = last[end - size] << 32 | piece
                    fits = known.get(pair)
                    if fits is None:
                        if len(known) >= PAIRS_MOST:
                            known.clear()
                        fits = known[pair] = self.apart(last[end - size], piece)
                    if not fits:
                        continue
                last.append(piece)
                start.append(end - size)
                return

        for text in words:
            if text in self.special:
                ids.append(self.special[text])
                ends.append(len(ids))
                continue
            word = text.encode()
            shared = 0
            for x, y in zip(before, word[:-1]):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:], start[shared + 1:]
            for end in range(shared + 1, len(word)):
                extend(word, end, self.inner, self.inner_lengths)
            extend(word, len(word), self.final, self.final_lengths)
            found, at = [last.pop()], start.pop()
            while at:
                found.append(last[at])
                at = start[at]
            ids += reversed(found)
            ends.append(len(ids))
            before = word[:-1]
        return np.array(ids, np.int32), np.array(ends, np.int64)


def encode(docs: DataFrame, vocabulary: WordPieces) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs (doc_id, text)``.

    A task walks the trie of the words that are new to it, texts of up to
    ``CHARACTERS_MOST`` characters at a time, and remembers the ids of up to
    ``WORDS_MOST`` chunks between white space.  NULL, empty and blank texts have no
    tokens; texts and words are never cut; repeated rows stay; other columns are ignored;
    an empty table gives no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        known = _KnownChunks(pieces)
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                ids.append(doc_id)
                texts.append(pieces.chunks(text))
                size += len(text)
                if size > CHARACTERS_MOST:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), known.encode(texts)], ["doc_id", "token_ids"])
                    ids, texts, size = [], [], 0
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), known.encode(texts)], ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def _picked(values: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given rows of a ragged array, as values and where each row ends."""
    begins = np.concatenate(([0], ends[:-1]))[rows] if len(rows) else rows
    sizes = ends[rows] - begins
    new_ends = np.cumsum(sizes)
    return values[np.arange(sizes.sum()) + np.repeat(begins - new_ends + sizes, sizes)], new_ends


class _KnownChunks:
    """Ids of the chunks met so far, one after another in one array."""

    def __init__(self, pieces: WordPieces) -> None:
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def learn(self, new: list[str]) -> None:
        words: list[str] = []
        word_ends = []
        for chunk in new:
            words += [chunk] if chunk in self.pieces.special else self.pieces.words_of(chunk)
            word_ends.append(len(words))
        distinct = sorted(set(words))  # UTF-8 sorts like code points
        row = dict(zip(distinct, range(len(distinct)), strict=True))
        ids, ends = _picked(*self.pieces.encode_words(distinct), np.fromiter(map(row.__getitem__, words), np.int64))
        ends = np.concatenate(([0], ends))[word_ends] + len(self.ids)
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
        self.ids, self.ends = np.concatenate((self.ids, ids)), np.concatenate((self.ends, ends))

    def encode(self, texts: list[list[str]]) -> pa.ListArray:
        if len(self.place) > WORDS_MOST:
            self.clear()
        new = [c for c in dict.fromkeys(chain.from_iterable(texts)) if c not in self.place]
        if new:
            self.learn(new)
        places = np.fromiter(map(self.place.__getitem__, chain.from_iterable(texts)), np.int64)
        ids, ends = _picked(self.ids, self.ends, places)
        bounds = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum([len(t) for t in texts])))]
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))


def decode(tokens: DataFrame, vocabulary: WordPieces) -> DataFrame:
    """``tokens`` with ``decoded``: the pieces of its ``token_ids`` as the vocabulary
    writes them, joined by spaces.  The file names no decoder that would undo more."""
    names = [""] * (max(vocabulary.pieces.values()) + 1)
    for name, i in vocabulary.pieces.items():
        names[i] = name
    table = F.from_json(F.lit(json.dumps(names, ensure_ascii=False)), "array<string>")
    return tokens.withColumn("decoded", F.array_join(F.transform("token_ids", lambda i: F.get(table, i)), " "))


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary with word ends in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_digests(docs: DataFrame) -> DataFrame:
    """Number of tokens of each document, and digests of its ids (32 bits each, lowest
    byte first) and of the text decoded from them."""
    vocabulary = WordPieces(vocabulary_file())
    numbers = [i.to_bytes(4, "little").hex() for i in range(max(vocabulary.pieces.values()) + 1)]
    table = F.from_json(F.lit(json.dumps(numbers)), "array<string>")
    binary = F.unhex(F.array_join(F.transform("token_ids", lambda i: F.get(table, i)), ""))
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(binary, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_piece_digests(spark: SparkSession, tables_root: str) -> DataFrame:
    """Token counts and digests of every document."""
    return piece_digests(read(spark, tables_root, "documents"))
