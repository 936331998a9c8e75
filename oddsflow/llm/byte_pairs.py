"""Byte-level BPE: ranked merges over distinct words, and decoding.

Texts are split into words; each distinct word of a task is merged once, pair by
pair in the order of the ranks, and its ids are reused.  Decoding is a lookup of
binary pieces in a literal table of the plan."""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow.llm.common import read

# The split pattern that belongs to the rank files.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORDS_MOST = 400_000
SHORT_WORD = 64
CHARACTERS_MOST = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by piece from a file with one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: neighbours with the lowest joint rank merge first, the
    leftmost of equal ones before the others."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > SHORT_WORD:
        return _merge_long(word, ranks)
    pieces = [word[i: i + 1] for i in range(len(word))]
    none = len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(pieces, pieces[1:])]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        pieces[i: i + 2] = [pieces[i] + pieces[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(pieces[i - 1] + pieces[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(pieces[i] + pieces[i + 1], none)
    return [ranks[p] for p in pieces]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges from a heap of pairs, for words of any length."""
    ends = list(range(1, len(word) + 1))  # by start of a piece; 0 once it has been merged
    before = list(range(-1, len(word) - 1))
    heap = [(r, i, i + 2) for i in range(len(word) - 1) if (r := ranks.get(word[i: i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        j = ends[i]
        if not j or j >= len(word) or ends[j] != end:
            continue  # one of the two pieces has changed since
        ends[i], ends[j] = end, 0
        if end < len(word):
            before[end] = i
            if (r := ranks.get(word[i: ends[end]])) is not None:
                heapq.heappush(heap, (r, i, ends[end]))
        if i and (r := ranks.get(word[before[i]: end])) is not None:
            heapq.heappush(heap, (r, before[i], end))
    ids, i = [], 0
    while i < len(word):
        ids.append(ranks[word[i: ends[i]]])
        i = ends[i]
    return ids


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs (doc_id, text)``.

    Texts are split by ``SPLIT`` and each word is merged on its own, without
    special tokens.  A task remembers the ids of up to ``WORDS_MOST`` distinct
    words and then starts afresh.  NULL and empty texts have no tokens; texts are
    never cut; repeated rows stay; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_of, known = shared.value, {}

        def out(ids: list, rows: list[np.ndarray]) -> pa.RecordBatch:
            offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), tokens], ["doc_id", "token_ids"])

        for batch in batches:
            ids, rows, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found: list[int] = []
                for word in SPLIT.findall(text.as_py() or ""):
                    merged = known.get(word)
                    if merged is None:
                        if len(known) >= WORDS_MOST:
                            known.clear()
                        merged = known[word] = merge_word(word.encode(), rank_of)
                    found += merged
                ids.append(doc_id)
                rows.append(np.array(found, np.int32))
                size += len(found)
                if size > CHARACTERS_MOST:
                    yield out(ids, rows)
                    ids, rows, size = [], [], 0
            if ids:
                yield out(ids, rows)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes of its ``token_ids`` in order.

    Pieces are written as characters of ISO-8859-1, one per byte, joined and
    turned back into binary.  Without tokens the result is empty."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.decode("latin-1")
    table = F.from_json(F.lit(json.dumps(pieces, ensure_ascii=False)), "array<string>")
    text = F.array_join(F.transform("token_ids", lambda i: F.get(table, i)), "")
    return tokens.withColumn("decoded", F.encode(text, "ISO-8859-1"))


def rank_file(folder: str | None = None) -> str:
    """The English rank file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(docs: DataFrame) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the text
    decoded from them."""
    ranks = read_ranks(rank_file())
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_token_digests(spark: SparkSession, tables_root: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read(spark, tables_root, "documents"))
