"""Ranked lexical search with hashed max-sketches.

Each document's terms are hashed into a short row of cells that keep the largest count
among their terms.  A term's weight in a document grows with its count, so each of its
cells gives at least that weight, and a few lookups bound a document's score for a query.  Documents are then scored exactly in the order of their bounds, until no bound
reaches the worst score among the best so far."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsflow.llm.common import read, stored
from oddsflow.llm.wordhash import chunks, hashes, words

# Bytes of terms: ASCII letters and digits, and any non-ASCII characters.
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[0x30:0x3A] = TERM_BYTES[0x41:0x5B] = TERM_BYTES[0x61:0x7B] = TERM_BYTES[0x80:] = True

CELLS_PER_TERM = 8
CELLS = (0, 21, 42)  # A term has a cell for each of these parts of its hash.
MANY = 255  # A cell with this value stands for this count and every larger one.
QUERIES_PER_BLOCK = 1000
LOOKUPS_MOST = 1 << 21
INDEX = "id long, n long, terms array<long>, counts array<int>, cells binary"


def index(texts: DataFrame) -> DataFrame:
    """Search index of ``texts (id, text)``: the number of terms ``n`` with repeats, the
    distinct terms as 64-bit hashes in order, their counts, and the sketch.

    Terms are lower-cased (A-Z only).  The sketch has ``CELLS_PER_TERM`` cells per distinct
    term, rounded up to a power of two.  NULL, and texts without a term, have ``n`` 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in chunks(batch.column(1)):
                starts, ends, at = words(data, bounds, TERM_BYTES)
                found, text = hashes(data, starts, ends).view(np.int64), np.repeat(np.arange(len(at) - 1), np.diff(at))
                order = np.lexsort((found, text))
                found, text = found[order], text[order]
                # The last of each run of equal terms of a text.
                last = np.flatnonzero(np.append((found[1:] != found[:-1]) | (text[1:] != text[:-1]), True)[: len(found)])
                counts = np.diff(last, prepend=-1)
                found, text = found[last], text[last]
                offsets = np.searchsorted(text, np.arange(len(at)))
                sizes = 1 << np.ceil(np.log2(np.maximum(1, CELLS_PER_TERM * np.diff(offsets)))).astype(np.int64)
                begins = np.concatenate(([0], np.cumsum(sizes)))
                cells = np.zeros(begins[-1], np.uint8)
                for part in CELLS:
                    np.maximum.at(cells, begins[text] + (found >> part & sizes[text] - 1), np.minimum(counts, MANY).astype(np.uint8))
                lists = lambda v, t: pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(v.astype(t)))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(at) - 1), pa.array(np.diff(at)), lists(found, np.int64),
                    lists(counts, np.int32), pa.array([cells[a:b].tobytes() for a, b in zip(begins, begins[1:])], pa.binary()),
                ], ["id", "n", "terms", "counts", "cells"])

    return texts.select("id", "text").mapInArrow(run, INDEX)


class Queries:
    """A block of queries as one array of terms, with where each query begins."""

    def __init__(self, ids: list, terms: list[list[int]]) -> None:
        self.ids = ids
        self.sizes = np.array([len(t) for t in terms])
        self.begins = np.concatenate(([0], np.cumsum(self.sizes)))[:-1]
        self.terms = np.concatenate([np.array(t, np.int64) for t in terms])
        self.distinct = np.unique(self.terms)

    def weigh(self, documents: int, holding: dict[int, int]) -> None:
        """Set each term's weight by the number of documents that hold it."""
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in self.distinct.tolist()}
        self.weights = np.array([weight[t] for t in self.terms.tolist()], np.int64)


def _holding(queries: Queries):
    """How many documents of a task hold each term of the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries.distinct), np.int64)
        for batch in batches:
            terms = batch.column(0).flatten().to_numpy()
            place = np.minimum(np.searchsorted(queries.distinct, terms), len(total) - 1)
            total += np.bincount(place[queries.distinct[place] == terms], minlength=len(total))
        held = total > 0
        yield pa.RecordBatch.from_arrays([pa.array(queries.distinct[held]), pa.array(total[held])], ["term", "documents"])

    return run


def impact(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How much a term's weight counts in a document: more with its count, less with the
    document's length (20 times that relative to the mean, in hundredths)."""
    return 1_000_000_000 * count // (1000 * count + length)


class _Block:
    """Some documents of the index, ready for lookups."""

    def __init__(self, batch: pa.RecordBatch, documents: int, all_terms: int) -> None:
        ids, n, terms, counts, cells = batch.columns
        self.ids = ids
        self.length = np.array([20 * (50 + 50 * v * documents // all_terms) for v in n.to_pylist()], np.int64)
        self.terms, self.counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        ends = np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))
        self.begins, self.ends = np.concatenate(([0], ends))[:-1], ends
        rows = cells.to_pylist()
        self.cells = np.frombuffer(b"".join(rows), np.uint8)
        sizes = np.array([len(r) for r in rows])
        self.mask, self.first_cell = sizes - 1, np.cumsum(sizes) - sizes

    def bounds(self, queries: Queries) -> np.ndarray:
        """At least the score of every document for every query."""
        cell = lambda row, at, part: self.cells[self.first_cell[row] + (queries.terms[at] >> part & self.mask[row])]
        every = np.arange(len(self.mask))[:, None], np.arange(len(queries.terms))[None, :]
        row, at = np.nonzero(cell(*every, CELLS[0]))
        count = cell(row, at, CELLS[0])
        for part in CELLS[1:]:
            count = np.minimum(count, cell(row, at, part))
            row, at, count = row[count > 0], at[count > 0], count[count > 0]
        count = count.astype(np.int64)
        weight = np.zeros((len(self.mask), len(queries.terms)), np.int64)
        weight[row, at] = queries.weights[at] * np.where(count == MANY, 1_000_000, impact(count, self.length[row]))
        return np.add.reduceat(weight, queries.begins, axis=1)

    def scores(self, queries: Queries, rows: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of a document and a query, by binary search for each term."""
        sizes = queries.sizes[asked]
        begins = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(queries.begins[asked] - begins, sizes)
        row, term = np.repeat(rows, sizes), queries.terms[at]
        low, high = self.begins[row], self.ends[row]
        for _ in range(int((self.ends - self.begins).max()).bit_length()):
            middle = (low + high) // 2
            right = (low < high) & (self.terms[np.minimum(middle, len(self.terms) - 1)] < term)
            low, high = np.where(right, middle + 1, low), np.where(right, high, middle)
        place = np.minimum(low, len(self.terms) - 1)
        count = np.where((low < self.ends[row]) & (self.terms[place] == term), self.counts[place], 0)
        return np.add.reduceat(queries.weights[at] * impact(count, self.length[row]), begins)


def _best(queries: Queries, documents: int, all_terms: int, k: int):
    """The best ``k`` documents of a task for each query."""
    none = np.iinfo(np.int64).max  # stands for a missing id, after all others

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, score, doc = (np.zeros(0, np.int64) for _ in range(3))
        bar = np.ones(len(queries.ids), np.int64)  # a score of 0 is no match
        rows = max(1, LOOKUPS_MOST // len(queries.terms))
        for block in (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows)):
            part = _Block(block, documents, all_terms)
            ids = part.ids.fill_null(none).to_numpy()
            bounds = part.bounds(queries)
            row, query = np.nonzero(bounds >= bar)
            bound = bounds[row, query]
            order = np.lexsort((-bound, query))
            row, query, bound = row[order], query[order], bound[order]
            while len(row):
                # The next k of each query at a time; its bar then rises.
                nth = np.arange(len(query)) - np.searchsorted(query, query)
                now = nth < k
                asked = np.concatenate((asked, query[now]))
                score = np.concatenate((score, part.scores(queries, row[now], query[now])))
                doc = np.concatenate((doc, ids[row[now]]))
                order = np.lexsort((doc, -score, asked))
                order = order[score[order] > 0]
                nth = np.arange(len(order)) - np.searchsorted(asked[order], asked[order])
                asked, score, doc = (a[order[nth < k]] for a in (asked, score, doc))
                last = nth[nth < k] == k - 1
                bar[asked[last]] = score[last]
                left = ~now & (bound >= bar[query])
                row, query, bound = row[left], query[left], bound[left]
        yield pa.RecordBatch.from_arrays(
            [pa.array([queries.ids[q] for q in asked], pa.int64()), pa.array(doc, mask=doc == none), pa.array(score)],
            ["item_id", "doc_id", "score"])

    return run


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores for each item.

    ``docs`` needs ``doc_id, text`` and ``items`` ``item_id, text``; other columns are
    ignored.  Returns ``item_id, rank, doc_id, score`` with scores above 0 only; equal
    scores rank by ``doc_id``.  Rare terms weigh more, repeats count ever less, and long
    documents are held back; all arithmetic on scores is in whole numbers.

    Items go through the index in blocks of ``QUERIES_PER_BLOCK``; each task keeps the best
    of its documents, so what is shuffled grows with the number of tasks.  Rows that share
    an ``item_id`` are one item.  NULL texts, and items without a term of any document,
    match nothing; repeated documents rank one after another; empty tables give no rows.
    Terms are told apart by 64-bit hashes."""
    indexed = stored(index(docs.select(F.col("doc_id").alias("id"), "text")), "search_index")
    documents, all_terms = indexed.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    asked = stored(index(items.select(F.col("item_id").alias("id"), "text")).where("n > 0").groupBy("id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("terms")))).alias("terms")), "items")
    blocks = math.ceil(asked.count() / QUERIES_PER_BLOCK) if documents else 0
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        queries = Queries([r["id"] for r in rows], [r["terms"] for r in rows])
        held = indexed.select("terms").mapInArrow(_holding(queries), "term long, documents long").groupBy("term").agg(
            F.sum("documents").alias("documents")).collect()
        queries.weigh(documents, {r["term"]: r["documents"] for r in held})
        found = found.unionByName(indexed.where("n > 0").mapInArrow(
            _best(queries, documents, all_terms, k), "item_id long, doc_id long, score long"))
    # First among some of the tasks' results, then among all.
    order = (F.desc("score"), F.asc_nulls_last("doc_id"))
    some = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    every = Window.partitionBy("item_id").orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
    return best.withColumn("rank", F.row_number().over(every)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def run_search(spark: SparkSession, tables_root: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return search(read(spark, tables_root, "documents"), read(spark, tables_root, "benchmark"))
