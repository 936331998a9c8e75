"""Document quality by regularised quadratic discriminant analysis.

Each class of labelled documents is a normal distribution over transformed text
statistics.  Its covariance is shrunk towards the pooled one and its diagonal;
scores compare the two log densities by Mahalanobis distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow.llm import wordhash as wh
from oddsflow.llm.common import read, stored, without_rejected
from oddsflow.llm.language import held_out

FEATURES = (
    "words", "word_length", "distinct_words", "top_word", "punctuation", "symbols", "upper_case", "digits",
    "bare_words", "lines", "distinct_pairs",
)
ACCEPT = 0.7

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:'\"()-?")] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = True


def _distinct_share(row: np.ndarray, key: np.ndarray, rows: int, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row the share of distinct keys and that of the most frequent one."""
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    begins = np.flatnonzero(new)
    runs = np.diff(np.append(begins, len(key)))
    most = np.zeros(rows)
    np.maximum.at(most, row[begins], runs)
    return np.bincount(row[begins], minlength=rows) / total, most / total


def text_statistics(texts: pa.Array) -> np.ndarray:
    """The transformed statistics of whole texts, one row each."""
    out = []
    for _, data, bounds in wh.chunks(texts):
        rows = len(bounds) - 1
        starts, ends, at = wh.words(data, bounds, wh.NOT_SPACE)
        n = np.diff(at)
        size = np.maximum(1, np.diff(bounds))
        words = np.maximum(1, n)

        def share(kind, data=data, bounds=bounds, size=size):
            return np.diff(np.concatenate(([0], np.cumsum(kind[data])))[bounds]) / size

        row = np.repeat(np.arange(rows), n)
        key = wh.hashes(data, starts, ends)
        distinct, top = _distinct_share(row, key, rows, words)
        pair = (row[1:] == row[:-1]).nonzero()[0]
        pairs, _ = _distinct_share(row[pair], key[pair] * np.uint64(3) + key[pair + 1], rows, np.maximum(1, n - 1))
        letters = np.concatenate(([0], np.cumsum(wh.LETTERS[data])))
        bare = np.bincount(row, letters[ends] == letters[starts], rows) / words
        lines = np.diff(np.concatenate(([0], np.cumsum(data == 10)))[bounds])
        length = np.bincount(row, ends - starts, rows) / words
        out.append(np.column_stack([
            np.log1p(n), np.log1p(length), distinct, np.sqrt(top), np.sqrt(share(_MARK)), np.sqrt(share(_SYMBOL)),
            np.sqrt(share(_UPPER)), np.sqrt(share(_DIGIT)), np.sqrt(bare), np.sqrt(lines / words), pairs]))
    return np.concatenate(out) if out else np.zeros((0, len(FEATURES)))


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of its text, in the order of ``FEATURES``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(batch.column(1))
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(x.ravel()))], ["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, x array<double>")


class Discriminant:
    """Two normal distributions with cached Cholesky factors."""

    def __init__(self, n: np.ndarray, total: np.ndarray, squares: np.ndarray, shrink: float, floor: float) -> None:
        size = total.shape[1]
        self.share = n / n.sum()
        self.mean = total / n[:, None]
        scatter = squares - self.mean[:, :, None] * total[:, None, :]
        pooled = scatter.sum(0) / n.sum()
        self.factors = []
        for k in range(2):
            own = scatter[k] / n[k]
            weight = max(shrink, size / (size + n[k]))
            cov = (1 - weight) * own + weight * (pooled + np.diag(np.diag(pooled))) / 2
            self.factors.append(np.linalg.cholesky(cov + floor * np.eye(size)))

    def log_density(self, x: np.ndarray, k: int) -> np.ndarray:
        """Log density up to a constant, from the factor of class ``k``."""
        z = np.linalg.solve(self.factors[k], (x - self.mean[k]).T)
        return -0.5 * (z**2).sum(0) - np.log(np.diag(self.factors[k])).sum()

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        odds = self.log_density(x, 1) - self.log_density(x, 0) + np.log(self.share[1] / self.share[0])
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_quality(statistics: DataFrame, labels: DataFrame, shrink: float = 0.05, floor: float = 1e-4) -> Discriminant | None:
    """Fit on all labelled documents that are not held out.  Tasks send sums and
    products only.  None unless both classes have documents."""
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int"))
    rows = statistics.join(known, F.col("doc_id") == F.col("labelled")).where(~held_out(F.col("doc_id")))

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for label, part in f.groupby("quality"):
                x = np.stack(part["x"])
                values = np.concatenate(([len(x)], x.sum(0), (x.T @ x).ravel()))
                yield pd.DataFrame({"quality": label, "place": np.arange(len(values)), "value": values})

    found = rows.select("quality", "x").mapInPandas(sums, "quality int, place int, value double").groupBy(
        "quality", "place").agg(F.sum("value").alias("value")).toPandas()
    d = len(FEATURES)
    if found["quality"].nunique() < 2:
        return None
    table = found.pivot(index="quality", columns="place", values="value").sort_index().to_numpy()
    return Discriminant(table[:, 0], table[:, 1: d + 1], table[:, d + 1:].reshape(2, d, d), shrink, floor)


def score_quality(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs (doc_id, text)``.

    The score is the probability of label 1, from the whole text alone; from
    ``accept`` on, 1 is predicted.  NULL and empty texts are scored like any
    other, with all statistics 0.  Without labels of both classes every score
    is 0.5.  Repeated rows stay; other columns are ignored."""
    statistics = stored(document_statistics(docs), "statistics")
    return scores(statistics, fit_quality(statistics, labels), accept)


def scores(statistics: DataFrame, model: Discriminant | None, accept: float = ACCEPT) -> DataFrame:
    """The scores that ``model`` gives to ``statistics``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                yield pd.DataFrame({"doc_id": f["doc_id"], "score": model.score(np.stack(f["x"])) if model else 0.5})

    return statistics.mapInPandas(run, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= accept).cast("int"))


def run_score_quality(spark: SparkSession, tables_root: str) -> DataFrame:
    """The quality score of every document."""
    scored = score_quality(read(spark, tables_root, "documents"), read(spark, tables_root, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that the classifier doesn't reject: all of them without labels of
    both classes, and those without an id."""
    statistics = stored(document_statistics(docs), "statistics")
    model = fit_quality(statistics, labels)
    if model is None:
        return docs
    return without_rejected(docs, scores(statistics, model).select("doc_id", (F.col("predicted") == 1).alias("good")))
