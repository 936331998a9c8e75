"""Nearest neighbours by inner product with randomly rotated one-bit codes.

A vector is rotated and only the signs of its components are kept, packed into
bits, with two scalars: its length and how well the signs match its direction.
They give an estimate of every inner product and a bound on its error; only
vectors that the bounds leave in play are compared exactly."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsflow.llm.common import read, stored
from oddsflow.llm.vectors import binary_vectors, dimension, matrix

ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 20_000, 2000
DEVIATIONS = 2.5


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits of each rotated row, its length and its match."""
    turned = x @ rotation(x.shape[1]).T
    length = np.linalg.norm(turned, axis=1)
    match = np.abs(turned).sum(1) / (length * math.sqrt(x.shape[1]))
    return np.packbits(turned > 0, axis=1), length, match


def estimate(queries: np.ndarray, codes: np.ndarray, length: np.ndarray, match: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (queries by rows) and the bounds of their errors."""
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = queries @ rotation(size).T
    products = (turned.astype(np.float32) @ signs.T) * (length / (match * math.sqrt(size))).astype(np.float32)
    spread = length * np.sqrt(np.maximum(0, 1 - match**2)) / match / math.sqrt(max(1, size - 1))
    return products, DEVIATIONS * np.linalg.norm(queries, axis=1)[:, None].astype(np.float32) * spread.astype(np.float32)


def _search(size: int, k: int):
    """The best ``k`` rows of a block for every query of a block."""

    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(rows):
            q, x = matrix(queries["embedding"], size), matrix(rows["embedding"], size)
            ids, own = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
            codes = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(x), -1)
            length, match = rows["length"].to_numpy(), rows["match"].to_numpy()
            for at in range(0, len(q), 256):
                about, error = estimate(q[at: at + 256], codes, length, match)
                low = about - error
                # One more than k, as the query itself may be among them.
                n = min(k + 1, len(x))
                bar = np.partition(low, len(x) - n, axis=1)[:, len(x) - n]
                open_rows = about + error >= bar[:, None]
                for i in range(len(about)):
                    c = np.flatnonzero(open_rows[i])
                    c = c[ids[c] != own[at + i]]
                    score = (x[c] * q[at + i]).sum(1)
                    best = np.lexsort((ids[c], -score))[:k]
                    found.append((np.full(len(best), own[at + i]), ids[c][best], score[best]))
        a, b, s = (np.concatenate(f) for f in zip(*found, strict=True))
        return pd.DataFrame({"query_id": a, "vec_id": b, "score": s})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query the ``k`` rows with the largest inner products.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored, and
    a row is never its own neighbour.  Returns ``query_id, rank, vec_id, score``;
    the score is the inner product in double precision, ties go to the smaller
    ``vec_id``, and fewer rows than ``k`` give fewer results.

    Every block of queries meets every block of rows in a task of its own, so
    memory is bounded and work is the number of queries times the number of
    codes.  Vectors that are NULL, zero, of unusual length or hold NULL or
    non-finite components take no part; empty tables give no rows."""
    size = dimension(vectors, "embedding")
    usable = lambda df: binary_vectors(df.select("vec_id", "embedding"), "embedding", size).where("embedding is not null")

    def coded(frames):
        for f in frames:
            if len(f):
                codes, length, match = encode(matrix(f["embedding"], size))
                yield f.assign(code=[c.tobytes() for c in codes], length=length, match=match)

    rows = stored(usable(vectors).mapInPandas(
        coded, "vec_id long, embedding binary, code binary, length double, match double"), "codes")
    asked = stored(usable(queries).withColumnRenamed("vec_id", "query_id"), "queries")
    row_blocks = max(1, math.ceil(rows.count() / ROWS_PER_BLOCK))
    query_blocks = max(1, math.ceil(asked.count() / QUERIES_PER_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("one", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")).withColumn(
        "two", every(row_blocks))
    right = rows.withColumn("two", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int")).withColumn(
        "one", every(query_blocks))
    found = left.groupBy("one", "two").cogroup(right.groupBy("one", "two")).applyInPandas(
        _search(size, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_nearest(spark: SparkSession, tables_root: str) -> DataFrame:
    """Neighbours of every twentieth vector among all vectors."""
    vectors = read(spark, tables_root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
