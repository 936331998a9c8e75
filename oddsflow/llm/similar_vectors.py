"""Near-duplicate embeddings through an inverted multi-index.

Two codebooks, one per half of the vectors, span a grid of cells.  Every vector
lies in the cell of its nearest centres and visits the nearest cells around, in
the order of the summed distances, as many as the target recall takes.  Vectors
that meet in a cell are compared exactly."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow.llm.common import components, read, stored
from oddsflow.llm.vectors import binary_vectors, dimension, matrix, unit

SAMPLE = 4096
RECALL = 0.9995
ROWS_PER_CELL = 1500
MEMBERS_MOST, VISITORS_MOST = 2000, 6000


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(0, (x**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * x @ centres.T)


def fit_codebook(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``k`` clusters (Lloyd's algorithm from evenly spread rows)."""
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)]
    for _ in range(rounds):
        nearest = squared_distances(x, centres).argmin(1)
        for j in range(k):
            if (nearest == j).any():
                centres[j] = x[nearest == j].mean(0)
    return centres


class MultiIndex:
    """A grid of cells over the two halves of unit vectors."""

    def __init__(self, sample: np.ndarray, k: int, threshold: float, recall: float) -> None:
        self.half = sample.shape[1] // 2
        self.k = min(k, len(sample))
        self.books = [fit_codebook(h.copy(), self.k) for h in (sample[:, : self.half], sample[:, self.half:])]
        # Neighbours exactly as far away as a link may be, in random directions.
        noise = np.random.default_rng(1).standard_normal(sample.shape)
        noise -= (noise * sample).sum(1, keepdims=True) * sample
        near = threshold * sample + math.sqrt(max(0, 1 - threshold**2)) * unit(noise)
        costs = self.costs(sample)
        rank = (costs < costs[np.arange(len(sample)), self.own(near)][:, None]).sum(1)
        self.visits = int(np.quantile(rank, recall, method="higher")) + 1

    def costs(self, x: np.ndarray) -> np.ndarray:
        """Summed squared distances to the centres of every cell."""
        one, two = (squared_distances(h, b) for h, b in zip((x[:, : self.half], x[:, self.half:]), self.books, strict=True))
        return (one[:, :, None] + two[:, None, :]).reshape(len(x), -1)

    def own(self, x: np.ndarray) -> np.ndarray:
        return self.costs(x).argmin(1)

    def visited(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest cells of each vector and the greatest cost among them.

        The grid is walked from the nearest pair of centres on (multi-sequence
        order), which here is a partial sort of all its summed costs."""
        costs = self.costs(x)
        n = min(self.visits, costs.shape[1])
        cells = np.argpartition(costs, n - 1, axis=1)[:, :n]
        return cells, np.take_along_axis(costs, cells, 1).max(1)


def _spread(index: MultiIndex, size: int):
    """One row for each vector as a member of its cell and as a visitor."""

    def run(frames):
        for f in frames:
            if not len(f):
                continue
            x = unit(matrix(f["embedding"], size))
            cells, reach = index.visited(x)
            own = index.own(x)
            f = f.assign(reach=reach)
            yield f.assign(cell=own, visitor=False)
            again = np.repeat(np.arange(len(f)), cells.shape[1])
            yield f.iloc[again].assign(cell=cells.ravel(), visitor=True)

    return run


def _link(index: MultiIndex, size: int, threshold: float):
    """Links between the visitors and the members of a cell: ``(a, a, n)`` counts
    links of ``a``, ``(a, b, 0)`` connects two vectors."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        visits = rows["visitor"].to_numpy()
        v, m = rows[visits], rows[~visits]
        if v.empty or m.empty:
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        x, y = unit(matrix(v["embedding"], size)), unit(matrix(m["embedding"], size))
        vid, mid = v["vec_id"].to_numpy(), m["vec_id"].to_numpy()
        linked = (x @ y.T >= threshold) & (vid[:, None] != mid)
        i, j = np.nonzero(linked)
        # A member that does not visit the visitor's own cell gets its link here.
        home = index.own(x)
        costs = index.costs(y)
        one_way = costs[j, home[i]] > m["reach"].to_numpy()[j] * (1 + 1e-12)
        counts = np.bincount(i, m["copies"].to_numpy()[j], len(x)), np.bincount(
            j[one_way], v["copies"].to_numpy()[i[one_way]], len(y))
        # A spanning set of the links: each vector to the smallest id next to it,
        # then whatever links join parts that are still apart.
        ids, code = np.unique(np.concatenate((vid, mid)), return_inverse=True)
        a, b = code[: len(x)][i], code[len(x):][j]
        label, edges = np.arange(len(ids)), []
        while len(a):
            low = label.copy()
            np.minimum.at(low, label[a], label[b])
            np.minimum.at(low, label[b], label[a])
            parts = np.flatnonzero(low < np.arange(len(ids)))
            parts = parts[label[parts] == parts]
            edges.append((parts, low[parts]))
            while (low != low[low]).any():
                low = low[low]
            label = low[label]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
        a, b = (np.concatenate(e) for e in zip(*edges, strict=True)) if edges else (np.zeros(0, int),) * 2
        n = np.concatenate([*counts, np.zeros(len(a))]).astype("int64")
        out = pd.DataFrame({"a": np.concatenate((vid, mid, ids[a])), "b": np.concatenate((vid, mid, ids[b])), "n": n})
        return out[(out.n > 0) | (out.a != out.b)]

    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = RECALL) -> DataFrame:
    """Link vectors of equal label whose cosine is ``threshold`` or more.

    ``vectors`` needs ``vec_id, embedding, label``; other columns are ignored.
    Returns ``vec_id, n_links, component_id, kept``: how many others a vector is
    linked with, the smallest ``vec_id`` reachable over links, and whether that is
    itself.  ``recall`` is the share of neighbours at exactly the threshold whose
    cell a vector visits; a link counts when either end finds the other, and
    nearer neighbours are found more surely still.

    The codebooks are fitted on the ``SAMPLE`` vectors with the smallest hashes;
    all vectors are indexed.  Equal vectors go on as one with a count.  Cells
    are dealt out in blocks of bounded size.  Vectors without a label, NULL, zero,
    of unusual length or with NULL or non-finite components link with nothing;
    an empty table gives no rows."""
    size = dimension(vectors, "embedding")
    usable = binary_vectors(vectors.select("vec_id", "embedding", "label"), "embedding", size)
    rows = stored(usable, "vectors")
    firsts = stored(
        rows.where("embedding is not null and label is not null").groupBy("label", "embedding").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    sample = [r[0] for r in firsts.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()]
    lonely = F.lit(0).cast("long").alias("n_links")
    if not sample:
        return rows.select("vec_id", lonely, F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    k = max(2, math.ceil(math.sqrt(firsts.count() / ROWS_PER_CELL)))
    index = MultiIndex(unit(matrix(sample, size)), min(k, 256), threshold, recall)
    spread = stored(firsts.select("vec_id", "label", "embedding", "copies").mapInPandas(
        _spread(index, size),
        "vec_id long, label " + dict(firsts.dtypes)["label"]
        + ", embedding binary, copies long, reach double, cell long, visitor boolean"), "cells")
    amounts = spread.groupBy(F.col("label").alias("l"), F.col("cell").alias("c")).agg(
        F.ceil(F.count_if(~F.col("visitor")) / MEMBERS_MOST).alias("members"),
        F.ceil(F.count_if("visitor") / VISITORS_MOST).alias("visitors")).where("members > 0")
    block = lambda n: F.array(F.pmod(F.xxhash64("vec_id"), F.col(n)))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    dealt = spread.join(amounts, (F.col("label") == F.col("l")) & (F.col("cell") == F.col("c")))
    dealt = dealt.withColumn("one", F.explode(F.when(F.col("visitor"), every("members")).otherwise(block("members"))))
    dealt = dealt.withColumn("two", F.explode(F.when(F.col("visitor"), block("visitors")).otherwise(every("visitors"))))
    found = stored(dealt.select("label", "cell", "one", "two", "vec_id", "embedding", "copies", "reach", "visitor").groupBy(
        "label", "cell", "one", "two").applyInPandas(_link(index, size, threshold), "a long, b long, n long"), "links")
    counts = found.groupBy(F.col("a").alias("counted")).agg(F.sum("n").alias("n"))
    parts = components(found.select("a", "b"))
    classes = firsts.select(F.col("label").alias("l"), F.col("embedding").alias("e"), F.col("vec_id").alias("first_id"), "copies")
    classes = classes.join(counts, F.col("first_id") == F.col("counted"), "left").join(
        parts, F.col("first_id") == F.col("node"), "left")
    joined = rows.join(classes, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")), "left")
    component = F.coalesce("component", "first_id", "vec_id")
    return joined.select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def run_similar_vectors(spark: SparkSession, tables_root: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return similar_vectors(read(spark, tables_root, "embeddings"))
