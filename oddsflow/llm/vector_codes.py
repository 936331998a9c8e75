"""Vectors compressed to one codebook entry per part, with adaptive distance bounds.

Each part of a vector keeps its closest entries, lower bounds on the distances to them
and one bound for all others.  When the codebooks move, the bounds move along; distances
are computed again only where the bounds no longer prove which entry is nearest, and then
in whole numbers, so that results don't depend on rounding."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow.llm.common import forget, read, stored_at

# Components are held within this, so that sums of squares fit 64 bits.
LARGEST = 1 << 25
# Share of the undecided parts that the kept entries should be enough for.
DECIDED = 0.95
STATE = "near binary, low binary, asked binary, error long"


def whole_vectors(vectors: DataFrame, scale: int, parts: int) -> tuple[DataFrame, int]:
    """``vec_id, label, x`` with every component as ``floor(scale * component)``, and the
    length of ``x``: that of most vectors, filled with zeros to a multiple of ``parts``.
    Vectors that are NULL, of another length or hold NULL, NaN or infinite components are
    left out."""
    whole = lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(v.cast("double") * scale))).cast("int")
    odd = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    usable = vectors.where(F.size("embedding") > 0).where(~F.exists("embedding", odd))
    top = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = top["n"] if top else 0
    full = -(-size // parts) * parts
    x = F.concat(F.transform("embedding", whole), F.array_repeat(F.lit(0), full - size))
    return usable.where(F.size("embedding") == size).select("vec_id", "label", x.alias("x")), full


def _columns(batch: pa.RecordBatch, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of a batch by part, their kept entries and lower bounds."""
    rows = batch.num_rows
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, parts, -1)
    near = np.frombuffer(b"".join(batch.column("near").to_pylist()), np.uint8).reshape(rows, parts, -1)
    low = np.frombuffer(b"".join(batch.column("low").to_pylist()), np.float32).reshape(rows, parts, -1)
    return x, near, low


def _below(x: np.ndarray) -> np.ndarray:
    """``x`` as 32-bit floats that are surely no larger."""
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def reassign(x: np.ndarray, near: np.ndarray, low: np.ndarray, books: np.ndarray,
             moved: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entries after the codebooks moved.

    ``near`` holds each part's closest entries, the assigned one first; ``low[j]`` bounds
    the distance to ``near[j + 1]``, the last one that to all entries not kept.  Returns
    both anew, how many kept entries had to be asked (all but the assigned one count; the
    full number stands for the whole codebook) and the squared distances."""
    part = np.arange(x.shape[1])[None, :, None]
    kept = near.shape[2]
    drift = np.concatenate((moved[part, near[:, :, 1:]], np.broadcast_to(moved.max(1)[None, :, None], near[:, :, :1].shape)), 2)
    low = _below(low - drift)
    low = np.minimum.accumulate(low[:, :, ::-1], 2)[:, :, ::-1].copy()
    near = near.copy()
    error = ((x - books[part[:, :, 0], near[:, :, 0]]) ** 2).sum(2)
    asked = (low <= np.sqrt(error)[:, :, None] * (1 + 1e-12)).sum(2)
    for n in range(1, kept + 1):
        i, p = np.nonzero(asked == n)
        if not len(i):
            continue
        among = near[i, p, : n + 1] if n < kept else np.broadcast_to(np.arange(books.shape[1], dtype=np.uint8), (len(i), books.shape[1]))
        square = ((x[i, p][:, None] - books[p[:, None], among]) ** 2).sum(2)
        order = np.lexsort((among, square), axis=1)
        among, square = np.take_along_axis(among, order, 1), np.take_along_axis(square, order, 1)
        error[i, p] = square[:, 0]
        keep = min(kept, among.shape[1])
        near[i, p, :keep] = among[:, :keep]
        bounds = _below(np.sqrt(square[:, 1: kept + 1]))
        if n == kept:
            low[i, p] = np.inf  # where the codebook has no more entries than are kept
        low[i, p, : bounds.shape[1]] = bounds
    return near, low, asked, error


def _assign(books: np.ndarray, moved: np.ndarray, kept: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, near, low = _columns(batch, len(books))
            # Bounds are ordered, so the last one kept also holds for what is dropped.
            near, low, asked, error = reassign(x, near[:, :, :kept], low[:, :, :kept], books, moved)
            binary = lambda a, t: pa.array([r.tobytes() for r in a.astype(t)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], binary(near, np.uint8), binary(low, np.float32), binary(asked, np.uint8),
                 pa.array(error.sum(1))], [*batch.schema.names[:3], "near", "low", "asked", "error"])

    return run


def _sums(parts: int, entries: int, kept: int):
    """Per task: sums and counts of the parts assigned to each entry, and how often each
    number of kept entries was asked (``part`` -1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, asked = None, np.zeros(kept + 1, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x, near, _ = _columns(batch, parts)
            place = (np.arange(parts) * entries + near[:, :, 0]).ravel()
            x = np.concatenate((x, np.ones((*x.shape[:2], 1), np.int64)), 2).reshape(len(place), -1)
            # Sums of a batch stay below 2**53, so doubles hold them exactly.
            found = np.stack([np.bincount(place, x[:, j], parts * entries) for j in range(x.shape[1])], 1).astype(np.int64)
            total = found if total is None else total + found
            asked += np.bincount(np.frombuffer(b"".join(batch.column("asked").to_pylist()), np.uint8), minlength=kept + 1)
        if total is not None:
            row, at = (a.ravel() for a in np.indices(total.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((a, b))) for a, b in (
                    (row, np.full(kept + 1, -1)), (at, np.arange(kept + 1)), (total.ravel(), asked))], ["entry", "at", "total"])

    return run


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
             scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors (vec_id, embedding, label)`` and the codebooks, of at most
    256 ``entries`` each.

    Vectors are cut into ``parts`` of equal length.  A part's codebook starts as that part
    of the vectors with the smallest ids; each round assigns every part to its nearest
    entry (the lower one in a tie) and moves the entries to the rounded-down means of
    their parts; entries without parts stay.  Returns ``vec_id, label, code, error``, a
    byte of ``code`` per part and the summed squared distances, in whole numbers of
    ``1 / scale``, and the codebooks as an array by part, entry and component.

    ``whole_vectors`` says which vectors are left out.  Components beyond ``LARGEST`` are
    held at it.  With fewer vectors than ``entries`` the codebooks are smaller; an empty
    table gives no rows and empty codebooks.  Repeated rows stay.  Every round is stored,
    so lost executors cost one round; only sums per entry reach the driver."""
    whole, size = whole_vectors(vectors, scale, parts)
    start, path = stored_at(whole, "vectors")
    first = [r["x"] for r in start.orderBy("vec_id", "x").limit(entries).select("x").collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, size // parts).swapaxes(0, 1)
    kept = max(1, min(entries // 4, len(first)))
    unknown = np.full((parts, kept), -np.inf, np.float32).tobytes()
    state = start.select("vec_id", "label", "x", F.lit(bytes(parts * kept)).alias("near"), F.lit(unknown).alias("low"))
    moved = np.zeros(books.shape[:2])
    schema = f"vec_id long, label {dict(vectors.dtypes)['label']}, x array<int>, {STATE}"
    for step in range(rounds + 1):
        old = path
        state, path = stored_at(state.mapInArrow(_assign(books, moved, kept), schema), "codes")
        forget(state.sparkSession, old)
        if step == rounds or not first:
            break
        found = state.mapInArrow(_sums(parts, len(first), kept), "entry long, at long, total long").groupBy(
            "entry", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        total = {(r["entry"], r["at"]): int(r["total"]) for r in found}
        new = books.copy()
        for p, e in np.ndindex(new.shape[:2]):
            row = p * len(first) + e
            if count := total[row, new.shape[2]]:
                new[p, e] = [total[row, j] // count for j in range(new.shape[2])]
        # A little more than the distance, for rounding.
        moved = np.sqrt(((new - books) ** 2).sum(2)) * (1 + 1e-9)
        books = new
        asked = np.array([total[-1, n] for n in range(kept + 1)])
        if step and asked[1:].sum():
            enough = int(np.searchsorted(np.cumsum(asked[1:]), DECIDED * asked[1:].sum())) + 1
            kept = max(min(kept, enough + 1), min(kept, entries // 8), 1)
    code = F.concat(*(F.substring("near", p * kept + 1, 1) for p in range(parts)))  # the first entry kept of each part
    return state.select("vec_id", "label", code.alias("code"), "error"), books


def code_report(vectors: DataFrame) -> DataFrame:
    """Each vector's code in hexadecimal digits, its error, the error of all vectors with
    its label (NULL is one, too) and a digest of the codebooks."""
    codes, books = compress(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of")).agg(
        F.sum(F.col("error").cast("decimal(38,0)")).cast("long").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def run_code_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """Codes of all embeddings."""
    return code_report(read(spark, tables_root, "embeddings"))
