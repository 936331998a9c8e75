"""Embedding columns as checked binary vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension(vectors: DataFrame, column: str) -> int:
    """The length most vectors have (the smaller one in a tie); 0 without any."""
    top = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("n")).count().orderBy(
        F.desc("count"), "n").first()
    return top["n"] if top else 0


def binary_vectors(vectors: DataFrame, column: str, size: int) -> DataFrame:
    """``vectors`` with ``column`` as binary of ``size`` doubles.  Rows whose
    vector is NULL, zero, of another length, or has NULL, infinite or NaN
    components get NULL."""
    names = vectors.columns
    place = names.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(place)
            fits = pc.fill_null(pc.equal(pc.list_value_length(lists), size), False).to_numpy(zero_copy_only=False)
            rows = np.flatnonzero(fits)
            values = lists.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            x = values.reshape(len(rows), size)
            good = np.isfinite(x).all(1) & (np.abs(x).max(1, initial=0) > 0)
            out: list[bytes | None] = [None] * batch.num_rows
            for i, v in zip(rows[good].tolist(), x[good], strict=True):
                out[i] = v.tobytes()
            columns = [pa.array(out, pa.binary()) if k == place else c for k, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = ", ".join(f"`{c}` {'binary' if c == column else t}" for c, t in vectors.dtypes)
    return vectors.mapInArrow(run, schema)


def matrix(binary, size: int) -> np.ndarray:
    """Binary vectors of a batch as rows of a matrix."""
    return np.frombuffer(b"".join(binary), np.float64).reshape(-1, size)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow or underflow on the way."""
    x = x / np.abs(x).max(1, keepdims=True, initial=1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)
