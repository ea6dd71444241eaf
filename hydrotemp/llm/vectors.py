"""Which vectors of a table can be compared, and how they reach numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """``id`` and ``vector`` of the rows that can be compared, and the length of the longest vector.

    Null, empty and zero vectors and ones with null or non-finite parts drop out.
    Vectors may differ in length; only those of one length can be compared with each other.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.where(v.isNotNull() & F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
    return rows, rows.agg(F.max(F.size(v))).first()[0] or 0


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column without nulls as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten()).reshape(len(column), width)


def padded(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A list column without nulls as a matrix with zeros after shorter vectors, and each vector's own length."""
    lengths = np.asarray(column.value_lengths())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten())
    return rows, lengths


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows at length one; scaling by the largest part first keeps extreme values from overflowing."""
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key in turn, from batches sorted by ``keys``; a key may span batches."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = np.stack([np.asarray(table[k]) for k in keys])
        edges = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            key = tuple(values[:, a])
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
            last = key
    if held:
        yield pa.concat_tables(held)
