"""Nearest vectors by a forest of hash prefixes.

Every tree gives a vector a long string of bits, each the side of a random
plane, and keeps the strings in a sorted array.  A query goes down each tree to
the longest prefix that it shares with an entry.  From there all trees are
climbed together, one bit at a time, and each step widens the range of entries
with the same prefix.  The climb ends when the ranges hold enough candidates;
these are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrotemp.llm.vectors import matrix, usable_vectors

#: Rows that one forest holds, and queries that are put to it in one task.
SHARD_ROWS, QUERY_ROWS = 16384, 2048


class PrefixForest:
    """Sorted bit strings of ``vectors`` in ``trees`` trees.

    The largest inner product is sought, so each vector gets one more part that
    brings all of them to the length of the longest; for a query that part is zero.
    """

    def __init__(self, vectors: np.ndarray, trees: int = 32, bits: int = 32, seed: int = 9):
        self.vectors, self.bits = vectors, bits
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * bits))
        squares = (vectors**2).sum(axis=1)
        missing = np.sqrt(squares.max() - squares)
        keys = self._strings(np.column_stack([vectors, missing]))
        self.order = np.argsort(keys, axis=0, kind="stable").T
        self.keys = np.take_along_axis(keys.T, self.order, axis=1)

    def _strings(self, rows: np.ndarray) -> np.ndarray:
        signs = (rows @ self.planes > 0).reshape(len(rows), -1, self.bits)
        return signs.astype(np.int64) @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))

    def ranges(self, queries: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last entry per query and tree once all trees together hold at least ``least`` entries."""
        keys = self._strings(np.column_stack([queries, np.zeros(len(queries))]))
        low, high = np.zeros(keys.shape, np.int64), np.zeros(keys.shape, np.int64)
        open_ = np.arange(len(queries))
        for cut in range(self.bits + 1):  # from whole strings up to the empty prefix
            first = keys[open_] >> cut << cut
            for t in range(keys.shape[1]):
                low[open_, t] = np.searchsorted(self.keys[t], first[:, t])
                high[open_, t] = np.searchsorted(self.keys[t], first[:, t] + (1 << cut))
            open_ = open_[(high[open_] - low[open_]).sum(axis=1) < least]
            if not len(open_):
                break
        return low, high

    def search(self, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> list[np.ndarray]:
        """(query id, id, inner product) of the best ``k`` candidates of each query, never the query itself."""
        low, high = self.ranges(queries, max(int(share * len(ids)), 4 * k))
        found: list[list[np.ndarray]] = [[], [], []]
        for q, query in enumerate(queries):
            seen = np.zeros(len(ids), bool)
            for order, a, b in zip(self.order, low[q], high[q], strict=True):
                seen[order[a:b]] = True
            at = np.flatnonzero(seen & (ids != query_ids[q]))
            score = self.vectors[at] @ query
            if len(at) > k:  # all that may tie with the k-th stay until scores are summed alike for equal vectors
                near = score >= np.partition(score, -k)[-k] - 1e-9 * max(1.0, np.abs(score).max())
                at = at[near]
            score = (self.vectors[at] * query).sum(axis=1)
            top = np.lexsort((ids[at], -score))[:k]
            for out, x in zip(found, (np.full(len(top), query_ids[q]), ids[at[top]], score[top]), strict=True):
                out.append(x)
        return [np.concatenate(x) if x else np.zeros(0) for x in found]


def nearest(vectors: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
            share: float = 1.2) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that meets ``is_query`` (SQL over ``id``).

    Gives ``query_id``, ``rank`` from 1, ``id_col`` and ``score``; ties go to the
    smaller id.  Rows are dealt to shards with a forest each, and blocks of
    queries visit every shard.  ``share`` is how many entries the trees of a
    shard offer together before the climb ends, against its rows.  The default
    finds over 95 in 100 true neighbours even where vectors point in all
    directions alike and none has a close neighbour, at the price of scoring most
    rows; clustered vectors do with a small part of it.  Vectors
    that cannot be compared (see ``usable_vectors``) take no part; a query meets
    vectors of its own length only.
    """
    usable, _ = usable_vectors(vectors, id_col, vector_col)
    rows = usable.withColumn("vector", F.col("vector").cast("array<double>")).withColumn("width", F.size("vector"))
    asked = rows.where(is_query)
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    def find(entries: pa.Table, queries: pa.Table) -> pa.Table:
        if not entries.num_rows or not queries.num_rows:
            found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        else:
            width = len(entries["vector"][0])
            forest = PrefixForest(matrix(entries["vector"], width))
            found = forest.search(np.asarray(entries["id"]), np.asarray(queries["id"]), matrix(queries["vector"], width), k, share)
        return pa.table({"query_id": found[0].astype(np.int64), "id": found[1].astype(np.int64), "score": found[2].astype(float)})

    keys = ["width", "shard", "block"]
    pairs = dealt(rows, "shard", shards, "block", blocks).groupBy(*keys).cogroup(
        dealt(asked, "block", blocks, "shard", shards).groupBy(*keys)).applyInArrow(
        find, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "id % 20 = 0")
