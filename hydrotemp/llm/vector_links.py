"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector belongs to it when the two point nearly the
same way.  Vectors close to each other share filters with high probability.  The
directions form a product code: each joins one short codeword per part of the
vector, so the filters that a vector belongs to are found by combining the best
codewords of each part instead of trying every direction.  Vectors are joined on
their filters, and every pair is checked by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotemp.llm.components import components
from hydrotemp.llm.texts import stored
from hydrotemp.llm.vectors import matrix, padded, runs, unit, usable_vectors

#: Vectors compared at once; a filter with more is compared block by block, in separate tasks.
BLOCK = 1500


@dataclass
class CapFilters:
    """Several product codes, each behind a rotation of its own: ``codes[r][part]`` holds codewords as rows."""

    rotations: list[np.ndarray]
    codes: list[list[np.ndarray]]
    threshold: float

    @classmethod
    def build(cls, width: int, rows: int, least_cosine: float = 0.95, recall: float = 0.999, per_table: float = 2.5,
              tables: int = 12, seed: int = 3) -> CapFilters:
        """As many codes as it takes for ``recall`` of the pairs at exactly ``least_cosine`` to share a filter.

        Each code has enough directions for about 40 unrelated vectors in each, and
        ``per_table`` filters for a vector.  There are at least ``tables`` codes.  Where
        comparing all blocks of vectors takes fewer copies of each, one filter holds all.
        """
        rng = np.random.default_rng(seed)
        wanted = max(16.0, rows * per_table / 40)
        parts = int(min(width, max(2, np.ceil(np.log(wanted) / np.log(256)))))
        size = int(np.ceil(wanted ** (1 / parts)))
        cuts = np.linspace(0, width, parts + 1).astype(int)
        made = cls([], [], 0.0)

        def extend(n: int) -> None:
            while len(made.codes) < n:
                made.rotations.append(np.linalg.qr(rng.standard_normal((width, width)))[0])
                made.codes.append([unit(rng.standard_normal((size, b - a))) / np.sqrt(parts)
                                   for a, b in zip(cuts[:-1], cuts[1:], strict=True)])

        extend(tables)
        # Random vectors shall belong to the wanted number of filters: halve the range of thresholds that may do it.
        probe = unit(rng.standard_normal((150, width)))
        tail = NormalDist().inv_cdf(1 - min(0.5, per_table / size**parts)) / np.sqrt(width)
        low, high = 0.7 * tail, min(1.0, 1.3 * tail + 0.05)
        for _ in range(12):
            made.threshold = (low + high) / 2
            if np.mean([len(x) for x in made.filters_of(probe)]) > per_table * tables:
                low = made.threshold
            else:
                high = made.threshold
        made.threshold = low
        if width < 2:
            return made
        # Rotations are independent, so a pair is missed by all codes at the power of the rate at which one misses it.
        left, aside = unit(rng.standard_normal((400, width))), rng.standard_normal((400, width))
        aside = unit(aside - (aside * left).sum(axis=1, keepdims=True) * left)
        right = least_cosine * left + np.sqrt(max(0.0, 1 - least_cosine**2)) * aside
        shared = [len(np.unique(np.intersect1d(a, b) // size**parts))
                  for a, b in zip(made.filters_of(left), made.filters_of(right), strict=True)]
        found = np.mean(shared) / tables
        found -= 2 * np.sqrt(found * (1 - found) / (tables * len(left)))  # on the safe side of the probes' chance
        needed = np.log(1 - recall) / np.log1p(-min(found, 0.999)) if found > 0 else np.inf
        if needed * per_table > max(1000, rows / BLOCK):
            return cls([np.eye(width)], [[np.ones((1, width))]], -np.inf)
        extend(int(np.ceil(needed)))
        return made

    @property
    def total(self) -> int:
        """Number of filters in all codes."""
        return sum(int(np.prod([len(c) for c in parts])) for parts in self.codes)

    def filters_of(self, vectors: np.ndarray) -> list[np.ndarray]:
        """All filters that each unit vector belongs to, as sorted numbers."""
        out: list[list[np.ndarray]] = [[] for _ in vectors]
        base = 0
        for turn, parts in zip(self.rotations, self.codes, strict=True):
            turned, at, scores = vectors @ turn, 0, []
            for c in parts:
                scores.append(turned[:, at : at + c.shape[1]] @ c.T)
                at += c.shape[1]
            rest = np.cumsum([s.max(axis=1) for s in scores][::-1], axis=0)[::-1]  # the most that later parts can add
            for i in range(len(vectors)):
                found, total = np.zeros(1, np.int64), np.zeros(1)
                for k, s in enumerate(scores):
                    least = self.threshold - (rest[k + 1][i] if k + 1 < len(scores) else 0)
                    good = np.flatnonzero(s[i] + total.max(initial=-9) >= least)
                    sums = total[:, None] + s[i][good][None, :]
                    a, b = np.nonzero(sums >= least)
                    found, total = found[a] * s.shape[1] + good[b], sums[a, b]
                out[i].append(np.sort(found) + base)
            base += int(np.prod([len(c) for c in parts]))
        return [np.concatenate(x) for x in out]


def _block_links(a: dict, b: dict | None, this: int, least_cosine: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Links among ``a``, or between ``a`` and ``b``: (id, links counted here, an id that it is connected with)."""
    other = a if b is None else b
    close = a["unit"] @ other["unit"].T >= least_cosine
    if b is None:
        np.fill_diagonal(close, False)
    i, j = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
    if not len(i):
        return
    close = close[np.ix_(i, j)]
    # A pair that shares a lower filter is counted there, so that each link counts once.
    left, right = [a["lists"][x][a["lists"][x] < this] for x in i], [other["lists"][x][other["lists"][x] < this] for x in j]
    lower = np.intersect1d(np.concatenate(left), np.concatenate(right))
    own = close
    if len(lower):
        def marks(lists: list[np.ndarray]) -> np.ndarray:
            m = np.zeros((len(lists), len(lower)), np.float32)
            for row, x in enumerate(lists):
                m[row, np.searchsorted(lower, x[np.isin(x, lower)])] = 1
            return m

        own = close & (marks(left) @ marks(right).T == 0)
    # Spread the smallest id through the links of this block until nothing changes.
    ids, others, top = a["id"][i], other["id"][j], np.iinfo(np.int64).max
    mine, theirs = ids.copy(), others.copy()
    while True:
        new_mine = np.minimum(mine, np.where(close, theirs[None, :], top).min(axis=1))
        new_theirs = np.minimum(theirs, np.where(close, new_mine[:, None], top).min(axis=0))
        if (new_mine == mine).all() and (new_theirs == theirs).all():
            break
        mine, theirs = new_mine, new_theirs
    yield ids, own @ other["copies"][j], mine
    if b is not None:
        yield others, own.T @ a["copies"][i], theirs


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 least_cosine: float = 0.95) -> DataFrame:
    """Per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors found with a cosine of at least
    ``least_cosine``; ``component_id`` is the smallest id that links reach.
    Vectors that cannot be compared (see ``usable_vectors``) link with nothing.
    Equal vectors are compared once and count as often as they occur.  Vectors of
    different lengths are never linked.
    """
    spark = vectors.sparkSession
    usable, width = usable_vectors(vectors, id_col, vector_col)
    marks = [F.xxhash64(F.lit(s), F.col("vector")).alias(f"h{s}") for s in (1, 2)]
    marked = stored(usable.select("id", *marks, "vector"), "marked_vectors")
    distinct = stored(marked.groupBy("h1", "h2").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct_vectors")
    total = distinct.count()
    code = spark.sparkContext.broadcast(CapFilters.build(max(width, 1), total, least_cosine))  # grows with the square root of the rows
    kind = distinct.schema["vector"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                rows, lengths = padded(batch.column("vector"), width)
                # Each length has filters of its own, so vectors of different lengths never meet.
                firsts = lengths * code.value.total
                lists = [x + first for x, first in zip(code.value.filters_of(unit(rows)), firsts, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int64()))],
                                                 [*batch.schema.names, "lists"])

    decoded = stored(distinct.select("id", "copies", "vector").mapInArrow(
        decode, f"id long, copies long, vector {kind}, lists array<long>"), "filters_of_vectors")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    sizes = decoded.select(F.explode("lists").alias("filter")).groupBy("filter").count().where("count > 1").select(
        "filter", blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # Each block meets itself and every other block of its filter once.
    placed = (
        decoded.withColumn("filter", F.explode("lists")).join(sizes, "filter").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("filter", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                (F.col("own") > F.col("other")).alias("second"), "id", "copies", "vector", "lists")
    )
    keys = ["filter", "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, keys):
            this, second = table["filter"][0].as_py(), np.asarray(table["second"])
            rows = {"id": np.asarray(table["id"]), "copies": np.asarray(table["copies"]),
                    "unit": unit(matrix(table["vector"], len(table["vector"][0])))}
            lists = table["lists"].combine_chunks()
            values, bounds = np.asarray(lists.flatten()), np.append(0, np.cumsum(np.asarray(lists.value_lengths())))

            def side(at: np.ndarray) -> dict:
                return {k: v[at] for k, v in rows.items()} | {"lists": [values[bounds[x] : bounds[x + 1]] for x in at]}

            first = side(np.flatnonzero(~second))
            two_blocks = table["i"][0].as_py() != table["j"][0].as_py()
            for found in _block_links(first, side(np.flatnonzero(second)) if two_blocks else None, this, least_cosine):
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], ["id", "links", "near"])

    found = stored(placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        compare, "id long, links long, near long"), "vector_links")
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.where("id != near"), "id", "near")
    classes = distinct.select("h1", "h2", "id", "copies").join(counted, "id", "left").join(
        groups.withColumnRenamed("node", "id"), "id", "left").select(
        "h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    linked = marked.select("id", "h1", "h2").join(classes, ["h1", "h2"]).drop("h1", "h2")
    own_id = F.col("own_id")
    return vectors.select(F.col(id_col).cast("long").alias("own_id")).join(linked, own_id == F.col("id"), "left").select(
        own_id.alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", own_id).alias("component_id"),
        (own_id == F.coalesce("component_id", own_id)).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings, whatever their labels."""
    return vector_links(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
