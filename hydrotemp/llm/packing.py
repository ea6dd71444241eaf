"""Packing documents into training sequences along a space-filling curve.

Every document becomes a vector of hashed token counts, projected to a few
dimensions.  A Hilbert curve through that space gives each vector one number, and
close numbers mean close vectors.  Documents are laid end to end in that order
and the line is cut every ``size`` tokens, so a sequence holds neighbours and
none but the last needs padding.  The last one is cut into powers of two, which
need none either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrotemp.llm.texts import map_texts, stored
from hydrotemp.llm.tokens import read_tokenizer, worker_tokenizer

DIMENSIONS, BITS = 4, 12


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of integer points (rows, each coordinate below 2**bits) on the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the turns of the curve, from the largest cubes down
        p = q - 1
        for i in range(n):
            flip = (x[i] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(flip, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):  # Gray code to place
        x[i] ^= x[i - 1]
    t = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        t ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= t
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def _directions(vocabulary: int, seed: int = 11) -> np.ndarray:
    """A random direction for each token's hash: 2**16 of them, whatever the vocabulary."""
    rows = np.random.default_rng(seed).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)
    return rows[(np.arange(vocabulary, dtype=np.int64) * 0x9E3779B1 >> 7) & 0xFFFF]


def tokenized(docs: DataFrame, keep: list[str], definition: str, end_id: int, text_col: str = "text") -> DataFrame:
    """``row`` (the kept columns), ``tokens``, the packed ``ids`` with ``end_id`` last, and the curve ``key``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # the tokenizer's file, a few MB
    fields = T.StructType([T.StructField("tokens", T.LongType()), T.StructField("key", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    tables: dict[str, np.ndarray] = {}

    def run(texts: pa.Array) -> dict:
        tok = worker_tokenizer(shared.value)
        if "directions" not in tables:
            tables["directions"] = _directions(tok.full.get_vocab_size())
        end = np.array([end_id], dtype=tok.width).tobytes()
        packed = [tok.ids(t.as_py()) + end for t in texts]
        middle = np.zeros((len(packed), DIMENSIONS))
        for i, p in enumerate(packed):
            ids = np.frombuffer(p, tok.width)
            for start in range(0, len(ids), 1 << 18):
                middle[i] += tables["directions"][ids[start : start + (1 << 18)]].sum(axis=0)
            middle[i] /= len(ids)
        cells = ((np.arctan(8 * middle) / np.pi + 0.5) * (1 << BITS)).astype(np.int64).clip(0, (1 << BITS) - 1)
        size = tok.width.itemsize
        return {"tokens": [len(p) // size for p in packed], "key": hilbert_key(cells), "ids": packed}

    return map_texts(docs, text_col, keep, run, fields).select("row", "result.*")


def lay_out(rows: DataFrame) -> DataFrame:
    """``uid`` and ``at``: tokens before each row when all rows lie end to end in the order of ``key``, ``uid``.

    Rows are range-sorted into parts; each part sums its own rows, and one row per part goes into the parts' sum.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = stored(rows.repartitionByRange(n, "key", "uid").withColumn("part", F.spark_partition_id()), "curve_parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("part").agg(F.sum("tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("part").orderBy("key", "uid").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("ahead", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).join(
        F.broadcast(starts), "part").select("uid", (F.col("first") + F.col("ahead")).alias("at"))


def sequence_starts(total: int, size: int) -> tuple[int, list[int]]:
    """Number of full sequences, and where each shorter one begins: the rest, cut into powers of two."""
    full, starts, at = total // size, [], total // size * size
    for b in range(size.bit_length(), -1, -1):
        if (total - full * size) >> b & 1:
            starts.append(at)
            at += 1 << b
    return full, starts


def pack_documents(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", size: int = 4096, end_id: int = 2
) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens; every id lies in exactly one piece.

    Per piece: ``id_col``, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` as
    little-endian unsigned 32-bit numbers.  A null or empty text is the end id
    alone.  Rows that repeat an id are packed each on their own.
    """
    spark = docs.sparkSession
    found = tokenized(docs, [id_col], definition, end_id, text_col).select(
        F.monotonically_increasing_id().alias("uid"), F.col("row").getField(id_col).alias("id"), "tokens", "key", "ids")
    rows = stored(found, "tokenized")
    width = worker_tokenizer(definition).width
    places = lay_out(rows.select("uid", "key", "tokens"))
    total = rows.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    full, tail = sequence_starts(total, size)
    id_type = rows.schema["id"].dataType
    schema = T.StructType([T.StructField("id", id_type)] + [
        T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")
    ] + [T.StructField("ids", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, at in enumerate(batch.column("at").to_pylist()):
                ids = np.frombuffer(batch.column("ids")[i].as_buffer(), width)
                first, end = at // size, at + len(ids)
                edges = np.arange(first, min(-(-end // size), full) + 1, dtype=np.int64) * size
                numbers = np.arange(first, first + len(edges))
                if end > full * size:
                    keep = edges < full * size
                    edges = np.concatenate([edges[keep], tail])
                    numbers = np.concatenate([numbers[keep], full + np.arange(len(tail))])
                use = (edges < end) & (np.append(edges[1:], total) > at)
                edges, numbers = edges[use].astype(np.int64), numbers[use].astype(np.int64)
                starts = np.maximum(edges, at) - at
                stops = np.append(starts[1:], len(ids))
                for s in range(0, len(starts), 256):  # bounded batches for very long documents
                    a, b = starts[s : s + 256], stops[s : s + 256]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch.column("id")[i].as_py()] * len(a), batch.schema.field("id").type),
                        pa.array(a), pa.array(b - a), pa.array(np.full(len(a), len(ids))), pa.array(numbers[s : s + 256]),
                        pa.array(a + at - edges[s : s + 256]),
                        pa.array([ids[x:y].astype("<u4").tobytes() for x, y in zip(a, b, strict=True)], pa.binary()),
                    ], schema.names)

    return rows.select("uid", "id", "ids").join(places, "uid").select("id", "at", "ids").mapInArrow(
        cut, schema).withColumnRenamed("id", id_col)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, read_tokenizer("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
