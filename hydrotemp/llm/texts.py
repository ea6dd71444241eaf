"""Shared ways to run a text model over a whole table and to draw bounded labelled samples.

Texts travel to Python as Arrow batches.  Models work on their UTF-8 bytes with
numpy, a bounded number of rows and bytes at a time, so that one very long text
or a batch of long ones does not outgrow a worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrotemp.session import fresh_table_path

#: Rows and bytes that a model sees at once.
CHUNK_ROWS, CHUNK_BYTES = 256, 8_000_000

#: Arrow types of the fields a model may return.
ARROW = {
    "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64(),
    "double": pa.float64(), "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()), "array<string>": pa.list_(pa.string()),
}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared table folder and read it back, which cuts its lineage."""
    path = fresh_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id's decimal text, modulo ``modulus``: a split that does not depend on the engine."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus


def unused_name(name: str, columns: Sequence[str]) -> str:
    """``name``, lengthened until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and the n + 1 offsets between them; nulls are empty."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``CHUNK_ROWS`` rows and about ``CHUNK_BYTES`` bytes; a longer text stands alone."""
    if not len(texts):
        return
    ends = np.cumsum(np.diff(utf8_bytes(texts)[1]))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + CHUNK_BYTES, side="right"))
        stop = min(max(stop, start + 1), start + CHUNK_ROWS, len(texts))
        yield start, stop
        start = stop


def map_texts(
    docs: DataFrame,
    text_col: str,
    keep: Sequence[str],
    score: Callable[[pa.Array], dict[str, pa.Array | np.ndarray | list]],
    fields: T.StructType,
) -> DataFrame:
    """Score every text: a row per input row with struct ``row`` (the columns in ``keep``) and struct ``result``.

    ``score`` gets a string array and returns one array per field.  Nesting the
    kept columns means that no name of theirs can clash with a result's.
    """
    sent = docs.select(
        F.col(text_col).cast("string").alias("text"), F.struct(*[F.col(c) for c in keep if c != text_col]).alias("row")
    )
    with_text = text_col in keep
    row_type = sent.schema["row"].dataType
    schema = T.StructType([T.StructField("row", row_type), T.StructField("result", fields)])
    if with_text:
        schema.add("text", T.StringType())
    kinds = [ARROW[f.dataType.simpleString()] for f in fields]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = batch.column("text"), batch.column("row")
            for start, stop in chunks(texts):
                part = texts.slice(start, stop - start)
                found = score(part)
                columns = [pa.array(found[n], type=k) if not isinstance(found[n], pa.Array) else found[n].cast(k)
                           for n, k in zip(names, kinds, strict=True)]
                out = [rows.slice(start, stop - start), pa.StructArray.from_arrays(columns, names)]
                yield pa.RecordBatch.from_arrays([*out, part] if with_text else out,
                                                 ["row", "result", "text"] if with_text else ["row", "result"])

    scored = sent.mapInArrow(run, schema)
    if not with_text:
        return scored
    order = [F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in keep]
    return scored.select(F.struct(*order).alias("row"), "result")


def hash_share(id_col: str, seed: int) -> Column:
    """A repeatable number in [0, 1) for each id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def class_sample(rows: DataFrame, id_col: str, class_col: str, per_class: int, seed: int = 7) -> DataFrame:
    """About ``per_class`` rows of each class, chosen by a hash of the id; smaller classes whole.

    ``weight`` says how many rows of its class each chosen row stands for.
    Needs one count per class on the driver, which the number of classes bounds.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(class_col).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0).withColumn("weight", F.lit(1.0))
    chosen, weight = F.lit(False), F.lit(1.0)
    for value, n in counts.items():
        same = F.col(class_col) == F.lit(value)
        chosen = chosen | (same & (hash_share(id_col, seed) < min(1.0, per_class / n)))
        weight = F.when(same, F.lit(max(1.0, n / per_class))).otherwise(weight)
    return rows.where(chosen).withColumn("weight", weight)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """A bounded sample of labelled texts: ``id``, ``label`` (0 or 1), ``weight`` and the whole ``text``.

    The labels are sampled first.  The sample has about twice ``per_class`` rows,
    so it is broadcast and the texts of the other documents do not move.
    """
    known = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    )
    chosen = class_sample(known, "id", "label", per_class)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(chosen), "id").select("id", "label", "weight", "text"), "labelled_sample")
