"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per bit position of the word shingles' hashes, set
where more than half of them have it.  Fingerprints within a small number of
differing bits belong together.  Cut into blocks, two such fingerprints must
agree in some blocks, so equal blocks find the pairs and the distance is checked
after.  A group of blocks that very many fingerprints share would give too many
pairs; its members are linked through the fingerprints one bit away instead,
which finds the same groups at a fixed cost per fingerprint.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrotemp.llm.components import components
from hydrotemp.llm.texts import map_texts, stored

RESULT = T.StructType([T.StructField("fingerprint", T.LongType())])
_SLICE = 1 << 16


def text_fingerprint(text: bytes, words_per_shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of one text as an unsigned number; 0 for a text without words.

    ASCII capitals count as small letters, words end at ASCII blanks, and a text
    shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    for start in range(0, total, _SLICE):
        part = words[start : start + _SLICE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, keep: list[str], text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """Struct ``row`` (the columns in ``keep``) and struct ``result`` with the fingerprint as a signed long."""

    def run(texts: pa.Array) -> dict:
        marks = [text_fingerprint(t.as_py() or b"", words_per_shingle) for t in texts.cast(pa.binary())]
        return {"fingerprint": np.array(marks, dtype=np.uint64).view(np.int64)}

    return map_texts(docs, text_col, keep, run, RESULT)


def _block_keys(blocks: int, shared: int) -> list[Column]:
    """One key per choice of ``shared`` of the ``blocks`` parts of a fingerprint ``f``."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    chosen = [sum(masks[i] for i in c) for c in combinations(range(blocks), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return [F.struct(F.lit(i).alias("t"), F.col("f").bitwiseAND(F.lit(m).cast("long")).alias("part"))
            for i, m in enumerate(signed)]


def fingerprint_links(marks: DataFrame, max_bits: int = 2, spare_blocks: int = 2, crowded: int = 200) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``f`` at most ``max_bits`` apart.

    With ``max_bits + spare_blocks`` blocks, fingerprints that close agree in at
    least ``spare_blocks`` of them, and two equal blocks of four are rare by
    chance.  Groups of more than ``crowded`` fingerprints are linked exactly by
    shared neighbours: ones two bits apart have a fingerprint between them that
    is one bit from each.  That holds for ``max_bits`` of 2; beyond it the
    blocks of crowded groups are compared pair by pair.
    """
    keyed = marks.select("f", F.explode(F.array(*_block_keys(max_bits + spare_blocks, spare_blocks))).alias("k"))
    sizes = keyed.groupBy("k").count().where("count > 1")
    few = sizes if max_bits != 2 else sizes.where(F.col("count") <= crowded)
    paired = keyed.join(few.select("k"), "k")
    left, right = paired.select("k", F.col("f").alias("a")), paired.select("k", F.col("f").alias("b"))
    links = left.join(right, "k").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")
    if max_bits != 2:
        return links.distinct()
    many = keyed.join(sizes.where(F.col("count") > crowded).select("k"), "k", "left_semi").select("f").distinct()
    around = [F.col("f"), *[F.col("f").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long"))
                            for i in range(64)]]
    near = many.select("f", F.explode(F.array(*around)).alias("middle"))
    # All fingerprints around one middle are within two bits of each other: a link to the least one is enough.
    least = near.groupBy("middle").agg(F.min("f").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = near.join(least, "middle").where("f != b").select(F.col("f").alias("a"), "b")
    return links.unionByName(stars).distinct()


def group_fingerprints(marked: DataFrame, id_col: str, max_bits: int = 2) -> DataFrame:
    """``f``, ``c`` and ``component_id`` for every distinct fingerprint of ``marked`` (``id_col``, ``f``).

    ``c`` is the smallest fingerprint in the group and tells groups apart.  The
    component id is the smallest document id in it: null where all are null, and
    shared by groups whose documents repeat an id.  Equal fingerprints are one
    node, so copies cost nothing beyond the first grouping.
    """
    marks = stored(marked.groupBy("f").agg(F.min(id_col).alias("least")), "fingerprints")
    links = fingerprint_links(marks.select("f"), max_bits)
    found = components(links, "a", "b").withColumnsRenamed({"node": "f", "component": "c"})
    placed = marks.join(found, "f", "left").select("f", "least", F.coalesce("c", "f").alias("c"))
    lowest = placed.groupBy("c").agg(F.min("least").alias("component_id"))
    return placed.join(lowest, "c").select("f", "c", "component_id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Per document: ``id_col``, the fingerprint in hexadecimal, and the smallest id of its group.

    Null and empty texts have fingerprint zero and form one group with any text
    that comes within ``max_bits`` of it.  Rows that repeat an id stay.
    """
    marked = stored(fingerprints(docs, [id_col], text_col, words_per_shingle).select(
        F.col("row").getField(id_col).alias("id"), F.col("result.fingerprint").alias("f")), "marked_documents")
    groups = group_fingerprints(marked, "id", max_bits)
    return marked.join(groups, "f").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
