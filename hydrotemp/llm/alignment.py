"""Alignment of two tokenizers' tokens over the same text.

Both token lists become arrays of the byte offsets at which tokens end.  Where the
tokenizers agree, the arrays hold the same numbers at a constant shift between
their indexes, so slices of doubling length are compared at that shift and whole
stretches of one-to-one tokens are skipped at once.  Where they differ, the tokens
are walked one by one to the next common end, which gives the new shift.

An id pair's count, the number of documents that link it, is a grouped count of
each document's distinct pairs.  Frequent pairs are then looked up in a broadcast
table of bounded size, and only links of the others are shuffled.
"""

from __future__ import annotations

import hashlib
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrotemp.llm.texts import map_texts, stored
from hydrotemp.llm.tokens import (
    ByteTokenizer, read_model, read_tokenizer, text_pieces, token_bytes, worker_tokenizer,
)

#: Id pairs that are looked up by broadcast, some 50 MB at most; links of rarer pairs are joined by a shuffle.
SHARED_PAIRS = 1_000_000


class PieceTokenizer:
    """A sentencepiece model whose pieces never cross a blank between two words, and the bytes behind its ids."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.bytes = [
            bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace("▁", " ").encode() for i in ids]


def align(a: list[int], b: list[int]) -> tuple[list[tuple[int, int, int, int, int]], list[int], list[int]]:
    """Groups and links of two rising lists of token ends that finish at the same offset.

    Groups come as stretches ``(i, j, same, i_stop, j_stop)``: from tokens ``i`` and
    ``j`` on, ``same`` tokens stand one to one; those after them, up to the stops,
    form one irregular group, if there are any.  The two other lists hold the
    indexes of every two tokens that overlap within the irregular groups.
    """
    stretches, links_a, links_b = [], [], []
    i = j = 0
    n = len(a)
    while i < n:
        first, shift, step = i, j - i, 8
        while i + step <= n and a[i : i + step] == b[i + shift : i + shift + step]:
            i += step
            step *= 2
        while step > 1:  # the difference lies within the last slice
            step //= 2
            if i + step <= n and a[i : i + step] == b[i + shift : i + shift + step]:
                i += step
        same, j = i - first, i + shift
        while i < n:  # step to whichever token ends first until both end together
            links_a.append(i)
            links_b.append(j)
            x, y = a[i], b[j]
            i += x <= y
            j += y <= x
            if x == y:
                break
        stretches.append((first, first + shift, same, i, j))
    return stretches, links_a, links_b


def with_single_links(
    stretches: list[tuple[int, int, int, int, int]], links_a: list[int], links_b: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """The links of ``align`` and those of the one-to-one tokens."""
    starts_a, starts_b, same = np.array(stretches, np.int64)[:, :3].T
    inside = np.arange(same.sum()) - np.repeat(np.cumsum(same) - same, same)
    return (np.concatenate([np.repeat(starts_a, same) + inside, np.array(links_a, np.int64)]),
            np.concatenate([np.repeat(starts_b, same) + inside, np.array(links_b, np.int64)]))


class Aligner:
    """Aligns a byte-level BPE (A) with a sentencepiece model (B) over one text after the other."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = worker_tokenizer(definition, ByteTokenizer), PieceTokenizer(model)
        self.bytes_a = [b""] * self.a.full.get_vocab_size()
        for token, i in token_bytes(definition).items():
            self.bytes_a[i] = token
        self.length_a, self.length_b = (np.array([len(t) for t in x]) for x in (self.bytes_a, self.b.bytes))
        self.names_a, self.names_b = ([str(i) for i in range(len(x))] for x in (self.bytes_a, self.b.bytes))
        self.named_a = [n + "|" for n in self.names_a]

    def _grouped(self, a: list[int], b: list[int], stretches: list[tuple]) -> list[str]:
        groups: list[str] = []
        first, second = [self.named_a[x] for x in a], [self.names_b[x] for x in b]
        for i, j, same, i_stop, j_stop in stretches:
            if same:
                groups += map(add, first[i : i + same], second[j : j + same])
            i, j = i + same, j + same
            if i < i_stop:
                left = self.names_a[a[i]] if i_stop == i + 1 else ",".join([self.names_a[x] for x in a[i:i_stop]])
                right = second[j] if j_stop == j + 1 else ",".join(second[j:j_stop])
                groups.append(f"{left}|{right}")
        return groups

    def text(self, text: str | None) -> dict:
        """Counts, the digest of the groups, and each linked id pair with its number of links.

        A text that is null or empty, or whose tokens do not spell a blank and the
        text in both tokenizers, has no tokens.
        """
        none = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pairs": [], "times": []}
        digest, found, times, total = hashlib.sha256(), [], [], dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], 0)
        for piece in text_pieces(" " + text if text else ""):
            # Both tokenizers split at the blank that every piece begins with; B adds it itself.
            a, b = self.a.piece_ids(piece), self.b.model.encode(piece[1:])
            spelled = piece.encode()
            if b"".join([self.bytes_a[x] for x in a]) != spelled or b"".join([self.b.bytes[x] for x in b]) != spelled:
                return none
            ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
            stretches, links_a, links_b = align(np.cumsum(self.length_a[ids_a]).tolist(), np.cumsum(self.length_b[ids_b]).tolist())
            links_a, links_b = with_single_links(stretches, links_a, links_b)
            groups = self._grouped(a, b, stretches)
            digest.update((";" * (total["n_groups"] > 0) + ";".join(groups)).encode())
            for name, n in zip(total, (len(a), len(b), len(groups), len(links_a)), strict=True):
                total[name] += n
            pairs, n = np.unique(ids_a[links_a] * len(self.names_b) + ids_b[links_b], return_counts=True)
            found.append(pairs)
            times.append(n)
        if not found:
            return none
        pairs, place = np.unique(np.concatenate(found), return_inverse=True)
        return total | {"groups_sha256": digest.hexdigest(), "pairs": pairs,
                        "times": np.bincount(place, np.concatenate(times)).astype(np.int64)}


_ALIGNERS: dict[int, Aligner] = {}


def linked_documents(docs: DataFrame, definition: str, model: bytes, keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (the kept columns) and ``result``: what ``Aligner.text`` gives for each text."""
    sent = docs.sparkSession.sparkContext.broadcast((definition, model))
    counts = [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")]
    fields = T.StructType([*counts, T.StructField("groups_sha256", T.StringType()),
                           T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType()))])

    def run(texts: pa.Array) -> dict:
        key = hash(sent.value)
        if key not in _ALIGNERS:
            _ALIGNERS[key] = Aligner(*sent.value)
        found = [_ALIGNERS[key].text(t.as_py()) for t in texts]
        return {f.name: [x[f.name] for x in found] for f in fields}

    return map_texts(docs, text_col, keep, run, fields)


def pair_counts(links: DataFrame, size_b: int) -> DataFrame:
    """Per linked id ``pair`` (A id times ``size_b`` plus B id): documents ``n`` that link it, and whether no pair of the A id has more."""
    counts = stored(links.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair_counts")
    a = F.expr(f"pair div {size_b}")
    most = counts.groupBy(a.alias("a")).agg(F.max("n").alias("most"))
    return stored(counts.withColumn("a", a).join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair_counts")


def scored_links(links: DataFrame, counts: DataFrame, shared: int = SHARED_PAIRS) -> DataFrame:
    """Per ``uid``: ``count_sum`` over its links, and ``n_best``, those whose pair is the best of its A id."""
    size = F.floor(F.log2("n"))
    sizes = dict(counts.groupBy(size).count().collect())  # a row per power of two
    least, held = 64, 0
    while least and held + sizes.get(least - 1, 0) <= shared:
        least -= 1
        held += sizes.get(least, 0)
    each = links.select("uid", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select(
        "uid", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    frequent = F.broadcast(counts.where(size >= least))
    found = each.join(frequent, "pair")
    if least:
        rare = each.join(frequent.select("pair"), "pair", "left_anti").join(counts.where(size < least), "pair")
        found = found.unionByName(rare)
    return found.groupBy("uid").agg(F.sum(F.col("times") * F.col("n")).alias("count_sum"),
                                    F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"))


def align_documents(
    docs: DataFrame, definition: str, model: bytes, keep: list[str], text_col: str = "text", shared: int = SHARED_PAIRS
) -> DataFrame:
    """``row`` (the kept columns) and, per document, how the tokens of both tokenizers cover its text.

    ``n_a`` and ``n_b`` tokens fall into ``n_groups`` groups that end together;
    ``n_links`` pairs of them overlap.  ``count_sum`` adds up, over these links, how
    many documents link the same ids; ``n_best`` counts the links that no other
    partner of the A id beats.  Texts without tokens have zeros and an empty
    ``groups_sha256``.  Every row counts as a document, repeated ones too.
    """
    size_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    links = stored(linked_documents(docs, definition, model, keep, text_col).select(
        F.monotonically_increasing_id().alias("uid"), "row", "result.*"), "token_links")
    scores = scored_links(links.select("uid", "pairs", "times"), pair_counts(links, size_b), shared)
    return links.join(scores, "uid", "left").select(
        "row", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model match in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = align_documents(docs, read_tokenizer("byte_bpe_50k.json"), read_model("piece_bpe_32k.model"), ["doc_id"])
    return found.select("row.doc_id", *found.columns[1:])
