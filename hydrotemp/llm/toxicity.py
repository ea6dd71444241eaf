"""Toxicity scores from the nearest labelled examples.

Texts and labelled examples are TF-IDF vectors over terms that tell the two
labels apart.  A term is a word or the beginning of one, so that the inflected
and compound forms of a word count together.  An inverted index holds the examples in blocks, with the largest
weight of each term in each block.  Summed over a text's terms, these give an
upper bound on the cosine of every example in a block, so blocks that cannot
hold one of the nearest examples are passed over and the search stays exact.
The nearest examples vote with their cosine as weight; the votes are calibrated
on the examples themselves, each scored without its own vote.  There every
example counts for all rows of its label that it stands for, so a score is the
toxic share among such texts of the whole table, however the labels were sampled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrotemp.llm.texts import labelled_texts, map_texts, remainder

_WORD = re.compile(r"[^\W\d_]+")
BLOCK = 64

RESULT = T.StructType([
    T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(T.LongType())),
    T.StructField("similarity", T.ArrayType(T.DoubleType())),
])


def words(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    return _WORD.findall(text.lower()) if text else []


def word_terms(word: str) -> set[str]:
    """The word, and as ``stem-`` its beginnings of three to six letters that are shorter than it."""
    return {word, *(word[:n] + "-" for n in range(3, min(len(word), 7)))}


class TermFinder(dict):
    """Maps a word to the numbers of its terms in a vocabulary; remembers words it has seen."""

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 300_000:
            self.clear()
        found = self[word] = tuple(self.vocabulary[t] for t in word_terms(word) if t in self.vocabulary)
        return found

    def counts(self, text: str | None) -> Counter:
        """How often each term occurs in the whole text."""
        return Counter(chain.from_iterable(filter(None, map(self.__getitem__, words(text)))))


@dataclass
class ExampleIndex:
    """Block-max inverted index over labelled examples.

    ``postings[t]`` holds the positions and weights of the examples with term
    ``t``, ``starts[t]`` where each block begins in them, ``peaks[t]`` the
    largest weight of each block.  Positions follow the examples' ids.
    """

    finder: TermFinder
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray]]
    starts: np.ndarray
    peaks: np.ndarray
    empty_score: float = 0.0
    base: float = 0.0
    neighbours: int = 15
    cuts: np.ndarray = field(default_factory=lambda: np.zeros(0))
    rates: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def vector(self, found: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and unit-length TF-IDF weights, from the counts of a text's terms."""
        if not found:
            return np.zeros(0, np.int64), np.zeros(0)
        t = np.array(sorted(found), dtype=np.int64)
        w = np.array([1 + math.log(found[i]) for i in t]) * self.idf[t]
        return t, w / np.linalg.norm(w)

    def nearest(self, t: np.ndarray, w: np.ndarray, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples, ties to the smaller id."""
        bounds = w @ self.peaks[t]
        order = np.argsort(-bounds, kind="stable")
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for b in order:
            if bounds[b] <= 0 or (len(best) == self.neighbours and bounds[b] < cosines[-1] - 1e-12):
                break
            part = np.zeros(BLOCK)
            for i, x in zip(t, w, strict=True):
                at, weight = self.postings[i]
                s, e = self.starts[i, b], self.starts[i, b + 1]
                part[at[s:e] - b * BLOCK] += x * weight[s:e]
            hit = np.flatnonzero(part)
            where, values = hit + b * BLOCK, part[hit]
            if without >= 0:
                values, where = values[where != without], where[where != without]
            best, cosines = np.concatenate([best, where]), np.concatenate([cosines, values])
            top = np.lexsort((best, -cosines.round(12)))[: self.neighbours]
            best, cosines = best[top], cosines[top]
        return best, cosines

    def vote(self, best: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic votes, each weighted by closeness; the overall rate counts as three votes, so far ones say little."""
        return float((cosines @ self.labels[best] + 3 * self.base) / (cosines.sum() + 3))

    def calibrated(self, vote: float) -> float:
        return float(self.rates[np.searchsorted(self.cuts, vote, side="right")]) if len(self.rates) else vote


def choose_terms(
    sample: DataFrame, max_terms: int = 512, least_chi2: float = 20.0, least_phi2: float = 0.01,
    least_ratio: float = 15.0,
) -> list[tuple[str, int]]:
    """Terms whose presence depends on the label, with the number of sampled texts that have them.

    A passage copied into many texts would lend its words false support, so a
    term counts at most 1.5 times for each different word seen before it.  The
    dependence must be certain (``least_chi2``), strong (``least_phi2``, the
    squared correlation of term and label) and plain: the term is at least
    ``least_ratio`` times as frequent under one label as under the other.
    """
    schema = "term string, previous string, label int"

    def first_uses(batches):
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text"), strict=True):
                found, seen = words(text.as_py()), {}
                for word, before in {w: b for b, w in zip(["", *found], found, strict=False)}.items():
                    for term in word_terms(word):
                        seen.setdefault(term, before)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.string()),
                     pa.array([label] * len(seen), pa.int32())], ["term", "previous", "label"])

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    pos, neg = totals.get(1, 0), totals.get(0, 0)
    if not pos or not neg:
        return []
    uses = (
        sample.select("label", "text").mapInArrow(first_uses, schema)
        .groupBy("term", "label", "previous").count()
        .groupBy("term").agg(
            *[F.sum(F.when(F.col("label") == v, F.col("count")).otherwise(0)).alias(f"n{v}") for v in (0, 1)],
            *[F.count_if(F.col("label") == v).alias(f"c{v}") for v in (0, 1)],
        )
    )
    toxic_more = F.col("n1") * neg > F.col("n0") * pos
    a = F.when(toxic_more, F.least("n1", 1.5 * F.col("c1"))).otherwise(F.col("n1")).cast("double")
    b = F.when(toxic_more, F.col("n0")).otherwise(F.least("n0", 1.5 * F.col("c0"))).cast("double")
    rest = (pos + neg) - F.col("a") - F.col("b")
    chi2 = (pos + neg) * F.pow(F.col("a") * neg - F.col("b") * pos, 2) / (
        float(pos) * neg * (F.col("a") + F.col("b")) * F.greatest(rest, F.lit(1.0)))
    kept_side = (F.col("a") * neg > F.col("b") * pos) == F.col("toxic_more")
    x, y = F.col("a") / pos, F.col("b") / neg
    plain = F.greatest(x / (y + 1 / neg), y / (x + 1 / pos)) >= least_ratio
    several = F.when(F.col("toxic_more"), F.col("c1")).otherwise(F.col("c0")) >= 2
    ranked = (
        uses.select("*", toxic_more.alias("toxic_more"), a.alias("a"), b.alias("b"))
        .withColumn("chi2", chi2).where(kept_side & several & plain & (F.col("chi2") >= max(least_chi2, least_phi2 * (pos + neg))))
        .orderBy(F.desc("chi2"), "term").limit(max_terms)
    )
    return [(r["term"], r["n0"] + r["n1"]) for r in ranked.collect()]


def build_index(
    vocabulary: list[tuple[str, int]], texts: int, examples: list[tuple[int, int, dict[int, int]]],
    stands_for: tuple[float, float] = (1.0, 1.0),
) -> ExampleIndex:
    """Index examples (id, label, counts of the text's terms) and calibrate the votes on them.

    ``stands_for`` has the table's rows per example, for clean and for toxic ones.
    """
    def toxic_share(toxic: np.ndarray | float, clean: np.ndarray | float) -> np.ndarray | float:
        return toxic * stands_for[1] / (toxic * stands_for[1] + clean * stands_for[0])

    names = {t: i for i, (t, _) in enumerate(vocabulary)}
    idf = np.array([math.log((1 + texts) / (1 + n)) + 1 for _, n in vocabulary])
    examples = sorted(examples, key=lambda e: e[0])
    filled = [e for e in examples if e[2]]
    blocks = max(1, -(-len(filled) // BLOCK))
    labels = np.array([e[1] for e in filled], dtype=float)
    index = ExampleIndex(TermFinder(names), idf, np.array([e[0] for e in filled], dtype=np.int64), labels, [],
                         np.zeros((len(names), blocks + 1), np.int64), np.zeros((len(names), blocks)))
    vectors = [index.vector(e[2]) for e in filled]
    at: list[list[int]] = [[] for _ in names]
    weight: list[list[float]] = [[] for _ in names]
    for i, (t, w) in enumerate(vectors):
        for k, x in zip(t, w, strict=True):
            at[k].append(i)
            weight[k].append(x)
    for k in range(len(names)):
        p, w = np.array(at[k], dtype=np.int64), np.array(weight[k])
        index.postings.append((p, w))
        index.starts[k] = np.searchsorted(p, np.arange(blocks + 1) * BLOCK)
        np.maximum.at(index.peaks[k], p // BLOCK, w)
    empty = [e[1] for e in examples if not e[2]]
    index.base = sum(e[1] for e in examples) / max(len(examples), 1)
    index.empty_score = toxic_share(sum(empty) + index.base, len(empty) - sum(empty) + 1 - index.base) if examples else 0.0
    # Each example's vote without itself, against its label: the observed rate in steps that never fall.
    votes = np.array([index.vote(*index.nearest(t, w, without=i)) for i, (t, w) in enumerate(vectors)])
    if len(votes):
        cuts = np.linspace(0, 1, 11)[1:-1]
        bins = np.searchsorted(cuts, votes, side="right")
        middle = (np.arange(10) + 0.5) / 10
        rates = toxic_share(np.bincount(bins, labels, 10) + middle, np.bincount(bins, 1 - labels, 10) + 1 - middle)
        index.cuts, index.rates = cuts, np.maximum.accumulate(rates)
    return index


def train(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
    per_class: int = 3000,
) -> ExampleIndex:
    """Choose terms and index about ``per_class`` labelled texts of each label, picked by a hash of their ids."""
    sample = labelled_texts(docs, labels, label_col, per_class, id_col, text_col)
    vocabulary = choose_terms(sample)
    finder = TermFinder({t: i for i, (t, _) in enumerate(vocabulary)})
    fields = T.StructType([T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.IntegerType()))])

    def found(texts: pa.Array) -> dict:
        counts = [finder.counts(x.as_py()) for x in texts]
        return {"terms": [list(c) for c in counts], "counts": [list(c.values()) for c in counts]}

    rows = map_texts(sample, "text", ["id", "label", "weight"], found, fields).collect()
    examples = [(r.row.id, r.row.label, dict(zip(r.result.terms, r.result.counts, strict=True))) for r in rows]
    weights = {r.row.label: r.row.weight for r in rows}
    return build_index(vocabulary, len(rows), examples, (weights.get(0, 1.0), weights.get(1, 1.0)))


def score(docs: DataFrame, index: ExampleIndex, keep: list[str], text_col: str = "text") -> DataFrame:
    """Struct ``row`` (the columns in ``keep``) and struct ``result`` for every document.

    A text without any of the index's terms, an empty and a null one get the
    toxic share of such examples and no evidence.  Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by the examples and terms

    def run(texts: pa.Array) -> dict:
        ix, scores, evidence, cosines = shared.value, [], [], []
        for text in texts:
            t, w = ix.vector(ix.finder.counts(text.as_py()))
            best, near = ix.nearest(t, w) if len(t) else (t, w)
            scores.append(ix.calibrated(ix.vote(best, near)) if len(t) else ix.empty_score)
            evidence.append(ix.ids[best[:5]] if len(t) else [])
            cosines.append(near[:5])
        return {"score": scores, "evidence": evidence, "similarity": cosines}

    return map_texts(docs, text_col, keep, run, RESULT)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones; the rest are held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    index = train(docs, labels.where(remainder("doc_id", 5) != 0))
    return score(docs, index, ["doc_id"]).select(
        "row.doc_id", (remainder("row.doc_id", 5) == 0).alias("held_out"), "result.score",
        (F.col("result.score") >= 0.5).cast("int").alias("predicted"), "result.evidence", "result.similarity",
    )
