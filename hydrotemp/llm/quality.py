"""Quality scores from a generalised additive model with pairwise interactions.

A text becomes a dozen figures about its letters, words and lines.  Each figure
is cut into bins, and each bin has a number to add to the text's log-odds; so
do the cells of a coarser grid over some pairs of figures.  The tables come from
boosting: shallow trees on one figure or pair at a time, in turn, each adding a
small step.  Scoring is a look-up and a sum, and each table can be read on its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrotemp.llm.texts import labelled_texts, map_texts, remainder, utf8_bytes

FEATURES = [
    "log_bytes", "letters", "capitals", "digits", "blanks", "stops", "bangs", "bars", "marks", "word_bytes",
    "capital_words", "marked_words", "distinct_words", "repeated_lines", "line_words",
]
RESULT = T.StructType([T.StructField("score", T.DoubleType())])

# Byte classes: blank, line end, capital, other letter (with all of a non-ASCII character), digit, then signs.
_BLANK, _LINE, _CAPITAL, _LETTER, _DIGIT, _STOP, _BANG, _BAR, _MARK = range(9)
_CLASS = np.full(256, _MARK, dtype=np.uint8)
_CLASS[[9, 11, 12, 13, 32]] = _BLANK
_CLASS[10] = _LINE
_CLASS[65:91] = _CAPITAL
_CLASS[97:123] = _CLASS[128:256] = _LETTER
_CLASS[48:58] = _DIGIT
_CLASS[[44, 46, 58, 59]] = _STOP
_CLASS[[33, 63]] = _BANG
_CLASS[124] = _BAR


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, from the whole text; an empty or null one is all zeros."""
    data, bounds = utf8_bytes(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    for i in range(len(texts)):
        raw = data[bounds[i] : bounds[i + 1]]
        if not len(raw):
            continue
        kinds = _CLASS[raw]
        n = np.bincount(kinds, minlength=9).astype(float)
        text = raw.tobytes()
        words, lines = text.split(), [x for x in text.split(b"\n") if x]
        gaps = kinds <= _LINE
        ends = np.flatnonzero(gaps[1:] & ~gaps[:-1])
        starts = np.flatnonzero(gaps[:-1] & ~gaps[1:]) + 1
        w = max(len(words), 1)
        visible = max(len(raw) - n[_BLANK] - n[_LINE], 1)
        out[i] = [
            np.log(len(raw)), (n[_LETTER] + n[_CAPITAL]) / visible, n[_CAPITAL] / max(n[_LETTER] + n[_CAPITAL], 1),
            n[_DIGIT] / visible, (n[_BLANK] + n[_LINE]) / len(raw), n[_STOP] / w, n[_BANG] / w, n[_BAR] / w,
            n[_MARK] / w, visible / w, (kinds[starts] == _CAPITAL).sum() / w, (kinds[ends] >= _BANG).sum() / w,
            len(set(words)) / w**0.8, 1 - len(set(lines)) / max(len(lines), 1), np.log(w / max(len(lines), 1)),
        ]
    return out


@dataclass
class AdditiveModel:
    """Bin edges and tables: ``single[f]`` per figure, ``pairs`` as (figure, figure, grid)."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    intercept: float
    single: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for f, table in enumerate(self.single):
            total += table[np.searchsorted(self.edges[f], x[:, f], side="right")]
        for f, g, grid in self.pairs:
            total += grid[np.searchsorted(self.coarse[f], x[:, f], side="right"),
                          np.searchsorted(self.coarse[g], x[:, g], side="right")]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g**2 / (h + 1.0)


def _step(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values of a tree with up to 2**depth leaves over ordered bins, from their gradient and curvature sums."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    value = np.full(len(g), g.sum() / (h.sum() + 1.0))
    if depth and len(g) > 1:
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        at = int(np.argmax(gains)) + 1
        if gains[at - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_step(g[:at], h[:at], depth - 1), _step(g[at:], h[at:], depth - 1)])
    return value


def _grid_step(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Values of the best tree that cuts each of two figures once, and what it gains."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)

    def quarters(c: np.ndarray) -> np.ndarray:
        a = c[:-1, :-1]
        top, side = c[:-1, -1:], c[-1:, :-1]
        return np.stack([a, top - a, side - a, c[-1, -1] - top - side + a])

    qg, qh = quarters(cg), quarters(ch)
    gains = _gain(qg, qh).sum(axis=0)
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    values, out = qg[:, i, j] / (qh[:, i, j] + 1.0), np.empty_like(g)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :] = values[0], values[1]
    out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values[2], values[3]
    return out, float(gains[i, j])


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, coarse: int = 8, rounds: int = 150, rate: float = 0.1,
        pairs: int = 10) -> AdditiveModel:
    """Boost the single tables in turn, choose the pairs that explain most of what is left, and boost those."""
    def cut(values: np.ndarray, n: int) -> np.ndarray:
        return np.unique(np.quantile(values, np.linspace(0, 1, n + 1)[1:-1])) if len(values) else np.zeros(0)

    width = x.shape[1]
    edges, wide = [cut(x[:, f], bins) for f in range(width)], [cut(x[:, f], coarse) for f in range(width)]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, wide, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if not 0 < y.sum() < len(y):
        return model
    fine = [np.searchsorted(edges[f], x[:, f], side="right") for f in range(width)]
    rough = [np.searchsorted(wide[f], x[:, f], side="right") for f in range(width)]
    total = np.full(len(y), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f in range(width):
            g, h = slopes()
            size = len(model.single[f])
            step = rate * _step(np.bincount(fine[f], g, size), np.bincount(fine[f], h, size))
            model.single[f] += step
            total += step[fine[f]]

    def grid(f: int, k: int, values: np.ndarray) -> np.ndarray:
        shape = (len(wide[f]) + 1, len(wide[k]) + 1)
        return np.bincount(rough[f] * shape[1] + rough[k], values, shape[0] * shape[1]).reshape(shape)

    g, h = slopes()
    able = [(f, k) for f in range(width) for k in range(f) if len(wide[f]) and len(wide[k])]
    chosen = sorted(able, key=lambda p: -_grid_step(grid(*p, g), grid(*p, h))[1])[:pairs]
    model.pairs = [(f, k, np.zeros((len(wide[f]) + 1, len(wide[k]) + 1))) for f, k in chosen]
    for _ in range(rounds // 2 if chosen else 0):
        for f, k, table in model.pairs:
            g, h = slopes()
            step = rate * _grid_step(grid(f, k, g), grid(f, k, h))[0]
            table += step
            total += step[rough[f], rough[k]]
    return model


def train(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
    per_class: int = 5000,
) -> AdditiveModel:
    """Fit on about ``per_class`` labelled texts of each label; only their figures reach the driver."""
    sample = labelled_texts(docs, labels, label_col, per_class, id_col, text_col)
    fields = T.StructType([T.StructField("x", T.ArrayType(T.DoubleType()))])
    rows = map_texts(sample, "text", ["id", "label"], lambda t: {"x": list(features(t))}, fields).orderBy("row.id").collect()
    x = np.array([r.result.x for r in rows]).reshape(len(rows), len(FEATURES))
    y = np.array([r.row.label for r in rows], dtype=float)
    model = fit(x, y)
    # The sample holds the labels in other shares than the table does: shift the log-odds back.
    n = {r[0]: r[1] for r in labels.groupBy(F.col(label_col).cast("int")).count().collect()}
    if 0 < y.sum() < len(y) and n.get(0) and n.get(1):
        model.intercept += float(np.log(n[1] / n[0]) - np.log(y.sum() / (len(y) - y.sum())))
    return model


def score(docs: DataFrame, model: AdditiveModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Struct ``row`` (the columns in ``keep``) and struct ``result`` with the quality score of every document.

    Null and empty texts score like a text of which every figure is zero.  Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers
    return map_texts(docs, text_col, keep, lambda texts: {"score": shared.value.score(features(texts))}, RESULT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones; the rest are held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(docs, labels.where(remainder("doc_id", 5) != 0))
    return score(docs, model, ["doc_id"]).select(
        "row.doc_id", (remainder("row.doc_id", 5) == 0).alias("held_out"), "result.score",
        (F.col("result.score") >= 0.3).cast("int").alias("predicted"),
    )
