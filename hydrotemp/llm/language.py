"""Language identification by error-correcting output codes.

Each language has a codeword of +1 and -1 bits.  One binary classifier per bit
reads the byte trigrams of a text and predicts that bit; the language whose
codeword has the least loss under the classifiers' margins wins.  Wrong bits
are outvoted by the others.  A text whose second-best codeword comes close is
marked as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrotemp.llm.texts import class_sample, map_texts, remainder, unused_name, utf8_bytes

UNKNOWN = "und"
BUCKETS = 4096
_SEGMENT = 1 << 20

# Bytes as the classifiers read them: ASCII letters in lower case, other ASCII as a blank, the rest as it is.
_FOLD = np.arange(256, dtype=np.int64)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)

RESULT = T.StructType([
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("ambiguous", T.BooleanType()), T.StructField("runner_up", T.StringType()),
])


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (languages x bits), one weight vector per bit, and the scale that turns losses into scores."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float
    ambiguous_below: float


def gram_shares(texts: pa.Array) -> np.ndarray:
    """Share of each hashed byte trigram in each text (rows x ``BUCKETS``), over the whole text."""
    data, bounds = utf8_bytes(texts)
    n = len(texts)
    counts = np.zeros(n * BUCKETS, dtype=np.float32)
    for start in range(0, max(len(data) - 2, 0), _SEGMENT):
        stop = min(start + _SEGMENT, len(data) - 2)
        b = _FOLD[data[start : stop + 2]]
        # Two-byte capitals with the lead byte C3 (accented Latin letters) also go to lower case.
        accented = np.flatnonzero((b[1:] >= 0x80) & (b[1:] <= 0x9E) & (b[:-1] == 0xC3)) + 1
        b[accented] += 0x20
        gram = (b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA77 + b[2:] * 0xC2B2AE3D) >> 7 & (BUCKETS - 1)
        doc = np.searchsorted(bounds, np.arange(start, stop), side="right") - 1
        inside = np.arange(start, stop) + 2 < bounds[doc + 1]
        first, last = int(doc[0]), int(doc[-1])
        found = np.bincount((doc[inside] - first) * BUCKETS + gram[inside], minlength=(last - first + 1) * BUCKETS)
        counts[first * BUCKETS : (last + 1) * BUCKETS] += found
    counts = counts.reshape(n, BUCKETS)
    # The added constant keeps the few trigrams of a very short text from deciding with full confidence.
    return counts / (counts.sum(axis=1, keepdims=True) + 20)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A matrix of +1/-1 codewords: every way to split few languages in two, random splits for many."""
    if languages <= 1:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = [[1 if i == 0 or not (s >> (i - 1)) & 1 else -1 for i in range(languages)]
                  for s in range(1, 1 << (languages - 1))]
        return np.array(splits, dtype=float).T
    bits, rng = int(10 * np.ceil(np.log2(languages))), np.random.default_rng(seed)
    best, best_gap = None, -1
    for _ in range(200):  # keep the matrix whose two closest codewords differ most
        m = rng.choice([-1.0, 1.0], size=(languages, bits))
        gap = ((bits - m @ m.T) / 2 + np.eye(languages) * bits).min()
        if gap > best_gap and (np.abs(m.sum(axis=0)) < languages).all():
            best, best_gap = m, gap
    return best


def _losses(margins: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, -margins[:, None, :] * codes[None, :, :]).mean(axis=2)


def _shares(losses: np.ndarray, sharpness: float) -> np.ndarray:
    p = np.exp(-sharpness * (losses - losses.min(axis=1, keepdims=True)))
    return p / p.sum(axis=1, keepdims=True)


def fit(shares: np.ndarray, names: list[str], ambiguous_below: float = 0.6, steps: int = 300) -> LanguageModel:
    """Fit one logistic classifier per codeword bit on trigram shares of labelled texts."""
    languages = sorted(set(names))
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((BUCKETS, 1), np.float32), np.ones(1), 1.0, ambiguous_below)
    of = np.array([languages.index(x) for x in names])
    scale = 1 / np.sqrt(shares.mean(axis=0) + 1e-5)
    x = shares * scale
    y = codes[of]
    # Each language weighs the same, however many examples it has.
    weight = (1 / np.bincount(of)[of] / len(languages))[:, None].astype(np.float32)
    w, b = np.zeros((BUCKETS, codes.shape[1]), np.float32), np.zeros(codes.shape[1])
    grown_w, grown_b = np.full_like(w, 1e-8), np.full_like(b, 1e-8)
    for _ in range(steps):  # full-batch steps, each weight with its own step size
        g = (-y / (1 + np.exp(y * (x @ w + b))) * weight).astype(np.float32)
        gw, gb = x.T @ g + 1e-6 * w, g.sum(axis=0)
        grown_w += gw**2
        grown_b += gb**2
        w -= 0.3 * gw / np.sqrt(grown_w)
        b -= 0.3 * gb / np.sqrt(grown_b)
    losses = _losses(x @ w + b, codes)
    fits = [(-np.log(_shares(losses, s)[np.arange(len(of)), of] + 1e-9).mean(), s) for s in (1, 2, 4, 8, 16)]
    return LanguageModel(languages, codes, (w * scale[:, None]).astype(np.float32), b, float(min(fits)[1]),
                         ambiguous_below)


def train(
    docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", per_language: int = 600
) -> LanguageModel:
    """Learn from about ``per_language`` rows of each language with a text, chosen by a hash of their ids.

    Only trigram shares of these rows reach the driver: 16 kB a row, whatever the texts' lengths.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                        F.col(text_col).alias("text")).where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    sample = class_sample(known, "id", "lang", per_language)
    fields = T.StructType([T.StructField("shares", T.BinaryType())])

    def shares_of(texts: pa.Array) -> dict:
        return {"shares": [x.tobytes() for x in gram_shares(texts)]}

    rows = map_texts(sample, "text", ["id", "lang"], shares_of, fields).orderBy("row.id").collect()
    found = np.array([np.frombuffer(r.result.shares, np.float32) for r in rows]).reshape(len(rows), BUCKETS)
    return fit(found, [r.row.lang for r in rows])


def predict(model: LanguageModel, texts: pa.Array) -> dict:
    """Language, score, ambiguity and runner-up of each text with letters."""
    n = len(texts)
    if not model.languages:
        return {"lang_pred": [UNKNOWN] * n, "score": np.zeros(n), "ambiguous": [True] * n, "runner_up": [None] * n}
    p = _shares(_losses(gram_shares(texts) @ model.weights + model.bias, model.codes), model.sharpness)
    order = np.argsort(-p, axis=1, kind="stable")
    best = p[np.arange(n), order[:, 0]]
    names = np.array(model.languages, dtype=object)
    second = names[order[:, 1]] if len(names) > 1 else np.full(n, None)
    return {"lang_pred": list(names[order[:, 0]]), "score": best.astype(float), "ambiguous": best < model.ambiguous_below,
            "runner_up": list(second)}


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Struct ``row`` (the columns in ``keep``) and struct ``result`` for every document.

    A text that is null or has no letter is ``und`` with score 0 and counts as
    ambiguous.  Repeated rows are scored alike; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by BUCKETS x codeword bits
    flag = unused_name("has_letter", docs.columns)
    flagged = docs.withColumn(flag, F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False)))
    scored = map_texts(flagged, text_col, [*keep, flag], lambda texts: predict(shared.value, texts), RESULT)
    has_letter, r = F.col("row").getField(flag), F.col("result")
    result = F.struct(
        F.when(has_letter, r.lang_pred).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(has_letter, r.score).otherwise(0.0).alias("score"),
        (r.ambiguous | ~has_letter).alias("ambiguous"),
        F.when(has_letter, r.runner_up).alias("runner_up"),
    )
    return scored.select(F.col("row").dropFields(flag).alias("row"), result.alias("result"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest are held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs.where(remainder("doc_id", 3) != 1))
    return identify(docs, model, ["doc_id"]).select(
        "row.doc_id", (remainder("row.doc_id", 3) == 1).alias("held_out"), "result.*"
    )
