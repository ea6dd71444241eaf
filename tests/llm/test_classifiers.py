"""Language, toxicity and quality: held-out accuracy, odd rows, empty tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from hydrotemp.llm import language, quality, toxicity
from tests.llm.conftest import sentence


def test_languages_of_held_out_and_odd_texts(docs):
    model = language.train(docs.where("doc_id % 2 = 0"))
    rows = language.identify(docs, model, docs.columns).select("row.*", F.col("result").alias("found")).collect()
    assert len(rows) == docs.count() and {r.row for r in rows} == {"kept", None}
    by_id = {r.doc_id: r.found for r in rows}
    assert all(r.found.lang_pred == r.lang for r in rows if r.lang)
    for i in (200, 201, 202):
        assert (by_id[i].lang_pred, by_id[i].score, by_id[i].ambiguous) == ("und", 0.0, True)
    assert by_id[203].lang_pred == by_id[204].lang_pred == "en"


def test_texts_with_letters_stay_without_known_languages(spark, docs):
    lettered = docs.where("text RLIKE '[a-z]'").count()
    for lang in (None, "und"):
        kept = corpus_pipeline.keep_languages(spark, docs.withColumn("lang", F.lit(lang).cast("string")), "")
        assert kept.count() == lettered and {r.lang for r in kept.select("lang").distinct().collect()} == {"und"}


def test_language_codes_differ_in_several_bits():
    for n in (2, 4, 5, 12):
        codes = language.codewords(n)
        gaps = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
        assert min(gaps) >= (1 if n == 2 else 2)


def test_long_text_has_the_shares_of_its_parts():
    text = sentence("fr", 3) + " "
    short, long = (language.gram_shares(pa.array([text * n]))[0] for n in (200, 12_000))
    assert np.abs(short / short.sum() - long / long.sum()).max() < 1e-4


def test_empty_tables(empty):
    model = language.train(empty)
    assert model.languages == [] and language.identify(empty, model, ["doc_id"]).count() == 0
    labels = empty.select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("quality"))
    assert toxicity.score(empty, toxicity.train(empty, labels), ["doc_id"]).count() == 0
    assert quality.score(empty, quality.train(empty, labels), ["doc_id"]).count() == 0


def labelled(spark, bad):
    rows = [(i, sentence("en", i) + (" " + bad(i) if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    return df.select("doc_id", "text"), df.select("doc_id", "label")


def test_toxicity_finds_made_up_insults(spark):
    # Invented insults, in several forms of one stem, each after another word.
    texts, labels = labelled(spark, lambda i: f"q{chr(97 + i % 26)}{chr(97 + i // 26)} blorgh{'aeiou'[i % 5]} you blorghen")
    index = toxicity.train(texts, labels.where("doc_id % 5 != 0"), "label")
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "blorghest blorghen")], texts.schema)
    rows = toxicity.score(texts.unionByName(odd), index, ["doc_id"]).select("row.doc_id", "result.*").collect()
    by_id = {r.doc_id: r for r in rows}
    assert all((by_id[i].score >= 0.5) == (i % 3 == 0) for i in range(240))
    assert by_id[900].score == by_id[901].score < 0.5 <= by_id[902].score
    assert by_id[902].evidence and by_id[900].evidence == []


def test_toxicity_scores_do_not_depend_on_the_sample_size(spark):
    # An invented word; one in five texts that hold it is toxic, whatever share of the clean ones is sampled.
    rows = [(i, sentence("en", i) + (f" {chr(97 + i // 20 % 26)}{chr(97 + i // 520)} blorgh" if i % 20 == 0 else ""),
             int(i % 100 == 0)) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    asked = table.where("doc_id = 20")
    for per_class in (4000, 300):
        index = toxicity.train(table, table, "label", per_class=per_class)
        assert 0.1 < toxicity.score(asked, index, ["doc_id"]).first().result.score < 0.35


def test_block_search_equals_brute_force():
    rng = np.random.default_rng(0)
    examples = [(i, int(rng.random() < 0.5), {int(t): int(rng.integers(1, 4)) for t in rng.choice(40, rng.integers(1, 6), replace=False)})
                for i in range(500)]
    index = toxicity.build_index([(f"t{i}", 20 + i) for i in range(40)], 500, examples)
    dense = np.zeros((500, 40))
    for i, (_, _, counts) in enumerate(examples):
        t, w = index.vector(counts)
        dense[i, t] = w
    for q in range(0, 500, 7):
        t, w = index.vector(examples[q][2])
        best, cosines = index.nearest(t, w)
        scores = (dense @ dense[q]).round(12)
        expected = [i for i in np.lexsort((np.arange(500), -scores))[:15] if scores[i] > 0]
        assert best.tolist() == expected and np.allclose(cosines, scores[expected])


def test_quality_tells_junk_from_prose(spark):
    texts, labels = labelled(spark, lambda i: "### " * (i % 7 + 9))
    model = quality.train(texts, labels.where("doc_id % 5 != 0"), "label")
    odd = spark.createDataFrame([(900, None), (901, "")], texts.schema)
    rows = quality.score(texts.unionByName(odd), model, ["doc_id"]).select("row.doc_id", "result.score").collect()
    by_id = {r.doc_id: r.score for r in rows}
    assert all((by_id[i] >= 0.5) == (i % 3 == 0) for i in range(240)) and by_id[900] == by_id[901]


def test_pairs_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000], pairs=2)
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.93
