"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, data folder): toxic documents go,
then those without any letters, then all but one of each group of near-duplicates;
small domains are repeated towards their target weights, and what is left is
packed.  ``run`` writes every stage as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotemp.llm import language, mixing, packing, simhash, toxicity
from hydrotemp.llm.texts import stored
from hydrotemp.llm.tokens import read_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below one half."""
    index = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, index, docs.columns).where("result.score < 0.5").select("row.*")


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letters; the others get the predicted language where theirs is missing."""
    found = language.identify(docs.where(F.col("text").rlike("\\p{L}")), language.train(docs), docs.columns)
    return found.select(*[
        F.coalesce("row.lang", "result.lang_pred").alias(c) if c == "lang" else F.col("row").getField(c).alias(c)
        for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents whose fingerprints connect within two bits, keep the one with the smallest id."""
    rows = stored(simhash.fingerprints(docs, docs.columns).select(
        F.monotonically_increasing_id().alias("uid"), F.col("result.fingerprint").alias("f"), "row"), "fingerprinted")
    ids = rows.select("f", F.col("row.doc_id").alias("id"), "uid")
    groups = simhash.group_fingerprints(ids, "id")
    # Rows may repeat an id, so the row's own number decides between them.
    kept = ids.join(groups, "f").groupBy("c").agg(F.min_by("uid", F.struct(F.col("id").isNull(), "id", "uid")).alias("uid"))
    return rows.join(kept.select("uid"), "uid", "left_semi").select("row.*")


def reach_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small languages until expected tokens meet the target weights; none is dropped."""
    rates = mixing.mix(docs, docs, "lang").select(F.col("key").alias("rate_key"), "copies")
    rows = docs.select(F.struct(*docs.columns).alias("row"), mixing.document_key("doc_id", "text").alias("row_key"))
    repeated = rows.join(rates, F.col("row_key") == F.col("rate_key"))
    return repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4,096, neighbours together."""
    return packing.pack_documents(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", keep_languages),
    ("near-duplicates", keep_one_of_each),
    ("target weights", reach_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``; gives the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus_" + name.replace(" ", "_"))
    return docs
