"""Mixing documents to target weights when their domains are uncertain.

A classifier learned from a labelled table gives every document a probability of
each domain.  Each document then gets a rate, how often it is to be used, such
that the tokens expected of every domain come close to a target.  The rates
solve a least-squares problem with bounds by projected gradient steps, and each
step needs just one sum per domain over the data.  All work is done by SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotemp.llm.texts import class_sample, hash_share, stored

_WORD_END = r"[^\p{L}]+"


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), _WORD_END)


@dataclass(frozen=True)
class DomainModel:
    """Words with a log-likelihood ``w0``, ``w1``, ... per domain (at most ``max_words`` rows), and the domains' shares."""

    domains: list[str]
    words: DataFrame
    shares: list[float]


def train_domains(labelled: DataFrame, domain_col: str, id_col: str = "doc_id", text_col: str = "text",
                  per_domain: int = 500, max_words: int = 1000) -> DomainModel:
    """Learn from about ``per_domain`` labelled texts of each domain the words that tell domains apart."""
    known = labelled.select(F.col(id_col).alias("id"), F.col(domain_col).cast("string").alias("domain"),
                            F.col(text_col).alias("text")).where("domain IS NOT NULL AND text IS NOT NULL")
    counts = {r[0]: r[1] for r in known.groupBy("domain").count().collect()}
    domains = sorted(counts)
    sample = stored(class_sample(known, "id", "domain", per_domain), "domain_sample")
    texts = {r[0]: r[1] for r in sample.groupBy("domain").count().collect()}
    uses = sample.select("domain", F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).where("word != ''")
    found = uses.groupBy("word").agg(*[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)],
                                     F.count("*").alias("n"))
    rates = [(F.col(f"n{i}") + 0.1) / (texts.get(d, 0) + 1.0) for i, d in enumerate(domains)]
    spread = (F.greatest(*rates) - F.least(*rates)) if len(domains) > 1 else F.lit(0.0)
    words = found.where("n >= 3").orderBy(F.desc(spread), "word").limit(max_words).select(
        "word", *[F.log(r).alias(f"w{i}") for i, r in enumerate(rates)])
    total = max(sum(counts.values()), 1)
    return DomainModel(domains, stored(words, "domain_words"), [counts[d] / total for d in domains])


def domain_posteriors(docs: DataFrame, model: DomainModel, key: str, text_col: str = "text", steps: int = 50) -> DataFrame:
    """Per ``key``: ``tokens`` (words of the whole text) and ``p``, the probability of each domain in ``1 / steps``.

    Every known word of the text counts.  Their mean evidence is taken as that of
    ten words at most, since words of one text are not independent.  A text
    without known words has the domains' shares.  Rows with equal keys count as one text.
    """
    k = len(model.domains)
    words = docs.select(F.col(key).alias("key"), F.explode(_words(F.col(text_col))).alias("word"))
    sums = words.join(F.broadcast(model.words), "word", "left").groupBy("key").agg(
        F.count_if(F.col("word") != "").alias("tokens"), F.count("w0").alias("known"),
        *[F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"s{i}") for i in range(k)])
    scale = F.least(F.col("known"), F.lit(10)) / F.greatest(F.col("known"), F.lit(1))
    odds = F.array(*[F.col(f"s{i}") * scale + F.log(F.lit(model.shares[i])) for i in range(k)])
    raised = F.transform("odds", lambda x: F.exp(x - F.array_max("odds")))
    whole = F.aggregate("raised", F.lit(0.0), lambda a, x: a + x)
    return sums.select("key", "tokens", odds.alias("odds")).select("key", "tokens", raised.alias("raised")).select(
        "key", "tokens", F.transform("raised", lambda x: F.round(x / whole * steps) / steps).alias("p"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def rate_after(p: Column, steps: list[list[float]], least: float, most: float) -> Column:
    """A document's rate after the given gradient steps from rate 1, kept within its bounds after each."""
    start = F.lit(min(max(1.0, least), most))
    if not steps:
        return start
    moves = F.array(*[F.array(*[F.lit(float(x)) for x in s]) for s in steps])
    return F.aggregate(moves, start, lambda r, e: F.greatest(F.lit(least), F.least(F.lit(most), r - _dot(p, e))))


def fit_rates(posteriors: DataFrame, weights: list[float], total: float | None = None, least: float = 0.0,
              most: float = 8.0, max_steps: int = 40, tolerance: float = 1e-4) -> list[list[float]]:
    """Gradient steps whose rates bring the expected tokens of each domain to ``weights`` of ``total``.

    ``total`` defaults to the present tokens, or with ``least`` of 1 or more to
    the smallest number that no domain exceeds already.  Documents with equal
    probabilities get equal rates, so the steps run over one row per distinct ``p``.
    """
    k = len(weights)
    groups = stored(posteriors.groupBy("p").agg(F.sum("tokens").alias("tokens")), "posterior_groups")
    steps: list[list[float]] = []

    def expected() -> list[float]:
        used = F.col("tokens") * rate_after(F.col("p"), steps, least, most)
        row = groups.select("p", used.alias("used")).agg(*[F.sum(F.col("used") * F.col("p")[i]) for i in range(k)]).first()
        return [x or 0.0 for x in row]

    have = expected()
    if total is None:
        total = sum(have) if least < 1 else max((h / w for h, w in zip(have, weights, strict=True) if w > 0), default=0.0)
    sizes, now = [max(h, 1.0) for h in have], have
    for _ in range(max_steps):
        off = [n - w * total for n, w in zip(now, weights, strict=True)]
        if max(map(abs, off), default=0.0) <= tolerance * max(total, 1.0):
            break
        steps.append([o / s for o, s in zip(off, sizes, strict=True)])
        now = expected()
    return steps


def tempered(shares: list[float], power: float = 0.7) -> list[float]:
    """Target weights that raise small domains: the shares to a power below one, brought to a sum of one."""
    raised = [s**power for s in shares]
    return [r / sum(raised) for r in raised]


def mix(docs: DataFrame, labelled: DataFrame, domain_col: str, id_col: str = "doc_id", text_col: str = "text",
        weights: dict[str, float] | None = None, least: float = 1.0, most: float = 8.0) -> DataFrame:
    """Per distinct document (``key``: hash of id and text): ``tokens``, ``domain``, ``p``, ``rate`` and ``copies``.

    ``copies`` rounds the rate up or down by a hash of the document, so that
    totals hold on average.  With ``least`` of 1 every document stays and short
    domains are repeated.  Without labelled rows all rates are 1.
    """
    model = train_domains(labelled, domain_col, id_col, text_col)
    keyed = docs.select(document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    if not model.domains:
        return keyed.groupBy("key").agg(F.max(F.size(_words(F.col("text")))).cast("long").alias("tokens")).select(
            "key", "tokens", F.lit(None).cast("string").alias("domain"), F.array().cast("array<double>").alias("p"),
            F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    posteriors = stored(domain_posteriors(keyed, model, "key"), "posteriors")
    held = posteriors.agg(*[F.sum(F.col("tokens") * F.col("p")[i]) for i in range(len(model.domains))]).first()
    wanted = [weights.get(d, 0.0) for d in model.domains] if weights else tempered([max(h or 0.0, 1e-9) for h in held])
    rate = rate_after(F.col("p"), fit_rates(posteriors, wanted, least=least, most=most), least, most)
    names = F.array(*[F.lit(d) for d in model.domains])
    part = (hash_share("key", 13) < F.col("rate") - F.floor("rate")).cast("int")
    return posteriors.withColumn("rate", rate).select(
        "key", "tokens", F.element_at(names, F.array_position("p", F.array_max("p")).cast("int")).alias("domain"), "p", "rate",
        (F.floor("rate").cast("int") + part).alias("copies"))


def document_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain and rate of every document, with languages as domains and small ones raised."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rates = mix(docs, docs, "lang")
    return docs.select("doc_id", document_key("doc_id", "text").alias("key")).join(rates, "key").drop("key")
