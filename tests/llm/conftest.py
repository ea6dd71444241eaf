"""Small documents for the tests of training-data jobs; all texts are made up."""

from __future__ import annotations

import pytest

WORDS = {
    "en": "the river runs under old stone bridges while people walk along and talk about weather".split(),
    "de": "der fluss läuft unter alten brücken während die leute entlang gehen und über das wetter sprechen".split(),
    "fr": "la rivière coule sous les vieux ponts pendant que les gens marchent et parlent du temps".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, score double, row string, result int"


def sentence(lang: str, seed: int, length: int = 40) -> str:
    words = WORDS[lang]
    return " ".join(words[(seed * 7 + i * (seed % 5 + 3)) % len(words)] for i in range(length))


@pytest.fixture(scope="session")
def docs(spark):
    """90 texts in three languages, odd rows, and columns whose names the jobs use themselves."""
    rows = [(i, sentence(lang, i), lang, "s", 0.5, "kept", 1) for i in range(90) for lang in [list(WORDS)[i % 3]]]
    odd = [(200, None), (201, ""), (202, "12 34 !"), (203, rows[0][1]), (203, rows[0][1]), (204, rows[0][1] * 2000), (None, "stone")]
    return spark.createDataFrame(rows + [(i, t, None, None, None, None, None) for i, t in odd], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
