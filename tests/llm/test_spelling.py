"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from hydrotemp.llm import spelling


def near(a, b):
    """Exactly one inserted, deleted or replaced letter."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_all_pairs(counts, ratio=2):
    around = {w: sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] if vs and counts[vs[0]] >= ratio * counts[w] else None for w, vs in around.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), counts[w], len(around[w]), counts[form[w]] if form[w] else None) for w in counts}


def made_up_words():
    rng = random.Random(3)
    words = ["stream", "river", "wasser", "étéété", "a" * 255, "a" * 256, "ab" * 200]
    while len(words) < 400:
        w = rng.choice(words)[:300]
        i = rng.randrange(len(w))
        words.append(rng.choice([w[:i] + rng.choice("abeé") + w[i:], w[:i] + w[i + 1 :], w[:i] + rng.choice("abeé") + w[i + 1 :], w[i:] + w[:i]]))
    return {w: rng.choice([1, 2, 3, 5, 9, 20, 70]) for w in words if w}


@pytest.mark.parametrize("block", [4096, 7])
def test_variants_equal_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (block,))
    counts = made_up_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    found = [tuple(r) for r in spelling.variants(words).collect()]
    assert len(found) == len(counts)
    assert set(found) == by_all_pairs(counts)


def test_words_of_whole_texts(spark, docs, empty):
    long = "Überfluß STREAMS straße ÉTÉS, streams x5 " * 20_000
    rows = docs.select("text").unionByName(spark.createDataFrame([(long,)], "text string"))
    want = Counter()
    for r in rows.collect():
        for w in spelling._RUN.findall(r.text or ""):
            want["".join(c.lower() if c.isascii() else c for c in w)] += 1
    assert {(r.word, r.n) for r in spelling.word_counts(rows).collect()} == {(w, n) for w, n in want.items() if len(w) > 4 and n > 2}
    assert spelling.variants(spelling.word_counts(empty)).count() == 0
