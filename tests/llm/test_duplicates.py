"""Fingerprint groups, vector links and neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from hydrotemp.llm import neighbours, simhash, vector_links
from hydrotemp.llm.components import components
from tests.llm.conftest import WORDS, sentence


def groups(n, linked):
    root = list(range(n))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(5, 5), (1, 0), (None, 3)]
    df = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in components(df, "a", "b").collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}
    assert components(df.limit(0), "a", "b").count() == 0


@pytest.mark.parametrize("crowded", [2, 200])
def test_fingerprint_links_equal_brute_force(spark, crowded):
    rng = np.random.default_rng(2)
    marks = {0, (1 << 64) - 1}
    for _ in range(12):
        mark = int(rng.integers(0, 1 << 63)) * 2
        for _ in range(25):
            marks.add(mark)
            for bit in rng.choice(64, 2, replace=False):
                mark ^= 1 << int(bit)
    marks = sorted(marks)
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    df = spark.createDataFrame([(m,) for m in signed], "f long")
    at = {m: i for i, m in enumerate(signed)}
    found = [(at[r.a], at[r.b]) for r in simhash.fingerprint_links(df, crowded=crowded).collect()]
    close = [(i, j) for i in range(len(marks)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 2]
    assert {tuple(sorted(p)) for p in found} <= {tuple(sorted(p)) for p in close}
    assert groups(len(marks), found) == groups(len(marks), close)


def test_near_duplicate_documents(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[203].component_id == by_id[0].component_id == 0
    assert by_id[200].fingerprint == by_id[201].fingerprint == "0" * 16 and by_id[201].component_id == 200
    assert simhash.text_fingerprint(b"A b\tC") == simhash.text_fingerprint(b"a B c")
    assert simhash.near_duplicates(empty).count() == 0


def test_different_texts_stay_under_null_and_repeated_ids(spark):
    texts = [sentence(lang, 1) for lang in WORDS]
    rows = [(None, t) for t in texts] + [(7, t + " " + t[::-1]) for t in texts] + [(8, texts[0]), (7, texts[0][::-1]), (9, texts[0][::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted({t for _, t in rows})
    assert {r.doc_id for r in kept if r.text == texts[0]} == {8}


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((300, 16))
    base[100:140] = base[100] + 0.04 * rng.standard_normal((40, 16))  # a dense group
    base[140:150] = base[140]  # copies
    base[150] = 3 * base[140]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(base)]
    nan, inf = float("nan"), float("inf")
    odd = [(400, None), (401, [0.0] * 16), (402, [nan] + [1.0] * 15), (403, [inf] + [1.0] * 15), (404, [None] + [1.0] * 15),
           (405, []), (406, [1.0, 2.0])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), base


def test_vector_links_equal_brute_force(vectors, monkeypatch):
    df, base = vectors
    monkeypatch.setattr(vector_links, "BLOCK", 9)  # so that filters span several blocks
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    expected = groups(300, np.argwhere(close).tolist())
    rows = {r.vec_id: r for r in vector_links.vector_links(df).collect()}
    assert [rows[i].n_links for i in range(300)] == close.sum(axis=1).tolist()
    assert [rows[i].component_id for i in range(300)] == expected
    assert all((rows[i].n_links, rows[i].component_id, rows[i].kept) == (0, i, True) for i in range(400, 407))
    assert vector_links.vector_links(df.limit(0)).count() == 0


@pytest.mark.parametrize(("rows", "cosine"), [(50_000, 0.95), (5_000_000, 0.95), (50_000, 0.85), (2000, -0.5)])
def test_close_pairs_share_a_filter_at_every_size(rows, cosine):
    code = vector_links.CapFilters.build(64, rows, cosine)
    rng = np.random.default_rng(8)
    a, b = np.linalg.qr(rng.standard_normal((1500, 64, 2)))[0].transpose(2, 0, 1)
    pairs = zip(code.filters_of(a), code.filters_of(cosine * a + np.sqrt(1 - cosine**2) * b), strict=True)
    assert sum(not len(np.intersect1d(x, y)) for x, y in pairs) <= 5  # 1.5 expected


def test_neighbours_with_ties_and_odd_rows(vectors):
    df, base = vectors
    found = {}
    for r in neighbours.nearest(df, "id % 20 = 0", k=20).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 300, 20))
    hits = 0
    for q, rows in found.items():
        score = (base * base[q]).sum(axis=1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(300), -score))[:20]
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 21)) and all(abs(score[i] - s) < 1e-9 for _, i, s in rows)
        assert [(-s, i) for _, i, s in rows] == sorted((-s, i) for _, i, s in rows)
        hits += len({i for _, i, _ in rows} & set(best.tolist()))
    assert hits >= 0.9 * 20 * len(found)
    assert neighbours.nearest(df.limit(0), "id % 20 = 0").count() == 0
    assert neighbours.nearest(df.where("vec_id < 5"), "id % 20 = 0").count() == 4


def test_vectors_of_each_length_are_compared(spark):
    rng = np.random.default_rng(6)
    rows = []
    for width in (12, 5, 1):
        base = rng.standard_normal((60, width))
        base[30:40] = base[30] + 0.03 * rng.standard_normal((10, width))
        rows += [(len(rows) + i, v) for i, v in enumerate(base)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    same = np.array([[len(a) == len(b) for _, b in rows] for _, a in rows])
    dot = np.array([[a @ b if len(a) == len(b) else 0.0 for _, b in rows] for _, a in rows])
    size = np.sqrt(np.diag(dot))
    close = same & (dot / np.outer(size, size) >= 0.95)
    np.fill_diagonal(close, False)
    links = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.vector_links(df).collect()}
    assert links == {i: (int(close[i].sum()), g) for i, g in enumerate(groups(len(rows), np.argwhere(close).tolist()))}
    found = neighbours.nearest(df, "id % 20 = 0", k=5).collect()
    assert len(found) == 5 * 9 and all(same[r.query_id, r.vec_id] for r in found)
    best = {q: set(np.argsort(np.where(same[q] & (np.arange(len(rows)) != q), -dot[q], np.inf))[:5].tolist()) for q in range(0, 180, 20)}
    assert sum(r.vec_id in best[r.query_id] for r in found) >= 0.9 * len(found)
