"""Grid-cell spatial joins and network walks against brute-force versions in plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrotemp.operators.graph import follow_to_root
from hydrotemp.operators.ordering import global_index
from hydrotemp.operators.spatial import nearest_line, shape_candidates
from hydrotemp.plans import network, sites
from hydrotemp.sources.tables import RawTables

R = 6370997.0
S0, C0 = math.sin(math.radians(45)), math.cos(math.radians(45))


def laea(lon, lat):
    phi, dl = math.radians(lat), math.radians(lon + 100)
    k = math.sqrt(2 / (1 + S0 * math.sin(phi) + C0 * math.cos(phi) * math.cos(dl)))
    return R * k * math.cos(phi) * math.sin(dl), R * k * (C0 * math.sin(phi) - S0 * math.cos(phi) * math.cos(dl))


def seg_dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / l2))
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


def inside(px, py, ring):
    hits = 0
    pts = ring + [ring[0]]
    for (ax, ay), (bx, by) in zip(pts, pts[1:]):
        if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
            hits += 1
    return hits % 2 == 1


def ring_dist(px, py, ring):
    pts = ring + [ring[0]]
    return min(seg_dist(px, py, *a, *b) for a, b in zip(pts, pts[1:]))


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return RawTables.from_dir(spark, sf001)


@pytest.fixture(scope="module")
def states_at(raw):
    """The states of a place, from a test against every edge of every outline."""
    shapes = []
    for r in raw.state_shapes.collect():
        buf = sites.MAINLAND_BUFFER_M if r.kind == "mainland" else sites.TERRITORY_BUFFERS_M.get(r.state_id)
        shapes.append((r.state_id, r.kind, [laea(v.x, v.y) for v in r.boundary], buf))

    def find(longitude, latitude):
        px, py = laea(longitude, latitude)
        hits = [sid for sid, _, ring, _ in shapes if inside(px, py, ring)]
        for kind in ("territory", "mainland"):
            near = sorted((d, sid) for sid, k, ring, buf in shapes if k == kind and buf is not None and (d := ring_dist(px, py, ring)) <= buf)
            hits = hits or [sid for _, sid in near[:1]]
        return hits

    return find


def test_state_assignment_matches_brute_force(raw, states_at):
    stream = [tuple(s[c] for c in sites.SITE_COLUMNS) + (states_at(s.longitude, s.latitude), s)
              for s in sites.stream_sites(sites.site_catalog(raw)).collect()]
    assert {tuple(r) for r in sites.stream_sites_by_state(raw).collect()} == {(*s[:-2], h) for s in stream for h in s[-2]}

    outside = [s[-1] for s in stream if not s[-2]]
    assert sorted(tuple(r) for r in sites.sites_outside_states(raw).collect()) == sorted({
        (s.site_id, s.site_type, s.latitude, s.longitude, s.source) for s in outside})
    mended = {(s.site_id, s.latitude, s.longitude, -s.longitude, h) for s in outside for h in states_at(-s.longitude, s.latitude)}
    found = sites.sites_with_reversed_longitude(raw).select("site_id", "latitude", "longitude", "fixed_longitude", "state_id").collect()
    assert {tuple(r) for r in found} == mended and mended


def test_nearest_reach_matches_brute_force(spark, raw):
    stream = sites.stream_sites_by_state(raw)
    points = network.match_points(stream).collect()
    segs = []
    for r in raw.reaches.collect():
        for a, b in zip(r.Shape, r.Shape[1:]):
            segs.append((r.seg_id, a.x, a.y, b.x, b.y))
    expected = {}
    for p in points:
        best = min(((seg_dist(p.px, p.py, ax, ay, bx, by), sid) for sid, ax, ay, bx, by in segs), default=None)
        if best and best[0] <= network.MATCH_RADIUS_M:
            expected[p.site_id] = (best[1], round(best[0], 6))
    got = {r.site_id: (r.seg_id, round(r.distance, 6)) for r in nearest_line(
        network.match_points(stream), "site_id", raw.reaches, "seg_id", "Shape", network.MATCH_RADIUS_M).collect()}
    assert got == expected


def test_reach_direction_matches_brute_force(spark, raw):
    reaches = {r.seg_id: r for r in raw.reaches.collect()}
    inflow = {}
    for r in reaches.values():
        if r.to_seg:
            inflow.setdefault(r.to_seg, []).append(r)

    def vdist(p, shape):
        return min(math.hypot(p.x - v.x, p.y - v.y) for v in shape)

    expected = {}
    for sid, r in reaches.items():
        p0, p1 = r.Shape[0], r.Shape[-1]
        down = reaches.get(r.to_seg) if r.to_seg else None
        if down is not None:
            which = "start" if vdist(p0, down.Shape) >= vdist(p1, down.Shape) else "end"
        elif sid in inflow:
            u0 = min(vdist(p0, u.Shape) for u in inflow[sid])
            u1 = min(vdist(p1, u.Shape) for u in inflow[sid])
            which = "start" if u0 <= u1 else "end"
        else:
            which = None
        expected[sid] = which
    got = {r.seg_id: r.which_end_up for r in network.reach_direction(raw.reaches).collect()}
    assert got == expected


def test_reach_outlets_match_walk(spark, raw):
    to = {r.seg_id: r.to_seg for r in raw.reaches.collect()}
    expected = {}
    for sid in to:
        node, hops = sid, 0
        while to.get(node) and to[node] in to and hops <= len(to):
            node, hops = to[node], hops + 1
        expected[sid] = (node, hops)
    got = {r.seg_id: (r.outlet_seg_id, r.hops) for r in network.reach_outlets(raw.reaches).collect()}
    assert got == expected


def test_follow_to_root_leaves_cycles_unresolved(spark):
    edges = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6)], "node long, next long"
    )
    got = {r.node: (r.root, r.steps) for r in follow_to_root(edges).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0), 6: (None, None), 7: (None, None),
                   8: (None, None)}


def test_global_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    rows = global_index(df, [F.col("k").desc()], "i", partitions=7).collect()
    pairs = sorted((r.i, r.k) for r in rows)
    assert [i for i, _ in pairs] == list(range(5000))
    assert [k for _, k in pairs] == list(range(4999, -1, -1))


def test_match_checks_fail_the_job(spark):
    bad = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 3, None)],
                                "site_id string, seg_id_orig_match long, seg_id_reassign long")
    with pytest.raises(Exception):
        network.match_checks(bad).collect()
    good = spark.createDataFrame([("a", 1, 1), ("b", 2, 3)], "site_id string, seg_id_orig_match long, seg_id_reassign long")
    assert network.match_checks(good).collect()[0].ok is True


def test_upstream_move_rule(spark):
    # Reach 20 has one inflowing reach (21), reach 30 two (31, 32), reach 40 none.
    def line(*pts):
        return [{"x": float(x), "y": float(y)} for x, y in pts]
    reaches = spark.createDataFrame([
        (20, 0, 1000.0, line((0, 0), (1000, 0))), (21, 20, 500.0, line((-500, 0), (0, 0))),
        (30, 0, 1000.0, line((0, 5000), (1000, 5000))), (31, 30, 500.0, line((-500, 5000), (0, 5000))),
        (32, 30, 500.0, line((-500, 5100), (0, 5000))),
        (40, 0, 1000.0, line((0, 10000), (1000, 10000))),
    ], "seg_id long, to_seg long, shape_length double, Shape array<struct<x:double,y:double>>")
    sites_df = spark.createDataFrame([
        # On 20 and 30 close to their upstream (west) ends; 40 has no inflow, so no upstream end is known.
        ("s20", 50.0, 10.0), ("s30", 50.0, 5010.0), ("s40", 100.0, 10010.0),
    ], "site_id string, px double, py double")
    got = {r.site_id: (r.seg_id_orig_match, r.seg_id_reassign, r.down_up_ratio is None)
           for r in network.match_points_to_reaches(sites_df, reaches).collect()}
    # s20: ratio > 1 and one inflow -> moves; s30: two inflows -> stays; s40: isolated, ratio null -> stays.
    assert got == {"s20": (20, 21, False), "s30": (30, 30, False), "s40": (40, 40, True)}


def test_top_values_by_rank_equals_rank_window(spark):
    from pyspark.sql import Window

    # Lengths with ties, a null and a tie that straddles the cut.
    lengths = [5.0, 5.0, 9.0, 1.0, 1.0, 1.0, None, 7.0, 7.0, 3.0, 2.0, 2.0]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(lengths)], "id long, v double")
    for order in (F.col("v").desc(), F.col("v").asc()):
        for n in (1, 2, 3, 4, 6, 20):
            top = network.top_values_by_rank(rows, "v", order, n).withColumnRenamed("v", "tv")
            got = sorted(
                (r.id, r.rank) for r in rows.join(top, rows["v"].eqNullSafe(top["tv"])).select("id", "rank").collect()
            )
            want = sorted(
                (r.id, r.rank)
                for r in rows.withColumn("rank", F.rank().over(Window.orderBy(order))).where(F.col("rank") <= n).collect()
            )
            assert got == want, (order, n)


def test_busiest_reaches_keeps_ties(spark):
    pairs = [("a", 1), ("b", 1), ("c", 2), ("d", 2), ("e", 3), ("f", 4)]
    matches = spark.createDataFrame(pairs, "site_id string, seg_id_reassign long")
    got = sorted(tuple(r) for r in network.busiest_reaches(matches, n=1).collect())
    assert got == [("a", 1, 2, 1), ("b", 1, 2, 1), ("c", 2, 2, 1), ("d", 2, 2, 1)]
    assert network.busiest_reaches(matches, n=3).count() == 6


def test_match_share_by_state_counts_sites(spark, raw):
    sites_df = sites.stream_sites_by_state(raw)
    cw = network.crosswalk(sites_df, network.match_sites(sites_df, raw.reaches))
    rows = cw.select("site_id", "state_id", "source", "seg_id_reassign").collect()
    expected = {}
    for r in rows:
        all_ids, hit = expected.setdefault((r.state_id, r.source), (set(), set()))
        all_ids.add(r.site_id)
        if r.seg_id_reassign is not None:
            hit.add(r.site_id)
    got = {(r.state_id, r.source): (r.n_sites, r.n_matched, r.share) for r in network.match_share_by_state(cw).collect()}
    assert set(got) == set(expected)
    for k, (all_ids, hit) in expected.items():
        assert got[k][:2] == (len(all_ids), len(hit))
        assert abs(got[k][2] - len(hit) / len(all_ids)) < 1e-12


def test_checked_matches_guard(spark, monkeypatch):
    schema = ("site_id string, seg_id_orig_match long, seg_id_reassign long, offset double, up_dist double, "
              "down_dist double, down_up_ratio double")
    good = [("a", 1, 1, 10.0, 5.0, 7.0, 1.4), ("b", 2, 3, 20.0, 1.0, 4.0, 4.0)]
    monkeypatch.setattr(network, "match_sites", lambda sites, reaches: spark.createDataFrame(good, schema))
    got = sorted(tuple(r) for r in network.checked_matches(None, None).collect())
    assert got == sorted(good)
    twice = good + [("a", 4, 4, 30.0, None, None, None)]
    monkeypatch.setattr(network, "match_sites", lambda sites, reaches: spark.createDataFrame(twice, schema))
    with pytest.raises(Exception):
        network.checked_matches(None, None).collect()


def test_outlet_site_counts_brute_force(spark):
    # A small forest: 3 -> 2 -> 1 (outlet), 5 -> 4 (outlet), 7 <-> 8 (a cycle).
    edges = [(1, 0), (2, 1), (3, 2), (4, 0), (5, 4), (7, 8), (8, 7)]
    reaches = spark.createDataFrame(edges, "seg_id long, to_seg long")
    outlets = network.reach_outlets(reaches)
    matches = spark.createDataFrame(
        [("a", 3), ("b", 3), ("c", 1), ("d", 5), ("e", 7), ("f", None)], "site_id string, seg_id_reassign long"
    )
    got = sorted(tuple(r) for r in network.outlet_site_counts(matches, outlets).collect())
    assert got == [(1, 3, 2), (4, 1, 1)]


def test_fine_outlines_give_the_same_answers(spark):
    """Wavy made-up outlines of 10,000 vertices: containment and near distances equal a test against every edge."""
    t = np.linspace(0, 2 * np.pi, 10_001)
    radius = 60_000 + 9_000 * np.sin(7 * t) + 700 * np.sin(900 * t)
    rings = {n: np.column_stack([x + radius * np.cos(t), y + radius * np.sin(t)]) for n, x, y in (("a", 0, 0), ("b", 90_000, 20_000))}
    shapes = spark.createDataFrame(
        [(n, 5_000.0, [{"x": float(x), "y": float(y)} for x, y in ring]) for n, ring in rings.items()],
        "name string, buffer double, ring array<struct<x: double, y: double>>")
    rng = np.random.default_rng(5)
    points = rng.uniform([-90_000, -90_000], [180_000, 110_000], (400, 2))
    rows = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "id int, px double, py double")
    found = {(r.id, r.name): (r.inside, r.distance) for r in shape_candidates(rows, shapes, 20_000.0).collect()}
    assert {i for i, _ in found} == set(range(400))
    for name, ring in rings.items():
        a, b = ring[:-1], ring[1:]
        for i, p in enumerate(points):
            straddles = (a[:, 1] > p[1]) != (b[:, 1] > p[1])
            at = (b[straddles, 0] - a[straddles, 0]) * (p[1] - a[straddles, 1]) / (b[straddles, 1] - a[straddles, 1]) + a[straddles, 0]
            inside = bool((p[0] < at).sum() % 2)
            along = np.clip(((p - a) * (b - a)).sum(axis=1) / ((b - a) ** 2).sum(axis=1), 0, 1)[:, None]
            distance = np.sqrt(((a + along * (b - a) - p) ** 2).sum(axis=1)).min()
            got_inside, got_distance = found.get((i, name), (False, None))
            assert got_inside == inside, (i, name)
            if distance <= 5_000:
                assert abs(got_distance - distance) < 1e-6
            else:
                assert got_distance is None or got_distance > 5_000
