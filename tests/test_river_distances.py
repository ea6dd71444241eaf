"""River distances against a plain walk, with a long river and cycles."""

from __future__ import annotations

from hydrotemp.plans.network import reach_river_distances


def test_distances_equal_a_plain_walk(spark):
    to = {i: i + 1 for i in range(1, 70)} | {70: 0, 100: 35, 101: 100, 102: 999, 103: None}
    to |= {200: 201, 201: 202, 202: 200, 203: 200, 204: 203, 205: 204, 300: 300, 301: 300}  # two cycles and what leads to them
    length = {s: 1.5 * s for s in to}
    cycles = {200, 201, 202, 300}
    expected = {}
    for up in set(to) - cycles:
        at, steps, way = to[up], 0, 0.0
        while at in to and at not in cycles:
            steps, way = steps + 1, way + length[at]
            expected[up, at] = (steps, way)
            at = to[at]
    df = spark.createDataFrame([(s, t, length[s]) for s, t in to.items()], "seg_id long, to_seg long, shape_length double")
    rows = reach_river_distances(df).collect()
    found = {(r.up_seg_id, r.down_seg_id): (r.n_steps, r.distance_m) for r in rows}
    assert len(rows) == len(found) and found == expected
    assert (205, 203) in found and reach_river_distances(df.limit(0)).count() == 0
