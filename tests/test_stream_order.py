"""Stream order and upstream totals against a plain walk from the headwaters down."""

from __future__ import annotations

import random

from hydrotemp.plans.network import reach_stream_order
from hydrotemp.sources.tables import read_table


def by_walk(rows):
    """seg_id -> (order, reaches upstream, length), nulls on cycles; ``rows`` are (seg_id, to_seg, length)."""
    length = {i: w for i, _, w in rows}
    down = {i: t if t in length else None for i, t, _ in rows}
    inflows = {i: [] for i in length}
    for i, t in down.items():
        if t is not None:
            inflows[t].append(i)
    open_inflows = {i: len(x) for i, x in inflows.items()}
    ready, done = [i for i, n in open_inflows.items() if not n], {}
    while ready:
        i = ready.pop()
        above = [done[x] for x in inflows[i]]
        top = max([o for o, _, _ in above], default=0)
        order = max(1, top + (sum(o == top for o, _, _ in above) > 1))
        done[i] = order, sum(n + 1 for _, n, _ in above), length[i] + sum(w for _, _, w in above)
        if down[i] is not None:
            open_inflows[down[i]] -= 1
            if not open_inflows[down[i]]:
                ready.append(down[i])
    return {i: done.get(i, (None, None, None)) for i in length}


def orders(df):
    return {r.seg_id: (r.stream_order, r.n_upstream, r.upstream_length) for r in df.collect()}


def made_up_network():
    """A path of 700 reaches with side streams, a bushy tree, one wide confluence, cycles, and an unknown downstream id."""
    rng, rows = random.Random(1), []
    for i in range(1, 701):
        rows.append((i, i - 1, 1.0 * rng.randrange(100)))
        if i % 50 == 0:
            rows += [(10_000 + i, i, 5.0), (20_000 + i, 10_000 + i, 2.0), (30_000 + i, 10_000 + i, 2.0)]
    rows += [(-i, -(i // 2) if i > 1 else 0, 3.0) for i in range(1, 256)]
    rows += [(50_000 + i, 50_000 if i else 0, 1.0) for i in range(40)]
    big = 1 << 60
    return rows + [(big, big, 1.0), (big + 1, big, 2.0), (big + 2, big + 3, 1.0), (big + 3, big + 2, 1.0), (big + 4, big + 3, 1.0),
                   (big + 5, big + 4, 1.0), (big + 6, 77_777_777, 4.0)]


def test_orders_equal_a_plain_walk(spark):
    rows = made_up_network()
    assert orders(reach_stream_order(spark.createDataFrame(rows, "seg_id long, to_seg long, shape_length double"))) == by_walk(rows)


def test_orders_of_the_odd_network(spark, odd_dir):
    reaches = read_table(spark, odd_dir, "reaches")
    want = by_walk([(r.seg_id, r.to_seg or None, r.shape_length) for r in reaches.select("seg_id", "to_seg", "shape_length").collect()])
    found = orders(reach_stream_order(reaches))
    assert found.keys() == want.keys()
    for i, (order, n, length) in want.items():
        assert found[i][:2] == (order, n)
        assert (found[i][2] is None) == (length is None) and (length is None or abs(found[i][2] - length) < 1e-6)


def test_no_reaches(spark):
    assert reach_stream_order(spark.createDataFrame([], "seg_id long, to_seg long, shape_length double")).count() == 0
