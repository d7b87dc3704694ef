"""Guarantee rings: the distributed components agree with a brute-force closure."""

import random

from grouplend.operators.rings import strongly_connected_components


def brute_components(edges):
    nodes = {v for e in edges for v in e}
    reach = {v: {v} for v in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            new = reach[b] - reach[a]
            if new:
                reach[a] |= new
                changed = True
    out = {}
    for v in nodes:
        comp = {u for u in nodes if u in reach[v] and v in reach[u]}
        if len(comp) >= 2:
            out[v] = min(comp)
    return out


def test_components_match_brute_force(spark):
    rnd = random.Random(11)
    for trial in range(3):
        n = 25
        edges = {(rnd.randrange(n), rnd.randrange(n)) for _ in range(40)}
        edges = {(a, b) for a, b in edges if a != b}
        df = spark.createDataFrame(sorted(edges), "src bigint, dst bigint")
        got = {r["member_id"]: r["component"] for r in strongly_connected_components(df).collect()}
        want = brute_components(edges)
        assert {k: v for k, v in got.items() if list(got.values()).count(v) >= 2} == want


def test_two_cycles_joined_by_a_chain(spark):
    edges = [(1, 2), (2, 1), (2, 3), (3, 4), (4, 5), (5, 4), (6, 6 + 1)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["member_id"]: r["component"] for r in strongly_connected_components(df).collect()}
    assert got[1] == got[2] == 1 and got[4] == got[5] == 4
    assert 3 not in got or got[3] == 3
