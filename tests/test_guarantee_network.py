"""Guarantee clusters and risk passed on, against plain Python on networks made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest

from grouplend.operators.guarantee_network import guarantee_cores, guarantee_risk_spread
from tables import table


@pytest.fixture(scope="module")
def network():
    """Guarantor and borrower of each loan: a dense group, a chain into it, a pair, and some stray rows."""
    rng = random.Random(2)
    pairs = [(rng.randrange(14), rng.randrange(14)) for _ in range(90)] + [(i, i + 1) for i in range(13, 30)] + [(50, 51), (51, 50), (52, 52)]
    return pairs + [(a + 100, b + 100) for a in range(6) for b in range(a)] + [(1, 50)]


@pytest.fixture(scope="module")
def frames(spark, network):
    loans = table(spark, "loan_accounts", [{"id": i, "member_id": b} for i, (_, b) in enumerate(network)])
    guarantees = [{"loan_account_id": i, "guarantor_member_id": a} for i, (a, _) in enumerate(network)]
    return table(spark, "loan_guarantors", [*guarantees, guarantees[0], {"loan_account_id": 9999, "guarantor_member_id": 3}]), loans


def core(near, k):
    left = set(near)
    while weak := {m for m in left if len(near[m] & left) < k}:
        left -= weak
    return left


def test_cores_equal_peeling(frames, network):
    near = {m: {a + b - m for a, b in network if a != b and m in (a, b)} for m in {m for pair in network for m in pair}}
    inside, expected = core(near, 4), {}
    for m in inside:
        seen, todo = set(), [m]
        while todo:
            if (x := todo.pop()) not in seen:
                seen.add(x)
                todo += near[x] & inside
        expected[m] = (max(k for k in range(20) if m in core(near, k)), len(near[m] & inside), min(seen), len(seen))
    got = {r["member_id"]: tuple(r)[1:] for r in guarantee_cores(*frames).collect()}
    assert got == expected and len({v[2] for v in got.values()}) == 2
    assert guarantee_cores(*frames, min_links=50).count() == 0


def test_risk_equals_solving_the_equations(spark, frames, network):
    edges = {(a, b) for a, b in network if a != b}
    members = sorted({m for pair in edges for m in pair})
    labels = [(m, int(m % 3 == 0)) for m in members] + [(0, 0), (30, 0), (777, 1), (None, 1)]
    own = {m: np.mean([fpd for x, fpd in labels if x == m]) for m in members}
    guarantors = Counter(b for _, b in edges)
    matrix = np.eye(len(members))
    for a, b in edges:
        matrix[members.index(a), members.index(b)] -= 0.85 / guarantors[b]
    expected = dict(zip(members, np.linalg.solve(matrix, [own[m] for m in members])))
    got = {r["member_id"]: tuple(r)[1:] for r in guarantee_risk_spread(*frames, spark.createDataFrame(labels, "member_id long, fpd int")).collect()}
    assert got == {m: (pytest.approx(own[m]), pytest.approx(expected[m], abs=1e-6)) for m in members}
