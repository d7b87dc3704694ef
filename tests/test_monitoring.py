"""Drift and capture reports against plain Python, and the trained-model reports end to end."""

import datetime as dt
import math
import random

import pytest
from grouplend.operators import models as mdl
from grouplend.plans import backtests, from_path

QUICK = mdl.ModelSettings(logistic_max_iter=20, tree_max_depth=4, forest_trees=5, forest_max_depth=4, boosting_rounds=3,
                          network_max_iter=5)
CUT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def expected_psi(rows, column):
    """Index and bins of one column, from (value, is_recent) pairs."""
    old = sorted(r[column] for r in rows if not r["recent"] and r[column] is not None)
    numeric = any(isinstance(r[column], float) for r in rows)
    edges = {old[math.ceil(k * len(old) / 10) - 1] for k in range(1, 10)} if numeric and old else set()
    place = lambda v: v if v is None or not numeric else sum(e < v for e in edges)
    bins = {}
    for r in rows:
        bins.setdefault(place(r[column]), [0, 0])[r["recent"]] += 1
    sizes = [sum(not r["recent"] for r in rows), sum(r["recent"] for r in rows)]
    shares = [[(c / n) or 0.0001 for c, n in zip(b, sizes)] for b in bins.values()]
    return len(bins), sum((r - b) * math.log(r / b) for b, r in shares)


def test_latest_quarters():
    assert backtests.latest_quarters("2025-09-01T00:00:00Z", 2) == [
        (dt.date(2025, 1, 1), dt.date(2025, 4, 1)), (dt.date(2025, 4, 1), dt.date(2025, 7, 1))]
    assert backtests.latest_quarters("2025-01-01T00:00:00Z", 1) == [(dt.date(2024, 10, 1), dt.date(2025, 1, 1))]


def test_no_scores_without_both_classes(spark):
    split = spark.range(20).selectExpr("id AS installment_id", "0 AS fpd", "rand(1) AS x", "IF(id < 15, 'train', 'test') AS split")
    assert backtests.fit_and_score(split, "logistic").isEmpty()


def test_grace_periods_share_their_installments(spark, sf01):
    rows = {r["grace_days"]: r for r in from_path.grace_period_study(spark, sf01, grace_days=(5, 30), settings=QUICK).collect()}
    ended = from_path.matured_first_installments(spark, sf01, grace_days=30)
    assert rows[5]["labelled"] == rows[30]["labelled"] == ended.count()
    assert rows[30]["defaults"] == from_path.fpd_label(spark, sf01, grace_days=30).filter("fpd = 1").count() <= rows[5]["defaults"]


def test_backtest_counts(spark, sf01):
    rows = from_path.walk_forward_backtest(spark, sf01, settings=QUICK).collect()
    known = from_path.loan_spine(spark, sf01).join(from_path.fpd_label(spark, sf01).select("installment_id", "fpd_deadline"), "installment_id")
    for r in rows:
        start = f"TIMESTAMP '{r['quarter_start']} 00:00:00Z'"
        assert r["train_rows"] == known.filter(f"disbursed_at < {start} AND fpd_deadline < {start}").count()
        assert r["auc"] is None or 0 <= r["auc"] <= 1
    assert len(rows) == 4 and [r["train_rows"] for r in rows] == sorted(r["train_rows"] for r in rows)
