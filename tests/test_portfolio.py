"""Survival, roll rates and peak exposure on small hand-built rows (made up for the test)."""

import itertools
import math
import random

import numpy as np
import pytest

from grouplend.operators import portfolio
from tables import d, rows_by, table, ts

AS_OF = "2025-09-01T00:00:00Z"


def test_survival_counts_running_loans_while_they_are_watched(spark):
    loans = table(spark, "loan_accounts", [{"id": i, "disbursed_at": ts("2025-01-01 12:00")} for i in range(1, 6)] + [
        {"id": 6, "disbursed_at": None}, {"id": 7, "disbursed_at": ts("2025-09-01 00:00")}, {"id": 8, "disbursed_at": ts("2025-01-01 00:00")}])
    paid, never = "2025-02-01", None
    inst = table(spark, "loan_installments", [
        {"loan_id": 1, "due_date": d("2025-02-01"), "paid_at": never},  # missed on 6 February, 35 days after disbursal
        {"loan_id": 1, "due_date": d("2025-03-01"), "paid_at": never},
        {"loan_id": 2, "due_date": d("2025-02-01"), "paid_at": "2025-02-06 00:00:00"},  # at the deadline, so in time; watched for 35 days
        {"loan_id": 3, "due_date": d("2025-02-01"), "paid_at": paid}, {"loan_id": 3, "due_date": d("2025-03-01"), "paid_at": "junk"},
        {"loan_id": 4, "due_date": d("2026-01-01"), "paid_at": never},  # still running: watched until the as-of time
        {"loan_id": 5, "due_date": None, "paid_at": never}, {"loan_id": 6, "due_date": d("2025-02-01")},
        {"loan_id": 7, "due_date": d("2025-02-01")}, {"loan_id": 99, "due_date": d("2025-02-01")}])
    got = [tuple(r) for r in portfolio.default_survival_curve(inst, loans, AS_OF).orderBy("age_days").collect()]
    assert got == [(35, 4, 1, 0.75), (63, 2, 1, pytest.approx(0.375))]


def test_roll_rates_follow_the_snapshot_dates(spark):
    dates = [d("2024-03-31"), d("2024-06-30"), d("2024-09-30")]
    row = lambda id, loan, date, **due: {"id": id, "loan_account_id": loan, "snapshot_date": dates[date], **due}
    snapshots = table(spark, "loan_ageing_snapshot", [
        row(1, 1, 0), row(2, 1, 1, overdue_0_30=5.0), row(2, 1, 1, overdue_0_30=5.0), row(3, 1, 2, overdue_31_60=5.0, overdue_0_30=1.0),
        row(4, 2, 0, overdue_0_30=0.0), row(5, 2, 2),  # missing at the date between: gone
        row(6, 3, 0, overdue_0_30=-1.0), row(7, 3, 0, overdue_365_plus=1.0), row(8, 3, 1, overdue_365_plus=None)])
    got = {(r["from_class"], r["to_class"]): tuple(r)[2:] for r in portfolio.ageing_roll_rates(snapshots, 2).collect()}
    assert len(got) == 56
    assert {k: v[0] for k, v in got.items() if v[0]} == {
        ("current", "0_30"): 1, ("current", "gone"): 2, ("0_30", "31_60"): 1, ("365_plus", "current"): 1}
    assert got["current", "31_60"] == (0, 0.0, pytest.approx(1 / 3)) and got["31_60", "31_60"] == (0, None, 1.0)
    assert got["365_plus", "gone"] == (0, 0.0, pytest.approx(2 / 3))
    for start in portfolio.CLASSES:
        assert sum(v[2] for k, v in got.items() if k[0] == start) == pytest.approx(1)


def test_roll_rates_of_an_empty_table(spark):
    got = portfolio.ageing_roll_rates(table(spark, "loan_ageing_snapshot", [])).collect()
    assert all(r["moves"] == 0 and r["move_rate"] is None and r["later_rate"] == (r["from_class"] == r["to_class"]) for r in got)


def test_peak_exposure_ties_and_replacements(spark):
    loan = lambda member, amount, opened, closed=None, status="Closed": {
        "member_id": member, "sanctioned_amount": amount, "disbursed_at": opened and ts(opened), "updated_at": ts(closed or "2030-01-01"),
        "status": status if closed else "WRITTEN_OFF"}
    got = rows_by(portfolio.peak_exposure(table(spark, "loan_accounts", [
        loan(1, 100.0, "2024-01-01", "2024-06-01"), loan(1, 100.0, "2024-06-01", "2024-07-01"),  # replaced, never both
        loan(2, 10.1, "2024-01-01"), loan(2, 20.2, "2024-01-01"), loan(2, None, "2024-02-01"),
        loan(3, 5.0, "2024-01-01", "2024-01-01"), loan(4, 5.0, None), loan(5, None, "2024-01-01", status=None)])), "member_id")
    assert {k: (v["peak_amount"], v["peak_at"].isoformat(), v["open_loans"]) for k, v in got.items()} == {
        1: (100.0, "2024-01-01T00:00:00", 1), 2: (30.3, "2024-01-01T00:00:00", 2), 5: (0.0, "2024-01-01T00:00:00", 1)}


def cheapest_periods(labelled, defaults, penalty):
    """By trying every way to cut the months."""
    def cost(a, b):
        n, d = sum(labelled[a:b]), sum(defaults[a:b])
        return -2 * sum(x * math.log(x / n) for x in (d, n - d) if x)

    ways = []
    for k in range(len(labelled)):
        for cuts in itertools.combinations(range(1, len(labelled)), k):
            starts = [0, *cuts]
            ways.append((sum(map(cost, starts, [*cuts, len(labelled)])) + penalty * k, k, starts))
    lowest = min(ways)[0]
    return min(w[1:] for w in ways if w[0] <= lowest + 1e-6)[1]


def test_periods_equal_trying_every_cut():
    rng = random.Random(8)
    for trial in range(150):
        labelled = [rng.choice([1, 2, 10, 40]) for _ in range(rng.randrange(1, 9))]
        defaults = [rng.choice([0, n, n // 2, rng.randrange(n + 1)]) for n in labelled]
        penalty = rng.choice([0.0, 1.0, 6.0])
        assert portfolio.cut_into_periods(np.array(labelled), np.array(defaults), penalty) == cheapest_periods(labelled, defaults, penalty)


def test_breaks_of_branches(spark):
    rows = [(b, ts(f"2024-{m:02d}-01 00:00"), int(i < (16 if b == 1 and m > 6 else 2))) for b in (1, 2, None) for m in (1, 2, 3, 5, 7, 8, 9) for i in range(20)]
    spine = spark.createDataFrame([*rows, (1, None, 1)], "branch_id long, disbursed_at timestamp, fpd int")
    got = sorted((tuple(map(str, r)) for r in portfolio.default_rate_breaks(spine).collect()))
    assert got == [("1", "2024-01-01", "2024-05-01", "80", "8", "0.1"), ("1", "2024-07-01", "2024-09-01", "60", "48", "0.8"),
                   ("2", "2024-01-01", "2024-09-01", "140", "14", "0.1"), ("None", "2024-01-01", "2024-09-01", "140", "14", "0.1")]
