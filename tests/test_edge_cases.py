"""Null, tie and boundary rules on small hand-built rows.

Every row here is made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from grouplend.operators import group, guarantor, history, kyc, labels, member, product, savings
from tables import d, rows_by, table, ts

AS_OF = "2025-09-01T00:00:00Z"


def installments(spark, rows):
    base = {"installment_number": 1, "principal_amount": 1.0, "interest_amount": 0.0, "total_due": 1.0,
            "status": "PAID", "updated_at": ts("2025-01-01 00:00")}
    return table(spark, "loan_installments", [{**base, **r} for r in rows])


def test_label_boundaries_and_unreadable_payments(spark):
    inst = installments(spark, [
        {"id": 1, "loan_id": 1, "due_date": d("2024-01-01"), "paid_at": "2024-01-06 00:00:00"},
        {"id": 2, "loan_id": 2, "due_date": d("2024-01-01"), "paid_at": "2024-01-06T00:00:01Z"},
        {"id": 3, "loan_id": 3, "due_date": d("2024-01-01"), "paid_at": None},
        {"id": 4, "loan_id": 4, "due_date": d("2024-01-01"), "paid_at": "31/12/2024 10:00"},
        {"id": 5, "loan_id": 5, "due_date": d("2024-01-01"), "paid_at": "2024-01-06 05:29:59+05:30"},
        {"id": 6, "loan_id": 6, "due_date": d("2024-01-01"), "paid_at": "2024-01-06"},
        {"id": 7, "loan_id": 7, "due_date": d("2024-01-01"), "paid_at": "   "},
        {"id": 8, "loan_id": 8, "due_date": None, "paid_at": "2024-01-02"},
        {"id": 9, "loan_id": 9, "due_date": d("2025-08-27"), "paid_at": None},
        {"id": 10, "loan_id": 10, "due_date": d("2024-01-01"), "paid_at": "2024-01-02", "installment_number": 2},
        {"id": 11, "loan_id": 1, "due_date": d("2024-01-01"), "paid_at": "2024-01-07"},
    ])
    got = rows_by(labels.fpd_label(inst, AS_OF), "installment_id")
    assert {k: v["fpd"] for k, v in got.items()} == {1: 0, 2: 1, 3: 1, 4: 1, 5: 0, 6: 0, 7: 1, 11: 1}
    # Deadline equal to as-of (2025-08-27 + 5 days) and a null due date are not matured.
    assert 8 not in got and 9 not in got


def test_prior_loan_count_ties_and_undisbursed(spark):
    loans = table(spark, "loan_accounts", [
        {"id": 1, "member_id": 7, "disbursed_at": ts("2024-01-01 00:00")},
        {"id": 2, "member_id": 7, "disbursed_at": ts("2024-02-01 00:00")},
        {"id": 3, "member_id": 7, "disbursed_at": ts("2024-02-01 00:00")},
        {"id": 4, "member_id": 7, "disbursed_at": None},
    ])
    got = rows_by(member.prior_loan_count(loans), "loan_id")
    assert {k: v["prior_loan_count"] for k, v in got.items()} == {1: 0, 2: 1, 3: 1, 4: 0}


def test_avg_loan_gap_floors_each_gap(spark):
    members = table(spark, "members", [{"id": 1, "created_at": ts("2020-01-01 00:00")},
                                       {"id": 2, "created_at": ts("2020-01-01 00:00")}])
    loans = table(spark, "loan_accounts", [
        {"id": 1, "member_id": 1, "disbursed_at": ts("2024-01-01 00:00")},
        {"id": 2, "member_id": 1, "disbursed_at": ts("2024-01-02 12:00")},
        {"id": 3, "member_id": 1, "disbursed_at": ts("2024-01-05 00:00")},
        {"id": 4, "member_id": 2, "disbursed_at": ts("2024-01-01 00:00")},
    ])
    got = rows_by(member.avg_loan_gap_days(members, loans), "member_id")
    assert got[1]["avg_loan_gap_days"] == pytest.approx(1.5)  # gaps 1.5 -> 1 and 2.5 -> 2
    assert got[2]["avg_loan_gap_days"] is None


def test_elapsed_days_rounds_down_not_midnights(spark):
    members = table(spark, "members", [{"id": 1, "created_at": ts("2025-09-01 02:00"), "date_of_birth": d("2025-08-31")}])
    got = rows_by(member.member_age_tenure(members, AS_OF), "member_id")[1]
    assert got["member_tenure"] == -1 and got["member_age"] == 1


def test_savings_ledger_rules(spark):
    accounts = table(spark, "savings_accounts", [
        {"id": 1, "member_id": 1, "account_number": "a", "status": "x", "opening_date": d("2025-01-01")},
        {"id": 2, "member_id": 2, "account_number": "b", "status": "x", "opening_date": None},
        {"id": 3, "member_id": 3, "account_number": "c", "status": "x", "opening_date": d("2020-01-01")},
    ])
    created = ts("2025-01-01 00:00")
    txns = table(spark, "savings_transactions", [
        {"id": 1, "savings_account_id": 1, "fin_st_dt": d("2025-08-01"), "sav_cr": 100.0, "sav_dr": 0.0, "created_at": created},
        {"id": 2, "savings_account_id": 1, "fin_st_dt": d("2025-08-02"), "sav_cr": 0.0, "sav_dr": 0.0, "created_at": created},
        {"id": 2, "savings_account_id": 1, "fin_st_dt": d("2025-08-02"), "sav_cr": 0.0, "sav_dr": 0.0, "created_at": created},
        {"id": 3, "savings_account_id": 2, "fin_st_dt": None, "sav_cr": 5.0, "sav_dr": None, "created_at": created},
        {"id": 4, "savings_account_id": 99, "fin_st_dt": d("2025-08-02"), "sav_cr": 7.0, "sav_dr": 1.0, "created_at": created},
    ])
    got = rows_by(savings.savings_ledger_features(txns, accounts, AS_OF), "member_id")
    assert set(got) == {1, 2}  # orphan account 99 dropped; member 3 has no transaction
    assert got[1]["avg_monthly_deposit"] == pytest.approx(50.0)  # 100 and 0, the copy counted once
    assert got[1]["deposit_growth_trend"] is None and got[1]["deposit_to_withdrawal_ratio"] is None
    assert got[1]["deposit_consistency_months"] == 1
    assert got[2]["deposit_consistency_months"] == 0 and got[2]["inactive_savings_months"] is None
    assert got[2]["days_since_last_savings_txn"] is None


def test_max_consecutive_missed_runs(spark):
    meetings = table(spark, "meeting_records", [
        {"id": m, "group_id": 1, "meeting_date": d(f"2025-01-{m:02d}"), "meeting_type": "REGULAR",
         "recorded_at": ts("2025-01-01 00:00")} for m in range(1, 7)
    ])
    marks = [False, False, None, False, True, False]
    attendance = table(spark, "attendance_records", [
        {"id": 10 + i, "member_id": 1, "meeting_id": i + 1, "present": p, "marked_at": ts("2025-01-01 00:00")}
        for i, p in enumerate(marks)
    ] + [{"id": 99, "member_id": 2, "meeting_id": 404, "present": False, "marked_at": ts("2025-01-01 00:00")}])
    got = rows_by(group.max_consecutive_missed(attendance, meetings), "member_id")
    assert got[1]["max_consecutive_missed"] == 2
    assert got[2]["max_consecutive_missed"] == 0


def test_group_default_and_stability_rates(spark):
    members = table(spark, "members", [
        {"id": i, "group_id": 1, "created_at": ts("2020-01-01 00:00"), "status": s}
        for i, s in [(1, "Active "), (2, "INACTIVE"), (3, None), (4, "dormant")]
    ])
    ageing = table(spark, "loan_ageing_snapshot", [
        {"id": 1, "member_id": 1, "loan_account_id": 1, "branch_id": 1, "snapshot_date": d("2024-01-01"),
         "npa_classification": "standard", "par_30_amount": 0.0, "par_90_amount": 0.0},
        {"id": 2, "member_id": 2, "loan_account_id": 2, "branch_id": 1, "snapshot_date": d("2024-01-01"),
         "npa_classification": "STANDARD", "par_30_amount": 0.0, "par_90_amount": 0.0},
        {"id": 3, "member_id": 3, "loan_account_id": 3, "branch_id": 1, "snapshot_date": d("2024-01-01"),
         "npa_classification": None, "par_30_amount": 0.0, "par_90_amount": 0.0},
    ])
    assert group.group_default_rate(members, ageing).first()["group_default_rate"] == pytest.approx(0.5)
    assert group.group_stability_ratio(members).first()["group_stability_ratio"] is None


def test_group_repayment_is_mean_of_means(spark):
    members = table(spark, "members", [{"id": 1, "group_id": 9, "created_at": ts("2020-01-01 00:00")},
                                       {"id": 2, "group_id": 9, "created_at": ts("2020-01-01 00:00")}])
    loans = table(spark, "loan_accounts", [{"id": 1, "member_id": 1}, {"id": 2, "member_id": 1}, {"id": 3, "member_id": 2}])
    inst = installments(spark, [
        {"id": 1, "loan_id": 1, "due_date": d("2024-01-10"), "paid_at": "2024-01-10"},
        {"id": 2, "loan_id": 2, "due_date": d("2024-01-10"), "paid_at": "2024-01-11"},
        {"id": 3, "loan_id": 3, "due_date": d("2024-01-10"), "paid_at": "2024-01-01"},
    ])
    got = group.group_avg_repayment_rate(inst, loans, members).first()
    assert got["group_avg_repayment_rate"] == pytest.approx(0.75)


def test_kyc_latest_non_null_per_column(spark):
    kyc_rows = table(spark, "kyc_submissions", [
        {"id": 1, "member_id": 1, "document_type": "x", "status": "REJECTED",
         "created_at": ts("2024-01-01 00:00"), "reviewed_at": ts("2024-01-03 00:00")},
        {"id": 2, "member_id": 1, "document_type": "x", "status": "PENDING",
         "created_at": ts("2024-02-01 00:00"), "reviewed_at": None},
    ])
    got = rows_by(kyc.kyc_member_summary(kyc_rows), "member_id")[1]
    assert got["kyc_status"] == "PENDING" and got["kyc_days_to_review"] == 2
    assert got["kyc_rejected_count"] == 1 and got["kyc_attempt_count"] == 2
    loans = table(spark, "loan_accounts", [{"id": 5, "member_id": 1, "disbursed_at": ts("2024-01-02 22:00")},
                                           {"id": 6, "member_id": 2, "disbursed_at": None}])
    per_loan = rows_by(kyc.kyc_loan_features(loans, kyc_rows), "loan_id")
    assert per_loan[5]["days_kyc_to_loan_sanction"] == -1 and per_loan[5]["kyc_completed_before_loan"] == 0
    assert per_loan[6]["days_kyc_to_loan_sanction"] is None and per_loan[6]["kyc_completed_before_loan"] == 0


def test_guarantor_without_snapshot_and_loan_key(spark):
    guarantors = table(spark, "loan_guarantors", [
        {"id": 1, "loan_account_id": 7, "guarantor_member_id": 40, "created_at": ts("2024-01-01 00:00")},
    ])
    snaps = table(spark, "guarantor_exposure_snapshots", [])
    got = guarantor.guarantor_loan_features(guarantors, snaps).first()
    assert got["avg_guarantor_burden_tier"] is None
    assert got["total_contingent_liability"] == 0.0 and got["guarantors_with_overdue"] == 0
    loans = table(spark, "loan_accounts", [{"id": 3, "member_id": 1}, {"id": 7, "member_id": 2}])
    counts = rows_by(guarantor.guarantor_count(guarantors, loans), "loan_id")
    assert counts[3]["guarantor_count"] == 0 and counts[7]["guarantor_count"] == 1


def test_latest_exposure_takes_values_from_different_rows(spark):
    snaps = table(spark, "guarantor_exposure_snapshots", [
        {"id": 1, "guarantor_member_id": 5, "snapshot_date": d("2025-04-30"), "active_guarantee_count": 3,
         "guarantor_burden_tier": "high", "contingent_principal": 10.0},
        {"id": 2, "guarantor_member_id": 5, "snapshot_date": d("2025-05-31"), "active_guarantee_count": None,
         "guarantor_burden_tier": "LOW", "contingent_principal": None},
        {"id": 3, "guarantor_member_id": 5, "snapshot_date": None, "active_guarantee_count": None,
         "guarantor_burden_tier": "UNRATED", "contingent_principal": None},
    ])
    got = guarantor.latest_guarantor_exposure(snaps).first()
    assert got["active_guarantee_count"] == 3 and got["contingent_principal"] == 10.0
    assert got["guarantor_burden_tier"] == "UNRATED"


def test_prior_history_pools_installments(spark):
    loans = table(spark, "loan_accounts", [
        {"id": 1, "member_id": 1, "disbursed_at": ts("2024-01-01 00:00"), "status": "closed",
         "updated_at": ts("2024-03-01 00:00")},
        {"id": 2, "member_id": 1, "disbursed_at": ts("2024-06-01 00:00"), "status": "DISBURSED",
         "updated_at": ts("2024-06-01 00:00")},
        {"id": 3, "member_id": 1, "disbursed_at": None, "status": "SANCTIONED", "updated_at": ts("2024-06-01 00:00")},
    ])
    inst = installments(spark, [
        {"id": 1, "loan_id": 1, "due_date": d("2024-02-10"), "paid_at": "2024-02-08"},
        {"id": 2, "loan_id": 1, "due_date": d("2024-02-10"), "paid_at": "2024-02-14", "installment_number": 2},
        {"id": 3, "loan_id": 1, "due_date": d("2024-02-10"), "paid_at": None, "installment_number": 3},
    ])
    ageing = table(spark, "loan_ageing_snapshot", [])
    got = rows_by(history.prior_loan_history(loans, inst, ageing), "loan_id")
    assert got[2]["avg_installment_delay_days"] == pytest.approx(2.0)
    assert got[2]["pct_ontime_installments"] == pytest.approx(0.5)
    assert got[2]["completed_loans_count"] == 1 and got[2]["days_since_last_loan_closed"] == 92
    assert got[1]["avg_installment_delay_days"] is None and got[1]["completed_loans_count"] == 0
    assert got[3]["prior_npa_loan_count"] == 0 and got[3]["max_overdue_amount_ever"] == 0.0


def test_collateral_ratio_zero_when_not_computable(spark):
    loans = table(spark, "loan_accounts", [
        {"id": 1, "sanctioned_amount": 0.0, "collateral_value": 5.0},
        {"id": 2, "sanctioned_amount": 3.0, "collateral_value": None},
        {"id": 3, "sanctioned_amount": 3.0, "collateral_value": 1.015 * 3},
    ])
    got = rows_by(product.collateral_coverage_ratio(loans), "loan_id")
    assert got[1]["collateral_coverage_ratio"] == 0.0 and got[2]["collateral_coverage_ratio"] == 0.0


def test_round_half_even_on_binary_value(spark):
    from grouplend.functions.expressions import round_half_even

    row = spark.range(1).select(round_half_even(F.lit(1.015), 2).alias("a"),
                                round_half_even(F.lit(2.5), 0).alias("b")).first()
    assert row["a"] == 1.01 and row["b"] == 2.0
