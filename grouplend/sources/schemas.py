"""Declared schemas of the twelve group-lending source tables.

Reads are checked against these declarations, so a renamed column or a
type that cannot hold the declared one fails at load time instead of
producing silent nulls deep inside a feature.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(
        ("id", L), ("group_id", L), ("date_of_birth", DT), ("created_at", TS),
        ("aadhar_number", S), ("gender", S), ("occupation", S), ("caste_category", S),
        ("marital_status", S), ("status", S), ("updated_at", TS),
    ),
    "loan_products": _schema(
        ("id", L), ("product_name", S), ("roi_tier_1_rate", D), ("min_loan_amount", D),
        ("max_loan_amount", D), ("thrift_eligibility_multiplier", D),
        ("repayment_due_day", I), ("is_active", B),
    ),
    "loan_accounts": _schema(
        ("id", L), ("loan_number", S), ("member_id", L), ("branch_id", L),
        ("loan_product_id", L), ("loan_cycle", I), ("sanctioned_amount", D),
        ("interest_rate", D), ("num_installments", I), ("repayment_frequency", S),
        ("purpose", S), ("is_collateral_based", B), ("collateral_value", D),
        ("collateral_proof_urls", T.ArrayType(S)), ("disbursed_at", TS),
        ("repayment_start_date", DT), ("status", S), ("created_at", TS), ("updated_at", TS),
    ),
    "loan_installments": _schema(
        ("id", L), ("loan_id", L), ("installment_number", I), ("due_date", DT),
        ("principal_amount", D), ("interest_amount", D), ("total_due", D),
        ("paid_at", S), ("status", S), ("updated_at", TS),
    ),
    "savings_accounts": _schema(
        ("id", L), ("member_id", L), ("account_number", S), ("balance", D),
        ("opening_date", DT), ("status", S),
    ),
    "savings_transactions": _schema(
        ("id", L), ("savings_account_id", L), ("fin_st_dt", DT), ("sav_cr", D),
        ("sav_dr", D), ("narration", S), ("created_at", TS),
    ),
    "meeting_records": _schema(
        ("id", L), ("group_id", L), ("meeting_date", DT), ("meeting_type", S), ("recorded_at", TS),
    ),
    "attendance_records": _schema(
        ("id", L), ("member_id", L), ("meeting_id", L), ("present", B), ("marked_at", TS),
    ),
    "kyc_submissions": _schema(
        ("id", L), ("member_id", L), ("document_type", S), ("status", S),
        ("created_at", TS), ("reviewed_at", TS), ("remarks", S),
    ),
    "loan_guarantors": _schema(
        ("id", L), ("loan_account_id", L), ("guarantor_member_id", L),
        ("relationship", S), ("created_at", TS),
    ),
    "guarantor_exposure_snapshots": _schema(
        ("id", L), ("guarantor_member_id", L), ("snapshot_date", DT),
        ("active_guarantee_count", I), ("borrowers_overdue_count", I),
        ("circular_guarantee_flag", B), ("guarantor_burden_tier", S), ("contingent_principal", D),
    ),
    "loan_ageing_snapshot": _schema(
        ("id", L), ("snapshot_date", DT), ("loan_account_id", L), ("member_id", L),
        ("branch_id", L), ("npa_classification", S), ("overdue_0_30", D), ("overdue_31_60", D),
        ("overdue_61_90", D), ("overdue_91_180", D), ("overdue_181_365", D),
        ("overdue_365_plus", D), ("par_30_amount", D), ("par_90_amount", D),
    ),
}

# Optional inputs: penalties charged to members and the branch dimension.
# The feature matrix uses them when they are supplied.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "penalty_applied": _schema(("id", L), ("member_id", L), ("cycle_month", DT), ("penalty_amount", D), ("reason", S),
                               ("created_at", TS)),
    "branches": _schema(("id", L), ("branch_type", S)),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)
