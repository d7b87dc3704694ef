"""The per-label feature matrix: one row per labelled first installment.

Features are computed at their own grain and combined there before they
meet the spine: all loan-grain features are joined on ``loan_id`` (every
input is already unique on it, so the joins share one hash partitioning),
all member-grain features on ``member_id``, then the spine picks them up
with one join per grain.  Group and branch tables are small aggregates;
adaptive execution broadcasts them when their measured size allows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouplend.functions.expressions import elapsed_days, flag, lower_equals, round_half_even, safe_ratio
from grouplend.operators import branch as branch_ops
from grouplend.operators import group as group_ops
from grouplend.operators import guarantor as guarantor_ops
from grouplend.operators import history as history_ops
from grouplend.operators import kyc as kyc_ops
from grouplend.operators import labels as label_ops
from grouplend.operators import member as member_ops
from grouplend.operators import product as product_ops
from grouplend.operators import savings as savings_ops
from grouplend.plans.workspace import CONF_KEY, job_path
from grouplend.sources.tables import Tables

# Feature order of the matrix, by domain.  Penalty and branch-type features
# appear only when their optional source tables are supplied.
FEATURE_GROUPS: dict[str, list[str]] = {
    "loan": [
        "loan_cycle", "sanctioned_amount", "num_installments", "is_collateral_based", "collateral_value",
        "loan_to_max_ratio", "roi_tier_1_rate", "thrift_eligibility_multiplier", "sanctioned_vs_max_diff",
        "interest_burden", "collateral_coverage_ratio",
    ],
    "member": [
        "member_age", "member_tenure", "is_aadhar_verified", "gender", "occupation", "caste_category",
        "marital_status", "days_to_first_loan", "prior_loan_count", "avg_loan_gap_days", "loan_frequency_per_year",
    ],
    "savings": [
        "savings_balance", "savings_tenure_months", "savings_to_loan_ratio", "penalty_count", "recent_penalty_flag",
        "avg_monthly_deposit", "deposit_consistency_months", "days_since_last_savings_txn", "deposit_growth_trend",
        "deposit_to_withdrawal_ratio", "inactive_savings_months",
    ],
    "group": [
        "last5_meetings_attendance", "max_consecutive_missed", "group_default_rate", "group_avg_repayment_rate",
        "group_stability_ratio",
    ],
    "kyc": [
        "kyc_status", "kyc_attempt_count", "kyc_days_to_review", "days_registration_to_kyc_approval",
        "kyc_rejected_count", "days_kyc_to_loan_sanction", "kyc_completed_before_loan",
    ],
    "guarantor": [
        "guarantor_count", "avg_guarantor_burden_tier", "total_contingent_liability", "guarantors_with_overdue",
        "has_circular_guarantee", "avg_active_guarantees_per_guar",
    ],
    "branch": [
        "branch_type", "branch_npa_rate", "branch_avg_sanctioned_amount", "branch_avg_repayment_rate",
        "branch_approval_rate", "branch_product_diversity",
    ],
    "history": [
        "ever_npa", "max_overdue_0_30", "max_overdue_31_60", "max_par30_amount", "max_par90_amount",
        "avg_installment_delay_days", "pct_ontime_installments", "prior_npa_loan_count", "max_overdue_amount_ever",
        "days_since_last_loan_closed", "avg_prior_loan_duration", "completed_loans_count",
    ],
}

ALL_FEATURES = [c for cols in FEATURE_GROUPS.values() for c in cols]
OPTIONAL_FEATURES = {"penalty_count": "penalty_applied", "recent_penalty_flag": "penalty_applied",
                     "branch_type": "branches"}

# Spine-level defaults: features that the source sets to 0 when the label row
# finds no value (the counts and flags are computed for every label row).
ZERO_WHEN_MISSING = [
    "collateral_coverage_ratio", "penalty_count", "recent_penalty_flag", "deposit_consistency_months",
    "last5_meetings_attendance", "max_consecutive_missed", "guarantor_count", "prior_loan_count",
    "prior_npa_loan_count", "max_overdue_amount_ever", "completed_loans_count", "kyc_completed_before_loan",
]

# Demographic inputs some lending policies exclude from credit models.
SENSITIVE_FEATURES = ["gender", "caste_category", "marital_status"]


class SharedInputs:
    """Aggregates several feature families need, built once per matrix.

    They are one row per loan or member, far smaller than the tables they
    summarise, and are read by several consumers that prune different
    columns (which stops Spark from reusing the shuffle), so each matrix
    writes them to a new folder of its own and reads them back.
    """

    def __init__(self, t: Tables, as_of):
        self.t = t
        self.installments = _keep(group_ops.installment_summary(t["loan_installments"]))
        self.savings = _keep(savings_ops.savings_summary(t["savings_accounts"], as_of))
        self.kyc = _keep(kyc_ops.kyc_member_summary(t["kyc_submissions"]))
        self.ageing = _keep(history_ops.member_ageing(t["loan_ageing_snapshot"]))


def _keep(df: DataFrame) -> DataFrame:
    """A stored copy; without a shared folder in the session, ``df`` itself, computed by each reader."""
    spark = df.sparkSession
    if not spark.conf.get(CONF_KEY, None):
        return df
    path = job_path(spark, "aggregates", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def loan_grain_features(t: Tables, as_of, shared: SharedInputs | None = None) -> DataFrame:
    """Every loan-grain feature, one row per ``loan_accounts`` row.

    One projection of the loan table picks up the product terms and
    the member's KYC and savings aggregates; guarantor aggregates, the
    prior-loan window and the on-time rate join on the loan id.
    """
    shared = shared or SharedInputs(t, as_of)
    loans = t["loan_accounts"]
    terms = t["loan_products"].select(
        F.col("id").alias("loan_product_id"), "roi_tier_1_rate", "thrift_eligibility_multiplier", "max_loan_amount"
    )
    sanctioned, maximum = F.col("sanctioned_amount"), F.col("max_loan_amount")
    history = history_ops.fold_prior_loans(history_ops.loan_history_summary(
        loans, t["loan_installments"], t["loan_ageing_snapshot"], shared.installments
    ))
    guarantors = guarantor_ops.guarantor_loan_features(t["loan_guarantors"], t["guarantor_exposure_snapshots"])
    return (
        loans.select(
            F.col("id").alias("loan_id"), "member_id", "branch_id", "loan_product_id", "loan_cycle",
            "sanctioned_amount", "num_installments", "is_collateral_based", "collateral_value", "disbursed_at",
        )
        .join(terms, "loan_product_id", "left")
        .join(shared.kyc.select("member_id", "kyc_approved_at"), "member_id", "left")
        .join(shared.savings.select("member_id", "savings_balance"), "member_id", "left")
        .join(guarantors, "loan_id", "left")
        .join(history, "loan_id", "left")
        .join(group_ops.ontime_from_summary(shared.installments), "loan_id", "left")
        .select(
            "*",
            round_half_even(safe_ratio(sanctioned, maximum), 4).alias("loan_to_max_ratio"),
            round_half_even(maximum - sanctioned, 2).alias("sanctioned_vs_max_diff"),
            round_half_even(F.col("roi_tier_1_rate") * sanctioned, 2).alias("interest_burden"),
            product_ops.coverage_ratio().alias("collateral_coverage_ratio"),
            elapsed_days(F.col("disbursed_at"), F.col("kyc_approved_at")).alias("days_kyc_to_loan_sanction"),
            flag(F.col("kyc_approved_at") < F.col("disbursed_at")).alias("kyc_completed_before_loan"),
            round_half_even(safe_ratio(F.col("savings_balance"), sanctioned), 4).alias("savings_to_loan_ratio"),
        )
        .drop("savings_balance", "kyc_approved_at", "max_loan_amount")
    )


def member_grain_features(t: Tables, as_of, loan_table: DataFrame, shared: SharedInputs | None = None) -> DataFrame:
    """Every member-grain feature, plus the inputs of the group rates, one row per member."""
    shared = shared or SharedInputs(t, as_of)
    members = member_ops.member_features(t["members"], t["loan_accounts"], as_of)
    status = t["members"].select(F.col("id").alias("member_id"), F.col("status").alias("_status"),
                                 F.col("created_at").alias("_created_at"))
    member_rates = loan_table.groupBy("member_id").agg(F.avg("loan_ontime_rate").alias("_member_ontime_rate"))
    parts = [
        status,
        shared.savings.drop("savings_account_count"),
        savings_ops.savings_ledger_features(t["savings_transactions"], t["savings_accounts"], as_of,
                                            summary=shared.savings),
        group_ops.last5_meetings_attendance(t["attendance_records"], t["meeting_records"]),
        group_ops.max_consecutive_missed(t["attendance_records"], t["meeting_records"]),
        shared.kyc,
        shared.ageing,
        member_rates,
    ]
    penalties = t.get_optional("penalty_applied")
    if penalties is not None:
        parts.append(savings_ops.penalty_features(penalties, as_of))
    out = members
    for part in parts:
        out = out.join(part, "member_id", "left")
    return out.withColumn(
        "days_registration_to_kyc_approval", elapsed_days(F.col("kyc_approved_at"), F.col("_created_at"))
    ).drop("kyc_approved_at", "_created_at")


def group_grain_features(member_table: DataFrame) -> DataFrame:
    """Group default, repayment and stability rates from the member table (one aggregate)."""
    active = lower_equals(F.col("_status"), "active")
    return member_table.filter(F.col("group_id").isNotNull()).groupBy("group_id").agg(
        F.avg(F.coalesce(F.col("ever_npa"), F.lit(0))).alias("group_default_rate"),
        F.avg("_member_ontime_rate").alias("group_avg_repayment_rate"),
        (F.nullif(F.count_if(active), F.lit(0)) / F.count(F.lit(1))).alias("group_stability_ratio"),
    )


def branch_grain_features(t: Tables, loan_table: DataFrame) -> DataFrame:
    """Branch rates from the loan table (one aggregate) and the ageing snapshots."""
    out = loan_table.groupBy("branch_id").agg(
        F.avg("sanctioned_amount").alias("branch_avg_sanctioned_amount"),
        F.avg(flag(F.col("disbursed_at").isNotNull())).alias("branch_approval_rate"),
        F.count_distinct("loan_product_id").alias("branch_product_diversity"),
        F.avg("loan_ontime_rate").alias("branch_avg_repayment_rate"),
    )
    out = out.join(branch_ops.branch_npa_rate(t["loan_ageing_snapshot"]), "branch_id", "left")
    branches = t.get_optional("branches")
    if branches is not None:
        out = out.join(branches.select(F.col("id").alias("branch_id"), "branch_type"), "branch_id", "left")
    return out


def available_features(t: Tables, features: list[str] | None = None, exclude: list[str] | None = None) -> list[str]:
    wanted = list(features or ALL_FEATURES)
    present = []
    for name in wanted:
        table = OPTIONAL_FEATURES.get(name)
        if table is not None and t.get_optional(table) is None:
            continue
        if exclude and name in exclude:
            continue
        present.append(name)
    return present


def feature_matrix(t: Tables, as_of, grace_days: int = label_ops.DEFAULT_GRACE_DAYS,
                   features: list[str] | None = None, exclude: list[str] | None = None,
                   labels: DataFrame | None = None) -> DataFrame:
    """``installment_id``, ``fpd`` and every available feature, one row per label.

    ``features`` narrows the list; ``exclude`` drops names (for example
    ``SENSITIVE_FEATURES``).  ``labels`` may be a precomputed label table.
    """
    if labels is None:
        labels = label_ops.fpd_label(t["loan_installments"], as_of, grace_days)
    spine = labels.select("installment_id", "loan_id", "fpd")
    shared = SharedInputs(t, as_of)
    loans = _keep(loan_grain_features(t, as_of, shared))
    members = _keep(member_grain_features(t, as_of, loans, shared))
    groups = group_grain_features(members)
    branches = branch_grain_features(t, loans)
    joined = (
        spine.join(loans.drop("loan_product_id", "disbursed_at", "loan_ontime_rate"), "loan_id", "left")
        .join(members, "member_id", "left")
        .join(groups, "group_id", "left")
        .join(branches, "branch_id", "left")
    )
    names = available_features(t, features, exclude)
    cols = [
        (F.coalesce(F.col(c), F.lit(0)).cast(joined.schema[c].dataType).alias(c) if c in ZERO_WHEN_MISSING else F.col(c))
        for c in names
    ]
    return joined.select("installment_id", "fpd", *cols)


def ageing_columns(t: Tables, as_of, grace_days: int = label_ops.DEFAULT_GRACE_DAYS) -> DataFrame:
    """The matrix's columns on the member's worst ageing values alone, without building the others."""
    labels = label_ops.fpd_label(t["loan_installments"], as_of, grace_days).select("installment_id", "loan_id", "fpd")
    borrowers = t["loan_accounts"].select(F.col("id").alias("loan_id"), "member_id")
    known = t["members"].select(F.col("id").alias("member_id"))
    ageing = history_ops.member_ageing(t["loan_ageing_snapshot"]).join(known, "member_id", "left_semi")
    return labels.join(borrowers, "loan_id", "left").join(ageing, "member_id", "left").drop("loan_id", "member_id")
