"""Identity-check (KYC) features.

One aggregate per member over ``kyc_submissions`` yields every member-grain
value; each "latest" value is the latest non-null one by (created_at, id), so
a pending resubmission does not hide an earlier review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouplend.functions.expressions import days_sql, elapsed_days, flag, latest_non_null, lower_equals


def kyc_member_summary(kyc: DataFrame) -> DataFrame:
    """Latest status, review delay and review time, attempts and rejections per member."""
    order = (F.col("created_at"), F.col("id"))
    delay = elapsed_days(F.col("reviewed_at"), F.col("created_at"))
    return kyc.groupBy("member_id").agg(
        latest_non_null(F.col("status"), *order).alias("kyc_status"),
        latest_non_null(delay, *order).alias("kyc_days_to_review"),
        latest_non_null(F.col("reviewed_at"), *order).alias("kyc_approved_at"),
        F.count(F.lit(1)).alias("kyc_attempt_count"),
        F.count_if(lower_equals(F.col("status"), "rejected")).alias("kyc_rejected_count"),
    )


def kyc_latest(kyc: DataFrame) -> DataFrame:
    return kyc_member_summary(kyc).select("member_id", "kyc_status", "kyc_days_to_review", "kyc_approved_at")


def kyc_attempt_count(kyc: DataFrame) -> DataFrame:
    return kyc_member_summary(kyc).select("member_id", "kyc_attempt_count")


def kyc_rejected_count(kyc: DataFrame) -> DataFrame:
    return kyc_member_summary(kyc).select("member_id", "kyc_rejected_count")


def days_registration_to_kyc_approval(kyc: DataFrame, members: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Whole days from registration to the latest review time, per member."""
    summary = (summary if summary is not None else kyc_member_summary(kyc)).select(
        F.col("member_id").alias("id"), "kyc_approved_at"
    )
    return members.select("id", "created_at").join(summary, "id", "left").select(
        F.col("id").alias("member_id"),
        elapsed_days(F.col("kyc_approved_at"), F.col("created_at")).alias("days_registration_to_kyc_approval"),
    )


def kyc_loan_features(loans: DataFrame, kyc: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Per loan: days from the member's latest review to disbursal, and a before-flag."""
    summary = (summary if summary is not None else kyc_member_summary(kyc)).select("member_id", "kyc_approved_at")
    return loans.select(F.col("id").alias("loan_id"), "member_id", "disbursed_at").join(
        summary, "member_id", "left"
    ).select(
        "loan_id",
        elapsed_days(F.col("disbursed_at"), F.col("kyc_approved_at")).alias("days_kyc_to_loan_sanction"),
        flag(F.col("kyc_approved_at") < F.col("disbursed_at")).alias("kyc_completed_before_loan"),
    )


def days_kyc_to_loan_sanction(loans: DataFrame, kyc: DataFrame) -> DataFrame:
    return kyc_loan_features(loans, kyc).select("loan_id", "days_kyc_to_loan_sanction")


def kyc_completed_before_loan(loans: DataFrame, kyc: DataFrame) -> DataFrame:
    return kyc_loan_features(loans, kyc).select("loan_id", "kyc_completed_before_loan")


# ---- equivalent SQL (DuckDB)

KYC_SUMMARY_CTE = f"""kyc AS (
  SELECT member_id,
         arg_max(status, (created_at, id)) FILTER (WHERE status IS NOT NULL) AS kyc_status,
         arg_max({days_sql('reviewed_at', 'created_at')}, (created_at, id)) FILTER (WHERE reviewed_at IS NOT NULL)
           AS kyc_days_to_review,
         arg_max(reviewed_at, (created_at, id)) FILTER (WHERE reviewed_at IS NOT NULL) AS kyc_approved_at,
         count(*) AS kyc_attempt_count,
         count(*) FILTER (WHERE lower(status) = 'rejected') AS kyc_rejected_count
  FROM kyc_submissions GROUP BY member_id
)"""
KYC_LATEST_SQL = f"WITH {KYC_SUMMARY_CTE} SELECT member_id, kyc_status, kyc_days_to_review, kyc_approved_at FROM kyc"
KYC_ATTEMPT_COUNT_SQL = f"WITH {KYC_SUMMARY_CTE} SELECT member_id, kyc_attempt_count FROM kyc"
KYC_REJECTED_COUNT_SQL = f"WITH {KYC_SUMMARY_CTE} SELECT member_id, kyc_rejected_count FROM kyc"
DAYS_REGISTRATION_TO_KYC_APPROVAL_SQL = f"""WITH {KYC_SUMMARY_CTE}
SELECT m.id AS member_id, {days_sql('k.kyc_approved_at', 'm.created_at')} AS days_registration_to_kyc_approval
FROM members m LEFT JOIN kyc k ON k.member_id = m.id"""
DAYS_KYC_TO_LOAN_SANCTION_SQL = f"""WITH {KYC_SUMMARY_CTE}
SELECT a.id AS loan_id, {days_sql('a.disbursed_at', 'k.kyc_approved_at')} AS days_kyc_to_loan_sanction
FROM loan_accounts a LEFT JOIN kyc k ON k.member_id = a.member_id"""
KYC_COMPLETED_BEFORE_LOAN_SQL = f"""WITH {KYC_SUMMARY_CTE}
SELECT a.id AS loan_id, CASE WHEN k.kyc_approved_at < a.disbursed_at THEN 1 ELSE 0 END AS kyc_completed_before_loan
FROM loan_accounts a LEFT JOIN kyc k ON k.member_id = a.member_id"""
