"""Branch features.

Branches are few and one holds a large share of loans, so each feature is a
hash aggregate with map-side partial combine: the hot branch is folded in
every map task and only one partial row per task and branch is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouplend.functions.expressions import flag, is_non_performing
from grouplend.operators.group import LOAN_ONTIME_RATE_CTE, loan_ontime_rate


def branch_npa_rate(ageing: DataFrame) -> DataFrame:
    """Share of a branch's distinct snapshot rows that are non-performing."""
    return ageing.dropDuplicates(["id"]).groupBy("branch_id").agg(
        F.avg(flag(is_non_performing(F.col("npa_classification")))).alias("branch_npa_rate")
    )


def branch_loan_features(loans: DataFrame) -> DataFrame:
    """Mean sanctioned amount, approval rate and product diversity per branch."""
    return loans.groupBy("branch_id").agg(
        F.avg("sanctioned_amount").alias("branch_avg_sanctioned_amount"),
        F.avg(flag(F.col("disbursed_at").isNotNull())).alias("branch_approval_rate"),
        F.count_distinct("loan_product_id").alias("branch_product_diversity"),
    )


def branch_avg_sanctioned_amount(loans: DataFrame) -> DataFrame:
    return branch_loan_features(loans).select("branch_id", "branch_avg_sanctioned_amount")


def branch_approval_rate(loans: DataFrame) -> DataFrame:
    return branch_loan_features(loans).select("branch_id", "branch_approval_rate")


def branch_product_diversity(loans: DataFrame) -> DataFrame:
    return branch_loan_features(loans).select("branch_id", "branch_product_diversity")


def branch_avg_repayment_rate(installments: DataFrame, loans: DataFrame,
                              loan_rates: DataFrame | None = None) -> DataFrame:
    """Unweighted mean of loan on-time rates per branch."""
    branches = loans.select(F.col("id").alias("loan_id"), "branch_id")
    rates = loan_rates if loan_rates is not None else loan_ontime_rate(installments)
    return rates.join(branches, "loan_id", "inner").groupBy("branch_id").agg(
        F.avg("loan_ontime_rate").alias("branch_avg_repayment_rate")
    )


def branch_type(loans: DataFrame, branches: DataFrame) -> DataFrame:
    """Each loan's branch type from the branch dimension (null when unknown)."""
    dim = branches.select(F.col("id").alias("branch_id"), "branch_type")
    return loans.select(F.col("id").alias("loan_id"), "branch_id").join(dim, "branch_id", "left").select(
        "loan_id", "branch_id", "branch_type"
    )


# ---- equivalent SQL (DuckDB)

BRANCH_NPA_RATE_SQL = """SELECT branch_id,
       avg(CASE WHEN npa_classification IS DISTINCT FROM 'standard' THEN 1.0 ELSE 0.0 END) AS branch_npa_rate
FROM (SELECT DISTINCT * FROM loan_ageing_snapshot) GROUP BY branch_id"""
BRANCH_AVG_SANCTIONED_AMOUNT_SQL = """SELECT branch_id, avg(sanctioned_amount) AS branch_avg_sanctioned_amount
FROM loan_accounts GROUP BY branch_id"""
BRANCH_APPROVAL_RATE_SQL = """SELECT branch_id,
       avg(CASE WHEN disbursed_at IS NOT NULL THEN 1.0 ELSE 0.0 END) AS branch_approval_rate
FROM loan_accounts GROUP BY branch_id"""
BRANCH_PRODUCT_DIVERSITY_SQL = """SELECT branch_id, count(DISTINCT loan_product_id) AS branch_product_diversity
FROM loan_accounts GROUP BY branch_id"""
BRANCH_AVG_REPAYMENT_RATE_SQL = f"""WITH {LOAN_ONTIME_RATE_CTE}
SELECT a.branch_id, avg(r.loan_ontime_rate) AS branch_avg_repayment_rate
FROM loan_rates r JOIN loan_accounts a ON a.id = r.loan_id GROUP BY a.branch_id"""
BRANCH_TYPE_SQL = """SELECT a.id AS loan_id, a.branch_id, b.branch_type
FROM loan_accounts a LEFT JOIN branches b ON b.id = a.branch_id"""
