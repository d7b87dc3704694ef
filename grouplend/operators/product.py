"""Loan and product features.

``loan_products`` is a small dimension (one row per product); adaptive
execution measures it and broadcasts it into the loan scan, so the loan table
is not shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouplend.functions.expressions import round_even_sql, round_half_even, safe_ratio
from grouplend.operators.labels import SPINE_CTE

PRODUCT_TERMS = [
    "roi_tier_1_rate", "thrift_eligibility_multiplier", "min_loan_amount", "max_loan_amount", "repayment_due_day",
]


def with_product_terms(loans: DataFrame, products: DataFrame) -> DataFrame:
    terms = products.select(F.col("id").alias("loan_product_id"), *PRODUCT_TERMS)
    return loans.join(terms, "loan_product_id", "left")


def coverage_ratio() -> F.Column:
    """Collateral value over sanctioned amount (4 dp), 0 when not computable."""
    return F.coalesce(
        round_half_even(safe_ratio(F.col("collateral_value"), F.col("sanctioned_amount")), 4), F.lit(0.0)
    )


def loan_product_features(loans: DataFrame, products: DataFrame) -> DataFrame:
    """All loan-grain product features in one projection."""
    joined = with_product_terms(loans, products)
    sanctioned, maximum = F.col("sanctioned_amount"), F.col("max_loan_amount")
    return joined.select(
        F.col("id").alias("loan_id"),
        *PRODUCT_TERMS,
        round_half_even(safe_ratio(sanctioned, maximum), 4).alias("loan_to_max_ratio"),
        round_half_even(maximum - sanctioned, 2).alias("sanctioned_vs_max_diff"),
        round_half_even(F.col("roi_tier_1_rate") * sanctioned, 2).alias("interest_burden"),
        coverage_ratio().alias("collateral_coverage_ratio"),
    )


def product_terms(loans: DataFrame, products: DataFrame) -> DataFrame:
    return loan_product_features(loans, products).select("loan_id", *PRODUCT_TERMS)


def loan_to_max_ratio(loans: DataFrame, products: DataFrame) -> DataFrame:
    return loan_product_features(loans, products).select("loan_id", "loan_to_max_ratio")


def sanctioned_vs_max_diff(loans: DataFrame, products: DataFrame) -> DataFrame:
    return loan_product_features(loans, products).select("loan_id", "sanctioned_vs_max_diff")


def interest_burden(loans: DataFrame, products: DataFrame) -> DataFrame:
    return loan_product_features(loans, products).select("loan_id", "interest_burden")


def collateral_coverage_ratio(loans: DataFrame) -> DataFrame:
    return loans.select(F.col("id").alias("loan_id"), coverage_ratio().alias("collateral_coverage_ratio"))


def collateral_coverage_bands(spine: DataFrame, loans: DataFrame) -> DataFrame:
    """Labelled rows with coverage above, equal to and below one (missing loan: 0)."""
    ratios = collateral_coverage_ratio(loans)
    cov = F.coalesce(F.col("collateral_coverage_ratio"), F.lit(0.0))
    counts = spine.select("loan_id").join(ratios, "loan_id", "left").agg(
        F.count_if(cov > 1).alias("above_one"),
        F.count_if(cov == 1).alias("equal_one"),
        F.count_if(cov < 1).alias("below_one"),
        F.count(F.lit(1)).alias("_rows"),
    )
    pct = round_half_even(safe_ratio(F.col("above_one") * F.lit(100.0), F.col("_rows")), 2)
    return counts.select(
        "above_one", "equal_one", "below_one",
        pct.alias("pct_above_one"),
        round_half_even(F.lit(100.0) - pct, 2).alias("pct_not_above_one"),
    )


# ---- equivalent SQL (DuckDB)

_TERMS = """loan_accounts a LEFT JOIN loan_products p ON p.id = a.loan_product_id"""
PRODUCT_TERMS_SQL = f"""SELECT a.id AS loan_id, p.roi_tier_1_rate, p.thrift_eligibility_multiplier, p.min_loan_amount,
       p.max_loan_amount, p.repayment_due_day FROM {_TERMS}"""
LOAN_TO_MAX_RATIO_SQL = f"""SELECT a.id AS loan_id,
       CASE WHEN p.max_loan_amount <> 0 THEN {round_even_sql('a.sanctioned_amount / p.max_loan_amount', 4)} END
         AS loan_to_max_ratio FROM {_TERMS}"""
SANCTIONED_VS_MAX_DIFF_SQL = f"""SELECT a.id AS loan_id,
       {round_even_sql('p.max_loan_amount - a.sanctioned_amount', 2)} AS sanctioned_vs_max_diff FROM {_TERMS}"""
INTEREST_BURDEN_SQL = f"""SELECT a.id AS loan_id,
       {round_even_sql('p.roi_tier_1_rate * a.sanctioned_amount', 2)} AS interest_burden FROM {_TERMS}"""
_COVERAGE = (f"COALESCE(CASE WHEN sanctioned_amount <> 0 THEN "
             f"{round_even_sql('collateral_value / sanctioned_amount', 4)} END, 0.0)")
COLLATERAL_COVERAGE_RATIO_SQL = f"SELECT id AS loan_id, {_COVERAGE} AS collateral_coverage_ratio FROM loan_accounts"
COLLATERAL_COVERAGE_BANDS_SQL = f"""WITH {SPINE_CTE},
cov AS (SELECT COALESCE(c.r, 0.0) AS cov FROM spine s
        LEFT JOIN (SELECT id, {_COVERAGE} AS r FROM loan_accounts) c ON c.id = s.loan_id)
SELECT count(*) FILTER (WHERE cov > 1) AS above_one, count(*) FILTER (WHERE cov = 1) AS equal_one,
       count(*) FILTER (WHERE cov < 1) AS below_one,
       CASE WHEN count(*) > 0 THEN {round_even_sql('100.0 * count(*) FILTER (WHERE cov > 1) / count(*)', 2)} END
         AS pct_above_one,
       CASE WHEN count(*) > 0 THEN {round_even_sql(
           '100.0 - ' + round_even_sql('100.0 * count(*) FILTER (WHERE cov > 1) / count(*)', 2), 2)} END
         AS pct_not_above_one
FROM cov"""
