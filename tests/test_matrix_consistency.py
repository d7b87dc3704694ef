"""Each feature in the matrix equals its standalone query, joined through the label spine."""

import pytest
from pyspark.sql import functions as F

from grouplend.plans import from_path
from grouplend.plans.feature_matrix import ZERO_WHEN_MISSING
from grouplend.sources.tables import Tables

AS_OF = from_path.DEFAULT_AS_OF

# feature -> (standalone query, key it is attached by)
FEATURES = {
    "loan_to_max_ratio": (from_path.loan_to_max_ratio, "loan_id"),
    "interest_burden": (from_path.interest_burden, "loan_id"),
    "collateral_coverage_ratio": (from_path.collateral_coverage_ratio, "loan_id"),
    "savings_to_loan_ratio": (from_path.savings_to_loan_ratio, "loan_id"),
    "days_kyc_to_loan_sanction": (from_path.days_kyc_to_loan_sanction, "loan_id"),
    "kyc_completed_before_loan": (from_path.kyc_completed_before_loan, "loan_id"),
    "guarantor_count": (from_path.guarantor_count, "loan_id"),
    "has_circular_guarantee": (from_path.has_circular_guarantee, "loan_id"),
    "prior_loan_count": (from_path.prior_loan_count, "loan_id"),
    "avg_installment_delay_days": (from_path.avg_installment_delay_days, "loan_id"),
    "max_overdue_amount_ever": (from_path.max_overdue_amount_ever, "loan_id"),
    "member_age": (from_path.member_age_tenure, "member_id"),
    "loan_frequency_per_year": (from_path.loan_frequency_per_year, "member_id"),
    "deposit_growth_trend": (from_path.deposit_growth_trend, "member_id"),
    "inactive_savings_months": (from_path.inactive_savings_months, "member_id"),
    "last5_meetings_attendance": (from_path.last5_meetings_attendance, "member_id"),
    "max_consecutive_missed": (from_path.max_consecutive_missed, "member_id"),
    "kyc_status": (from_path.kyc_latest, "member_id"),
    "days_registration_to_kyc_approval": (from_path.days_registration_to_kyc_approval, "member_id"),
    "ever_npa": (from_path.member_ageing, "member_id"),
    "group_default_rate": (from_path.group_default_rate, "group_id"),
    "group_avg_repayment_rate": (from_path.group_avg_repayment_rate, "group_id"),
    "group_stability_ratio": (from_path.group_stability_ratio, "group_id"),
    "branch_npa_rate": (from_path.branch_npa_rate, "branch_id"),
    "branch_avg_repayment_rate": (from_path.branch_avg_repayment_rate, "branch_id"),
    "branch_product_diversity": (from_path.branch_product_diversity, "branch_id"),
}


@pytest.fixture(scope="module")
def joined(spark, sf01):
    t = Tables(spark, sf01)
    matrix = from_path.fpd_feature_matrix(spark, sf01, AS_OF)
    keys = from_path.loan_spine(spark, sf01, AS_OF).select("installment_id", "loan_id", "member_id", "branch_id").join(
        t["members"].select(F.col("id").alias("member_id"), "group_id"), "member_id", "left"
    )
    return matrix.join(keys, "installment_id").persist()


@pytest.mark.parametrize("feature", sorted(FEATURES))
def test_matrix_column_equals_standalone_query(spark, sf01, joined, feature):
    query, key = FEATURES[feature]
    standalone = query(spark, sf01).select(key, F.col(feature).alias("_expected"))
    expected = F.col("_expected")
    if feature in ZERO_WHEN_MISSING:
        expected = F.coalesce(expected, F.lit(0))
    both = joined.join(standalone, key, "left").select("installment_id", F.col(feature).alias("got"),
                                                        expected.alias("want"))
    same = F.col("got").eqNullSafe(F.col("want"))
    if dict(both.dtypes)["got"] == "double":
        # unrounded means may differ in the last bit with summation order
        same = same | (F.abs(F.col("got") - F.col("want")) <= F.lit(1e-12) * F.greatest(F.lit(1.0), F.abs(F.col("want"))))
    mismatched = both.filter(~F.coalesce(same, F.lit(False)))
    assert mismatched.count() == 0, mismatched.limit(5).collect()


def test_zero_filled_columns_equal_the_matrix(spark, sf01, joined):
    filled = from_path.fill_zero(spark, sf01, AS_OF)
    names = filled.columns[1:]
    whole = joined.select("installment_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in names])
    assert filled.count() == whole.count() and filled.exceptAll(whole).count() == 0
