"""Every report and job as a function of (spark, source_dir).

``source_dir`` holds one Parquet table per source (``<name>.parquet``).
Each function reads what it needs with the declared schemas and returns a
DataFrame; jobs also write their tables under the shared job folder (see
``workspace``).  ``as_of`` defaults to the evaluation date of the current
source snapshot and can be passed explicitly.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from grouplend.operators import branch as branch_ops
from grouplend.operators import evaluation as ev
from grouplend.operators import group as group_ops
from grouplend.operators import guarantee_network
from grouplend.operators import guarantor as guarantor_ops
from grouplend.operators import history as history_ops
from grouplend.operators import kyc as kyc_ops
from grouplend.operators import labels as label_ops
from grouplend.operators import member as member_ops
from grouplend.operators import models as mdl
from grouplend.operators import portfolio as portfolio_ops
from grouplend.operators import product as product_ops
from grouplend.operators import profiling as prof
from grouplend.operators import rings as ring_ops
from grouplend.operators import risk_bands
from grouplend.operators import sampling as sampling_ops
from grouplend.operators import savings as savings_ops
from grouplend.operators.point_in_time import POINT_IN_TIME_COLUMNS
from grouplend.plans import backtests, jobs, monitoring, training
from grouplend.plans.feature_matrix import ageing_columns, feature_matrix
from grouplend.plans.workspace import as_of_tag, job_path
from grouplend.sources.tables import Tables
from grouplend.streaming import alerts as alert_stream
from grouplend.streaming import labels as label_stream
from grouplend.streaming import saving_periods as period_stream
from grouplend.streaming import savings_totals as savings_stream

DEFAULT_AS_OF = "2025-09-01T00:00:00Z"
DRIFT_CUT = "2025-01-01T00:00:00Z"
UPSERT_RUNS = ("2025-03-01T00:00:00Z", "2025-09-01T00:00:00Z")


def _t(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


def _labels(spark, source_dir, as_of, grace_days=label_ops.DEFAULT_GRACE_DAYS):
    return label_ops.fpd_label(_t(spark, source_dir)["loan_installments"], as_of, grace_days)


def _spine(spark, source_dir, as_of):
    t = _t(spark, source_dir)
    return label_ops.loan_spine(label_ops.fpd_label(t["loan_installments"], as_of), t["loan_accounts"])


def _matrix(spark, source_dir, as_of):
    return feature_matrix(_t(spark, source_dir), as_of)


def _stored_matrix(spark, source_dir, as_of):
    """The matrix as a table of this call's own, for reports that read it more than once."""
    return training.materialise(spark, _matrix(spark, source_dir, as_of), job_path(spark, "matrix", uuid.uuid4().hex))


def _source_tag(source_dir: str) -> str:
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


# ---- labels and portfolio views

def first_installments(spark, source_dir, grace_days=label_ops.DEFAULT_GRACE_DAYS) -> DataFrame:
    return label_ops.first_installments(_t(spark, source_dir)["loan_installments"], grace_days)


def matured_first_installments(spark, source_dir, as_of=DEFAULT_AS_OF, grace_days=label_ops.DEFAULT_GRACE_DAYS) -> DataFrame:
    return label_ops.matured_first_installments(_t(spark, source_dir)["loan_installments"], as_of, grace_days)


def fpd_label(spark, source_dir, as_of=DEFAULT_AS_OF, grace_days=label_ops.DEFAULT_GRACE_DAYS) -> DataFrame:
    return _labels(spark, source_dir, as_of, grace_days)


def loan_spine(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _spine(spark, source_dir, as_of)


def default_rate(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return label_ops.default_rate(_labels(spark, source_dir, as_of))


def default_rate_by_branch(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return label_ops.default_rate_by_branch(_spine(spark, source_dir, as_of))


def default_rate_by_product_cycle(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, source_dir)
    return label_ops.default_rate_by_product_cycle(_spine(spark, source_dir, as_of), t["loan_products"])


def default_rate_by_disbursal_month(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return label_ops.default_rate_by_disbursal_month(_spine(spark, source_dir, as_of))


def loan_status_distribution(spark, source_dir) -> DataFrame:
    return label_ops.loan_status_distribution(_t(spark, source_dir)["loan_accounts"])


def fpd_distribution(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return label_ops.fpd_distribution(_labels(spark, source_dir, as_of))


def default_survival_curve(spark, source_dir, as_of=DEFAULT_AS_OF, grace_days=label_ops.DEFAULT_GRACE_DAYS) -> DataFrame:
    t = _t(spark, source_dir)
    return portfolio_ops.default_survival_curve(t["loan_installments"], t["loan_accounts"], as_of, grace_days)


def ageing_roll_rates(spark, source_dir, horizon=4) -> DataFrame:
    return portfolio_ops.ageing_roll_rates(_t(spark, source_dir)["loan_ageing_snapshot"], horizon)


def default_rate_breaks(spark, source_dir, as_of=DEFAULT_AS_OF, penalty=6.0) -> DataFrame:
    return portfolio_ops.default_rate_breaks(_spine(spark, source_dir, as_of), penalty)


def peak_exposure(spark, source_dir) -> DataFrame:
    return portfolio_ops.peak_exposure(_t(spark, source_dir)["loan_accounts"])


def sample_by_class(spark, source_dir, as_of=DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    labels = _labels(spark, source_dir, as_of).select("installment_id", "fpd")
    return sampling_ops.sample_by_class(labels, "fpd", "installment_id", seed=seed)


def collateral_coverage_bands(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, source_dir)
    return product_ops.collateral_coverage_bands(_spine(spark, source_dir, as_of), t["loan_accounts"])


# ---- member features

def member_age_tenure(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return member_ops.member_age_tenure(_t(spark, source_dir)["members"], as_of)


def member_profile(spark, source_dir) -> DataFrame:
    return member_ops.member_profile(_t(spark, source_dir)["members"])


def days_to_first_loan(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return member_ops.days_to_first_loan(t["members"], t["loan_accounts"])


def prior_loan_count(spark, source_dir) -> DataFrame:
    return member_ops.prior_loan_count(_t(spark, source_dir)["loan_accounts"])


def avg_loan_gap_days(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return member_ops.avg_loan_gap_days(t["members"], t["loan_accounts"])


def loan_frequency_per_year(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, source_dir)
    return member_ops.loan_frequency_per_year(t["members"], t["loan_accounts"], as_of)


# ---- loan and product features

def product_terms(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return product_ops.product_terms(t["loan_accounts"], t["loan_products"])


def loan_to_max_ratio(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return product_ops.loan_to_max_ratio(t["loan_accounts"], t["loan_products"])


def sanctioned_vs_max_diff(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return product_ops.sanctioned_vs_max_diff(t["loan_accounts"], t["loan_products"])


def interest_burden(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return product_ops.interest_burden(t["loan_accounts"], t["loan_products"])


def collateral_coverage_ratio(spark, source_dir) -> DataFrame:
    return product_ops.collateral_coverage_ratio(_t(spark, source_dir)["loan_accounts"])


# ---- savings features

def savings_summary(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return savings_ops.savings_summary(_t(spark, source_dir)["savings_accounts"], as_of)


def savings_to_loan_ratio(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, source_dir)
    return savings_ops.savings_to_loan_ratio(t["loan_accounts"], t["savings_accounts"], as_of)


def _ledger(column):
    def build(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
        t = _t(spark, source_dir)
        return savings_ops.savings_ledger_features(t["savings_transactions"], t["savings_accounts"], as_of).select(
            "member_id", column
        )

    build.__name__ = column
    build.__doc__ = f"Per-member ``{column}`` from the savings ledger."
    return build


avg_monthly_deposit = _ledger("avg_monthly_deposit")
deposit_consistency_months = _ledger("deposit_consistency_months")
days_since_last_savings_txn = _ledger("days_since_last_savings_txn")
deposit_growth_trend = _ledger("deposit_growth_trend")
deposit_to_withdrawal_ratio = _ledger("deposit_to_withdrawal_ratio")
inactive_savings_months = _ledger("inactive_savings_months")


# ---- group and attendance features

def last5_meetings_attendance(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return group_ops.last5_meetings_attendance(t["attendance_records"], t["meeting_records"])


def max_consecutive_missed(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return group_ops.max_consecutive_missed(t["attendance_records"], t["meeting_records"])


def group_default_rate(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return group_ops.group_default_rate(t["members"], t["loan_ageing_snapshot"])


def loan_ontime_rate(spark, source_dir) -> DataFrame:
    return group_ops.loan_ontime_rate(_t(spark, source_dir)["loan_installments"])


def group_avg_repayment_rate(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return group_ops.group_avg_repayment_rate(t["loan_installments"], t["loan_accounts"], t["members"])


def group_stability_ratio(spark, source_dir) -> DataFrame:
    return group_ops.group_stability_ratio(_t(spark, source_dir)["members"])


# ---- KYC features

def kyc_latest(spark, source_dir) -> DataFrame:
    return kyc_ops.kyc_latest(_t(spark, source_dir)["kyc_submissions"])


def kyc_attempt_count(spark, source_dir) -> DataFrame:
    return kyc_ops.kyc_attempt_count(_t(spark, source_dir)["kyc_submissions"])


def days_registration_to_kyc_approval(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return kyc_ops.days_registration_to_kyc_approval(t["kyc_submissions"], t["members"])


def kyc_rejected_count(spark, source_dir) -> DataFrame:
    return kyc_ops.kyc_rejected_count(_t(spark, source_dir)["kyc_submissions"])


def days_kyc_to_loan_sanction(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return kyc_ops.days_kyc_to_loan_sanction(t["loan_accounts"], t["kyc_submissions"])


def kyc_completed_before_loan(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return kyc_ops.kyc_completed_before_loan(t["loan_accounts"], t["kyc_submissions"])


# ---- guarantor features

def guarantor_count(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return guarantor_ops.guarantor_count(t["loan_guarantors"], t["loan_accounts"])


def latest_guarantor_exposure(spark, source_dir) -> DataFrame:
    return guarantor_ops.latest_guarantor_exposure(_t(spark, source_dir)["guarantor_exposure_snapshots"])


def _guarantor(column):
    def build(spark, source_dir) -> DataFrame:
        t = _t(spark, source_dir)
        return guarantor_ops.guarantor_loan_features(t["loan_guarantors"], t["guarantor_exposure_snapshots"]).select(
            "loan_id", column
        )

    build.__name__ = column
    build.__doc__ = f"Per-loan ``{column}`` from the guarantors' latest exposure."
    return build


avg_guarantor_burden_tier = _guarantor("avg_guarantor_burden_tier")
total_contingent_liability = _guarantor("total_contingent_liability")
guarantors_with_overdue = _guarantor("guarantors_with_overdue")
has_circular_guarantee = _guarantor("has_circular_guarantee")
avg_active_guarantees_per_guar = _guarantor("avg_active_guarantees_per_guar")


def circular_guarantee_rings(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return ring_ops.circular_guarantee_rings(t["loan_guarantors"], t["loan_accounts"])


# ---- branch features

def branch_npa_rate(spark, source_dir) -> DataFrame:
    return branch_ops.branch_npa_rate(_t(spark, source_dir)["loan_ageing_snapshot"])


def branch_avg_sanctioned_amount(spark, source_dir) -> DataFrame:
    return branch_ops.branch_avg_sanctioned_amount(_t(spark, source_dir)["loan_accounts"])


def branch_avg_repayment_rate(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    return branch_ops.branch_avg_repayment_rate(t["loan_installments"], t["loan_accounts"])


def branch_approval_rate(spark, source_dir) -> DataFrame:
    return branch_ops.branch_approval_rate(_t(spark, source_dir)["loan_accounts"])


def branch_product_diversity(spark, source_dir) -> DataFrame:
    return branch_ops.branch_product_diversity(_t(spark, source_dir)["loan_accounts"])


# ---- ageing and prior-loan history

def member_ageing(spark, source_dir) -> DataFrame:
    return history_ops.member_ageing(_t(spark, source_dir)["loan_ageing_snapshot"])


def _history(column):
    def build(spark, source_dir) -> DataFrame:
        t = _t(spark, source_dir)
        return history_ops.prior_loan_history(
            t["loan_accounts"], t["loan_installments"], t["loan_ageing_snapshot"]
        ).select("loan_id", column)

    build.__name__ = column
    build.__doc__ = f"Per-loan ``{column}`` over the borrower's earlier loans."
    return build


avg_installment_delay_days = _history("avg_installment_delay_days")
pct_ontime_installments = _history("pct_ontime_installments")
prior_npa_loan_count = _history("prior_npa_loan_count")
max_overdue_amount_ever = _history("max_overdue_amount_ever")
days_since_last_loan_closed = _history("days_since_last_loan_closed")
avg_prior_loan_duration = _history("avg_prior_loan_duration")
completed_loans_count = _history("completed_loans_count")


# ---- penalties and branches

def penalty_count(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per member, how many penalties were ever charged."""
    return savings_ops.penalty_count(_t(spark, source_dir)["penalty_applied"], as_of)


def recent_penalty_flag(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per member with penalties, whether one fell in the 90 days up to the as-of date."""
    return savings_ops.recent_penalty_flag(_t(spark, source_dir)["penalty_applied"], as_of)


def branch_type(spark, source_dir) -> DataFrame:
    """The type of each loan's branch."""
    t = _t(spark, source_dir)
    return branch_ops.branch_type(t["loan_accounts"], t["branches"])


# ---- matrix, profiling and preparation

def fpd_feature_matrix(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _matrix(spark, source_dir, as_of)


def null_profile(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return prof.null_profile(_matrix(spark, source_dir, as_of))


def std_report(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return prof.std_report(_matrix(spark, source_dir, as_of))


def std_bands(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return prof.std_bands(_matrix(spark, source_dir, as_of))


def std_summary(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return training.std_summary(_stored_matrix(spark, source_dir, as_of))


def categorical_profile(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return prof.categorical_profile(_matrix(spark, source_dir, as_of))


def approx_feature_quantiles(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return prof.approx_feature_quantiles(_matrix(spark, source_dir, as_of))


def approx_distinct_profile(spark, source_dir) -> DataFrame:
    t = _t(spark, source_dir)
    names = ["members", "loan_accounts", "loan_installments", "savings_transactions", "attendance_records",
             "loan_ageing_snapshot"]
    return prof.approx_distinct_profile({n: t[n] for n in names})


def drop_low_variance(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return training.drop_low_variance(_stored_matrix(spark, source_dir, as_of))


def log_high_variance(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return training.log_high_variance(_stored_matrix(spark, source_dir, as_of))


def drop_all_null(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return training.drop_all_null(_stored_matrix(spark, source_dir, as_of))


def one_hot_encode(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return training.one_hot_encode(_stored_matrix(spark, source_dir, as_of))


def fill_zero(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return training.fill_zero(ageing_columns(_t(spark, source_dir), as_of))


def impute_median(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return training.impute_median(_stored_matrix(spark, source_dir, as_of))


def stratified_split(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return training.split_matrix(_labels(spark, source_dir, as_of).select("installment_id", "fpd"))


def standardize(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return training.standardize(_t(spark, source_dir), as_of)


# ---- models

def _train(name):
    def build(spark, source_dir, as_of=DEFAULT_AS_OF, settings: mdl.ModelSettings | None = None) -> DataFrame:
        return training.train_one(_t(spark, source_dir), as_of, name, settings, _job_root(spark, source_dir))

    build.__name__ = f"train_{name}"
    build.__doc__ = f"Fit the {name.replace('_', ' ')} model on training rows, save it, score the test rows."
    return build


train_logistic = _train("logistic")
train_decision_tree = _train("decision_tree")
train_random_forest = _train("random_forest")
train_boosted_trees = _train("boosted_trees")
train_neural_net = _train("neural_net")


def score_models(spark, source_dir, as_of=DEFAULT_AS_OF, settings: mdl.ModelSettings | None = None) -> DataFrame:
    """Fit all models on the training rows and score the test rows."""
    return training.score_models(_t(spark, source_dir), as_of, settings, output_dir=_job_root(spark, source_dir))


def validation_metrics(spark, source_dir, as_of=DEFAULT_AS_OF, settings: mdl.ModelSettings | None = None) -> DataFrame:
    return mdl.validation_metrics(training.prepared_split(_t(spark, source_dir), as_of), settings)


def feature_importance(spark, source_dir, as_of=DEFAULT_AS_OF, settings: mdl.ModelSettings | None = None) -> DataFrame:
    return training.feature_importance(_t(spark, source_dir), as_of, settings, output_dir=_job_root(spark, source_dir))


def fpd_model_training_run(spark, source_dir, as_of=DEFAULT_AS_OF,
                           settings: mdl.ModelSettings | None = None) -> DataFrame:
    return training.fpd_model_training_run(_t(spark, source_dir), as_of, settings,
                                           output_dir=_job_root(spark, source_dir))


def score_new_loans(spark, source_dir, as_of=DEFAULT_AS_OF, settings: mdl.ModelSettings | None = None) -> DataFrame:
    return training.score_new_loans(_t(spark, source_dir), as_of, output_dir=_job_root(spark, source_dir),
                                    settings=settings)


def trained_model_reports(spark, source_dir, as_of=DEFAULT_AS_OF, settings: mdl.ModelSettings | None = None) -> DataFrame:
    """Precision, recall and F1 per class of each model, fitted anew; also writes the best one's confusion matrix."""
    return training.trained_model_reports(_t(spark, source_dir), as_of, settings, output_dir=_job_root(spark, source_dir))


def default_capture_by_decile(spark, source_dir, as_of=DEFAULT_AS_OF, settings: mdl.ModelSettings | None = None) -> DataFrame:
    """Share of defaults that each model, fitted anew, finds among its riskiest tenths of loans."""
    return monitoring.capture_by_decile(score_models(spark, source_dir, as_of, settings))


def monotone_risk_bands(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bands of each numeric feature whose default rate only rises or only falls."""
    return risk_bands.monotone_risk_bands(_matrix(spark, source_dir, as_of))


def feature_drift_report(spark, source_dir, as_of=DEFAULT_AS_OF, cut=DRIFT_CUT) -> DataFrame:
    """How far each feature has moved among loans disbursed since ``cut``."""
    disbursals = _spine(spark, source_dir, as_of).select("installment_id", "disbursed_at")
    return monitoring.feature_drift(_stored_matrix(spark, source_dir, as_of), disbursals, cut)


def grace_period_study(spark, source_dir, as_of=DEFAULT_AS_OF, grace_days=(5, 30),
                       settings: mdl.ModelSettings | None = None) -> DataFrame:
    """Defaults and their predictability under several grace periods."""
    return backtests.grace_period_study(_t(spark, source_dir), as_of, grace_days, settings=settings,
                                        output_dir=_job_root(spark, source_dir))


def walk_forward_backtest(spark, source_dir, as_of=DEFAULT_AS_OF, model="logistic",
                          settings: mdl.ModelSettings | None = None) -> DataFrame:
    """Per quarter, how well a model trained before it ranks the loans disbursed in it."""
    return backtests.walk_forward_backtest(_t(spark, source_dir), as_of, model, settings, output_dir=_job_root(spark, source_dir))


def _job_root(spark, source_dir) -> str:
    return job_path(spark, "by_source", _source_tag(source_dir))


# ---- jobs

def fpd_label_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return jobs.fpd_label_job(_t(spark, source_dir), as_of, output_dir=_job_root(spark, source_dir))


def fpd_feature_matrix_job(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return jobs.fpd_feature_matrix_job(_t(spark, source_dir), as_of, output_dir=_job_root(spark, source_dir))


def load_sources(spark, source_dir) -> DataFrame:
    return jobs.load_sources(_t(spark, source_dir), output_dir=_job_root(spark, source_dir))


def quarantine_unreadable_payments(spark, source_dir) -> DataFrame:
    return jobs.quarantine_unreadable_payments(_t(spark, source_dir), output_dir=_job_root(spark, source_dir))


def orphan_quarantine(spark, source_dir) -> DataFrame:
    """Set aside rows that refer to nothing, and count them per reference."""
    return jobs.orphan_quarantine(_t(spark, source_dir), output_dir=_job_root(spark, source_dir))


def point_in_time_features(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the features that were known before each labelled loan's disbursal."""
    table = jobs.point_in_time_job(_t(spark, source_dir), as_of, output_dir=_job_root(spark, source_dir))
    return table.select("installment_id", "fpd", *POINT_IN_TIME_COLUMNS)


def fpd_label_upsert(spark, source_dir, runs=UPSERT_RUNS) -> DataFrame:
    """Apply the label merge for each as-of in ``runs`` (non-decreasing) and return the table."""
    t = _t(spark, source_dir)
    table = None
    for as_of in runs:
        table = jobs.fpd_label_upsert(t, as_of, output_dir=_job_root(spark, source_dir))
    return table


def streaming_fpd_labels(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    root = f"{_job_root(spark, source_dir)}/stream_labels/{as_of_tag(as_of)}"
    return label_stream.streaming_fpd_labels(spark, source_dir, f"{root}/table", f"{root}/checkpoint", as_of)


def missed_payment_alerts(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    folder = f"{_job_root(spark, source_dir)}/missed_payments/{as_of_tag(as_of)}"
    return alert_stream.missed_payment_alerts(spark, source_dir, _t(spark, source_dir)["loan_accounts"], folder, as_of)


def savings_activity_sessions(spark, source_dir) -> DataFrame:
    """Each member's periods of steady saving."""
    folder = f"{_job_root(spark, source_dir)}/saving_periods"
    return period_stream.savings_activity_sessions(spark, source_dir, _t(spark, source_dir)["savings_accounts"], folder)


def streaming_member_savings_totals(spark, source_dir) -> DataFrame:
    root = f"{_job_root(spark, source_dir)}/stream_savings_totals"
    return savings_stream.streaming_member_savings_totals(
        spark, source_dir, lambda: _t(spark, source_dir)["savings_accounts"], f"{root}/table", f"{root}/checkpoint"
    )


# ---- the network of guarantees

def guarantee_cores(spark, source_dir, min_links=4) -> DataFrame:
    t = _t(spark, source_dir)
    return guarantee_network.guarantee_cores(t["loan_guarantors"], t["loan_accounts"], min_links)


def guarantee_risk_spread(spark, source_dir, as_of=DEFAULT_AS_OF, pass_on=0.85) -> DataFrame:
    t = _t(spark, source_dir)
    return guarantee_network.guarantee_risk_spread(t["loan_guarantors"], t["loan_accounts"], _spine(spark, source_dir, as_of), pass_on)


# ---- evaluation over a score table written by score_models

def model_leaderboard(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All models, fitted anew, ranked by AUC."""
    return ev.model_leaderboard(score_models(spark, source_dir, as_of))
