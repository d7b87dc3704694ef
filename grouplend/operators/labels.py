"""First-payment-default labels, the labelled spine and portfolio default rates.

A loan is a first-payment default (FPD) when its first installment is not
paid within a grace period after the due date.  Only first installments
whose grace period has fully passed at the as-of time are labelled.  All of
these are narrow scans with filters that reach the Parquet reader; the only
shuffles are the loan join of the spine and the small per-key aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouplend.functions.expressions import (
    AS_OF_SQL_LITERAL,
    as_of_literal,
    date_at_utc_midnight,
    round_even_sql,
    round_half_even,
    safe_ratio,
    utc_midnight_sql,
)
from grouplend.functions.payments import PAID_TIME_EXPR, parse_payment_time

DEFAULT_GRACE_DAYS = 5

LABEL_COLUMNS = ["installment_id", "loan_id", "due_date", "paid_time", "fpd_deadline", "fpd"]
LABEL_SCHEMA = "installment_id bigint, loan_id bigint, due_date date, paid_time timestamp, fpd_deadline timestamp, fpd int"


def first_installments(installments: DataFrame, grace_days: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """Installment number 1 of every loan with its payment time and FPD deadline.

    The deadline is the due date at 00:00 UTC plus ``grace_days``; a repeated
    first installment keeps both rows.
    """
    first = installments.filter(F.col("installment_number") == 1)
    return first.select(
        F.col("id").alias("installment_id"),
        "loan_id",
        "due_date",
        parse_payment_time(F.col("paid_at")).alias("paid_time"),
        date_at_utc_midnight(F.date_add("due_date", grace_days)).alias("fpd_deadline"),
    )


def matured_first_installments(installments: DataFrame, as_of, grace_days: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """First installments whose deadline lies strictly before ``as_of``."""
    return first_installments(installments, grace_days).filter(F.col("fpd_deadline") < as_of_literal(as_of))


def label_expression() -> F.Column:
    """1 when unpaid or paid after the deadline; paying exactly at it is on time."""
    return F.when(F.col("paid_time").isNull() | (F.col("paid_time") > F.col("fpd_deadline")), F.lit(1)).otherwise(F.lit(0))


def fpd_label(installments: DataFrame, as_of, grace_days: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """Matured first installments with their 0/1 FPD label."""
    return matured_first_installments(installments, as_of, grace_days).withColumn("fpd", label_expression())


SPINE_LOAN_COLUMNS = [
    "member_id", "branch_id", "loan_product_id", "loan_cycle", "sanctioned_amount",
    "num_installments", "is_collateral_based", "collateral_value", "disbursed_at",
]


def attach_loans(labels: DataFrame, loans: DataFrame) -> DataFrame:
    """Left-join loan attributes to labelled rows by loan id (one loan per id)."""
    loan_side = loans.select(
        F.col("id").alias("loan_id"), *SPINE_LOAN_COLUMNS, F.col("status").alias("loan_status")
    )
    return labels.join(loan_side, "loan_id", "left")


def loan_spine(labels: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per label with its loan's attributes; orphans keep null loan columns."""
    return attach_loans(labels.select("installment_id", "loan_id", "fpd"), loans).select(
        "installment_id", "loan_id", "fpd", *SPINE_LOAN_COLUMNS, "loan_status"
    )


def default_rate(labels: DataFrame) -> DataFrame:
    """Total, defaults, non-defaults and default percentage in one row."""
    agg = labels.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("fpd") == 1).alias("defaults"),
        F.count_if(F.col("fpd") == 0).alias("non_defaults"),
    )
    return agg.withColumn(
        "default_pct", round_half_even(safe_ratio(F.col("defaults") * F.lit(100.0), F.col("total")), 2)
    )


def _rate_by(spine: DataFrame, keys: list[str]) -> DataFrame:
    return spine.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("fpd") == 1).alias("defaults"),
    ).withColumn("default_rate", F.col("defaults") / F.col("labelled"))


def default_rate_by_branch(spine: DataFrame) -> DataFrame:
    """FPD rate per loan branch; rows without a loan are left out."""
    return _rate_by(spine.filter(F.col("branch_id").isNotNull()), ["branch_id"])


def default_rate_by_product_cycle(spine: DataFrame, products: DataFrame) -> DataFrame:
    """FPD rate per (product, loan cycle); null keys form their own groups."""
    # member_id is never null on a loan, so it marks rows that found their loan
    rates = _rate_by(spine.filter(F.col("member_id").isNotNull()), ["loan_product_id", "loan_cycle"])
    names = products.select(F.col("id").alias("loan_product_id"), "product_name")
    return rates.join(names, "loan_product_id", "left").select(
        "loan_product_id", "loan_cycle", "product_name", "labelled", "defaults", "default_rate"
    )


def default_rate_by_disbursal_month(spine: DataFrame) -> DataFrame:
    """Vintage view: FPD rate by the UTC calendar month of disbursal."""
    dated = spine.filter(F.col("disbursed_at").isNotNull()).withColumn(
        "disbursal_month", F.trunc(_utc_date(F.col("disbursed_at")), "month")
    )
    return _rate_by(dated, ["disbursal_month"])


def _utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def value_distribution(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Count and percentage (2 dp, half to even) per value; null is its own value."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return with_share_of_total(counts, count_name).select(
        column, count_name,
        round_half_even(F.col(count_name) * F.lit(100.0) / F.col("_total"), 2).alias("pct"),
    )


def with_share_of_total(counts: DataFrame, count_name: str) -> DataFrame:
    """Attach the grand total of ``count_name`` to every row of a small aggregate.

    The total is a one-row aggregate of the aggregate itself, broadcast and
    joined on a constant key.
    """
    total = counts.agg(F.sum(count_name).alias("_total")).withColumn("_one", F.lit(1))
    return counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


def loan_status_distribution(loans: DataFrame) -> DataFrame:
    """Loans and share per exact status text."""
    return value_distribution(loans.select("status"), "status", "loans")


def fpd_distribution(labels: DataFrame) -> DataFrame:
    """Labelled rows and share per label value."""
    return value_distribution(labels.select("fpd"), "fpd", "rows")


# ---- equivalent SQL (DuckDB, as-of 2025-09-01 00:00 UTC, grace 5 days)

_FIRST_CTE = f"""first_inst AS (
  SELECT id AS installment_id, loan_id, due_date, {PAID_TIME_EXPR} AS paid_time,
         {utc_midnight_sql('due_date')} + INTERVAL 5 DAY AS fpd_deadline
  FROM loan_installments WHERE installment_number = 1
)"""
LABELS_CTE = f"""{_FIRST_CTE},
labels AS (
  SELECT *, CASE WHEN paid_time IS NULL OR paid_time > fpd_deadline THEN 1 ELSE 0 END AS fpd
  FROM first_inst WHERE fpd_deadline < {AS_OF_SQL_LITERAL}
)"""
SPINE_CTE = f"""{LABELS_CTE},
spine AS (
  SELECT l.installment_id, l.loan_id, l.fpd, a.member_id, a.branch_id, a.loan_product_id, a.loan_cycle,
         a.sanctioned_amount, a.num_installments, a.is_collateral_based, a.collateral_value, a.disbursed_at,
         a.status AS loan_status
  FROM labels l LEFT JOIN loan_accounts a ON a.id = l.loan_id
)"""

FIRST_INSTALLMENTS_SQL = f"WITH {_FIRST_CTE} SELECT * FROM first_inst"
MATURED_FIRST_INSTALLMENTS_SQL = (
    f"WITH {_FIRST_CTE} SELECT * FROM first_inst WHERE fpd_deadline < {AS_OF_SQL_LITERAL}"
)
FPD_LABEL_SQL = f"WITH {LABELS_CTE} SELECT * FROM labels"
LOAN_SPINE_SQL = f"WITH {SPINE_CTE} SELECT * FROM spine"
DEFAULT_RATE_SQL = f"""WITH {LABELS_CTE}
SELECT count(*) AS total, count(*) FILTER (WHERE fpd = 1) AS defaults, count(*) FILTER (WHERE fpd = 0) AS non_defaults,
       CASE WHEN count(*) > 0 THEN {round_even_sql('100.0 * count(*) FILTER (WHERE fpd = 1) / count(*)', 2)} END
         AS default_pct
FROM labels"""
DEFAULT_RATE_BY_BRANCH_SQL = f"""WITH {SPINE_CTE}
SELECT branch_id, count(*) AS labelled, count(*) FILTER (WHERE fpd = 1) AS defaults,
       count(*) FILTER (WHERE fpd = 1) / count(*) AS default_rate
FROM spine WHERE branch_id IS NOT NULL GROUP BY branch_id"""
DEFAULT_RATE_BY_PRODUCT_CYCLE_SQL = f"""WITH {SPINE_CTE}
SELECT s.loan_product_id, s.loan_cycle, any_value(p.product_name) AS product_name, count(*) AS labelled,
       count(*) FILTER (WHERE fpd = 1) AS defaults, count(*) FILTER (WHERE fpd = 1) / count(*) AS default_rate
FROM spine s LEFT JOIN loan_products p ON p.id = s.loan_product_id
WHERE s.member_id IS NOT NULL GROUP BY s.loan_product_id, s.loan_cycle"""
DEFAULT_RATE_BY_DISBURSAL_MONTH_SQL = f"""WITH {SPINE_CTE}
SELECT CAST(date_trunc('month', timezone('UTC', disbursed_at)) AS DATE) AS disbursal_month, count(*) AS labelled,
       count(*) FILTER (WHERE fpd = 1) AS defaults, count(*) FILTER (WHERE fpd = 1) / count(*) AS default_rate
FROM spine WHERE disbursed_at IS NOT NULL GROUP BY 1"""
LOAN_STATUS_DISTRIBUTION_SQL = f"""SELECT status, count(*) AS loans,
       {round_even_sql('100.0 * count(*) / sum(count(*)) OVER ()', 2)} AS pct
FROM loan_accounts GROUP BY status"""
FPD_DISTRIBUTION_SQL = f"""WITH {LABELS_CTE}
SELECT fpd, count(*) AS rows, {round_even_sql('100.0 * count(*) / sum(count(*)) OVER ()', 2)} AS pct
FROM labels GROUP BY fpd"""
