"""Ageing and prior-loan history features.

"Prior" loans of a loan are the same member's loans disbursed strictly
earlier.  Rather than a self-join of loans (quadratic per member), every
loan is summarised once -- installment delays, ageing flags, closure -- and
the summaries are folded over a range window per member that ends one
microsecond before the current disbursal, so tied disbursals are excluded.
Sums and counts are carried through the window, never per-loan means, so
pooled means stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouplend.functions.expressions import (
    days_sql,
    elapsed_days,
    flag,
    is_non_performing,
    lower_equals,
    round_even_sql,
    round_half_even,
)
from grouplend.functions.payments import PAID_TIME_EXPR
from grouplend.operators.group import installment_summary

OVERDUE_BUCKETS = [
    "overdue_0_30", "overdue_31_60", "overdue_61_90", "overdue_91_180", "overdue_181_365", "overdue_365_plus",
]

HISTORY_COLUMNS = [
    "avg_installment_delay_days", "pct_ontime_installments", "prior_npa_loan_count",
    "max_overdue_amount_ever", "days_since_last_loan_closed", "avg_prior_loan_duration",
    "completed_loans_count",
]


def member_ageing(ageing: DataFrame) -> DataFrame:
    """Per member of the ageing table, over all snapshots: ever non-performing and worst amounts."""
    return ageing.groupBy("member_id").agg(
        F.max(flag(is_non_performing(F.col("npa_classification")))).alias("ever_npa"),
        F.max("overdue_0_30").alias("max_overdue_0_30"),
        F.max("overdue_31_60").alias("max_overdue_31_60"),
        F.max("par_30_amount").alias("max_par30_amount"),
        F.max("par_90_amount").alias("max_par90_amount"),
    )


def ageing_loan_summary(ageing: DataFrame) -> DataFrame:
    """Per loan id of the ageing table: its largest snapshot overdue total, and the
    member ids it was ever non-performing under."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in OVERDUE_BUCKETS), F.lit(0.0))
    return ageing.groupBy("loan_account_id", "member_id").agg(
        F.max(total).alias("max_total"),
        F.max(flag(is_non_performing(F.col("npa_classification")))).alias("npa"),
    )


def loan_history_summary(loans: DataFrame, installments: DataFrame, ageing: DataFrame,
                         inst: DataFrame | None = None) -> DataFrame:
    """One row per disbursed loan with everything the prior-loan window folds."""
    inst = inst if inst is not None else installment_summary(installments)
    by_loan_member = ageing_loan_summary(ageing)
    max_total = by_loan_member.groupBy(F.col("loan_account_id").alias("id")).agg(F.max("max_total").alias("max_total"))
    npa_own = by_loan_member.filter(F.col("npa") == 1).select(
        F.col("loan_account_id").alias("id"), "member_id", F.lit(1).alias("npa_own")
    )
    closed = lower_equals(F.col("status"), "closed")
    disbursed = loans.filter(F.col("disbursed_at").isNotNull()).select(
        "id", "member_id", "disbursed_at", "updated_at", "status"
    )
    return (
        disbursed.join(inst.withColumnRenamed("loan_id", "id"), "id", "left")
        .join(max_total, "id", "left")
        .join(npa_own, ["id", "member_id"], "left")
        .select(
            "id", "member_id", "disbursed_at",
            "delay_sum", "delay_n", "paid_n", "ontime_n", "max_total",
            F.coalesce(F.col("npa_own"), F.lit(0)).alias("npa_own"),
            flag(closed).alias("closed"),
            F.when(closed, F.col("updated_at")).alias("closed_at"),
            F.when(closed, elapsed_days(F.col("updated_at"), F.col("disbursed_at"))).alias("closed_duration"),
        )
    )


def prior_window() -> Window:
    """The member's loans disbursed strictly earlier: a range frame ending 1 microsecond before."""
    return (
        Window.partitionBy("member_id")
        .orderBy(F.unix_micros(F.col("disbursed_at")))
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def fold_prior_loans(summary: DataFrame) -> DataFrame:
    """Per disbursed loan: the seven history features plus the prior-loan count,
    from one window pass over the per-loan summaries."""
    w = prior_window()
    return summary.select(
        F.col("id").alias("loan_id"),
        "disbursed_at",
        F.count(F.lit(1)).over(w).alias("_prior"),
        F.sum("delay_sum").over(w).alias("_delay_sum"),
        F.sum("delay_n").over(w).alias("_delay_n"),
        F.sum("ontime_n").over(w).alias("_ontime_n"),
        F.sum("paid_n").over(w).alias("_paid_n"),
        F.sum("npa_own").over(w).alias("_npa"),
        F.max("max_total").over(w).alias("_max_total"),
        F.max("closed_at").over(w).alias("_last_closed"),
        F.avg("closed_duration").over(w).alias("_avg_duration"),
        F.sum("closed").over(w).alias("_closed"),
    ).select(
        "loan_id",
        F.col("_prior").cast("long").alias("prior_loan_count"),
        round_half_even(F.col("_delay_sum") / F.nullif(F.col("_delay_n"), F.lit(0)), 2).alias("avg_installment_delay_days"),
        round_half_even(F.col("_ontime_n") / F.nullif(F.col("_paid_n"), F.lit(0)), 4).alias("pct_ontime_installments"),
        F.coalesce(F.col("_npa"), F.lit(0)).cast("long").alias("prior_npa_loan_count"),
        F.coalesce(F.col("_max_total"), F.lit(0.0)).alias("max_overdue_amount_ever"),
        elapsed_days(F.col("disbursed_at"), F.col("_last_closed")).alias("days_since_last_loan_closed"),
        round_half_even(F.col("_avg_duration"), 2).alias("avg_prior_loan_duration"),
        F.coalesce(F.col("_closed"), F.lit(0)).cast("long").alias("completed_loans_count"),
    )


def prior_loan_history(loans: DataFrame, installments: DataFrame, ageing: DataFrame,
                       inst: DataFrame | None = None) -> DataFrame:
    """All seven prior-loan features, one row per ``loan_accounts`` row (undisbursed loans: 0 / null)."""
    folded = fold_prior_loans(loan_history_summary(loans, installments, ageing, inst))
    return loans.select(F.col("id").alias("loan_id")).join(folded, "loan_id", "left").select(
        "loan_id",
        "avg_installment_delay_days",
        "pct_ontime_installments",
        F.coalesce(F.col("prior_npa_loan_count"), F.lit(0)).cast("long").alias("prior_npa_loan_count"),
        F.coalesce(F.col("max_overdue_amount_ever"), F.lit(0.0)).alias("max_overdue_amount_ever"),
        "days_since_last_loan_closed",
        "avg_prior_loan_duration",
        F.coalesce(F.col("completed_loans_count"), F.lit(0)).cast("long").alias("completed_loans_count"),
    )


def _projection(column: str):
    def build(loans: DataFrame, installments: DataFrame, ageing: DataFrame) -> DataFrame:
        return prior_loan_history(loans, installments, ageing).select("loan_id", column)

    build.__name__ = column
    build.__doc__ = f"Per-loan ``{column}`` from the prior-loan window."
    return build


avg_installment_delay_days = _projection("avg_installment_delay_days")
pct_ontime_installments = _projection("pct_ontime_installments")
prior_npa_loan_count = _projection("prior_npa_loan_count")
max_overdue_amount_ever = _projection("max_overdue_amount_ever")
days_since_last_loan_closed = _projection("days_since_last_loan_closed")
avg_prior_loan_duration = _projection("avg_prior_loan_duration")
completed_loans_count = _projection("completed_loans_count")


# ---- equivalent SQL (DuckDB): prior loans as an explicit self-join

MEMBER_AGEING_SQL = """SELECT member_id,
       max(CASE WHEN npa_classification IS DISTINCT FROM 'standard' THEN 1 ELSE 0 END) AS ever_npa,
       max(overdue_0_30) AS max_overdue_0_30, max(overdue_31_60) AS max_overdue_31_60,
       max(par_30_amount) AS max_par30_amount, max(par_90_amount) AS max_par90_amount
FROM loan_ageing_snapshot GROUP BY member_id"""
_PRIOR_CTE = f"""prior AS (
  SELECT a.id AS loan_id, a.member_id, a.disbursed_at AS at, b.id AS prior_id, b.status AS prior_status,
         b.disbursed_at AS prior_disbursed_at, b.updated_at AS prior_updated_at
  FROM loan_accounts a JOIN loan_accounts b
    ON b.member_id = a.member_id AND b.disbursed_at IS NOT NULL AND b.disbursed_at < a.disbursed_at
),
inst AS (
  SELECT loan_id, {PAID_TIME_EXPR} AS paid_time, timezone('UTC', CAST(due_date AS TIMESTAMP)) AS due
  FROM loan_installments
)"""
AVG_INSTALLMENT_DELAY_DAYS_SQL = f"""WITH {_PRIOR_CTE},
d AS (SELECT p.loan_id, avg(greatest({days_sql('i.paid_time', 'i.due')}, 0)) AS v
      FROM prior p JOIN inst i ON i.loan_id = p.prior_id
      WHERE i.paid_time IS NOT NULL AND i.due IS NOT NULL GROUP BY p.loan_id)
SELECT a.id AS loan_id, {round_even_sql('d.v', 2)} AS avg_installment_delay_days
FROM loan_accounts a LEFT JOIN d ON d.loan_id = a.id"""
PCT_ONTIME_INSTALLMENTS_SQL = f"""WITH {_PRIOR_CTE},
d AS (SELECT p.loan_id, count(*) FILTER (WHERE i.paid_time <= i.due) / count(*) AS v
      FROM prior p JOIN inst i ON i.loan_id = p.prior_id WHERE i.paid_time IS NOT NULL GROUP BY p.loan_id)
SELECT a.id AS loan_id, {round_even_sql('d.v', 4)} AS pct_ontime_installments
FROM loan_accounts a LEFT JOIN d ON d.loan_id = a.id"""
PRIOR_NPA_LOAN_COUNT_SQL = f"""WITH {_PRIOR_CTE},
d AS (SELECT p.loan_id, count(DISTINCT p.prior_id) AS v FROM prior p
      WHERE EXISTS (SELECT 1 FROM loan_ageing_snapshot s WHERE s.loan_account_id = p.prior_id
                    AND s.member_id = p.member_id AND s.npa_classification IS DISTINCT FROM 'standard')
      GROUP BY p.loan_id)
SELECT a.id AS loan_id, COALESCE(d.v, 0) AS prior_npa_loan_count FROM loan_accounts a LEFT JOIN d ON d.loan_id = a.id"""
MAX_OVERDUE_AMOUNT_EVER_SQL = f"""WITH {_PRIOR_CTE},
d AS (SELECT p.loan_id, max(COALESCE(s.overdue_0_30, 0) + COALESCE(s.overdue_31_60, 0) + COALESCE(s.overdue_61_90, 0)
                            + COALESCE(s.overdue_91_180, 0) + COALESCE(s.overdue_181_365, 0)
                            + COALESCE(s.overdue_365_plus, 0)) AS v
      FROM prior p JOIN loan_ageing_snapshot s ON s.loan_account_id = p.prior_id GROUP BY p.loan_id)
SELECT a.id AS loan_id, COALESCE(d.v, 0.0) AS max_overdue_amount_ever FROM loan_accounts a LEFT JOIN d ON d.loan_id = a.id"""
_CLOSED = "lower(p.prior_status) = 'closed'"
DAYS_SINCE_LAST_LOAN_CLOSED_SQL = f"""WITH {_PRIOR_CTE},
d AS (SELECT p.loan_id, any_value(p.at) AS at, max(p.prior_updated_at) AS last FROM prior p WHERE {_CLOSED} GROUP BY p.loan_id)
SELECT a.id AS loan_id, {days_sql('d.at', 'd.last')} AS days_since_last_loan_closed
FROM loan_accounts a LEFT JOIN d ON d.loan_id = a.id"""
AVG_PRIOR_LOAN_DURATION_SQL = f"""WITH {_PRIOR_CTE},
d AS (SELECT p.loan_id, avg({days_sql('p.prior_updated_at', 'p.prior_disbursed_at')}) AS v
      FROM prior p WHERE {_CLOSED} GROUP BY p.loan_id)
SELECT a.id AS loan_id, {round_even_sql('d.v', 2)} AS avg_prior_loan_duration FROM loan_accounts a LEFT JOIN d ON d.loan_id = a.id"""
COMPLETED_LOANS_COUNT_SQL = f"""WITH {_PRIOR_CTE},
d AS (SELECT p.loan_id, count(*) AS v FROM prior p WHERE {_CLOSED} GROUP BY p.loan_id)
SELECT a.id AS loan_id, COALESCE(d.v, 0) AS completed_loans_count FROM loan_accounts a LEFT JOIN d ON d.loan_id = a.id"""
