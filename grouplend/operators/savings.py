"""Savings features per borrower.

The ledger is the largest table and one pooled account holds a large share
of its rows, so it is never joined row by row.  Plan:

1. drop resent copies (rows equal in ``id``; a shuffle on the near-unique id);
2. aggregate to one row per (account, calendar month) -- a hash aggregate
   with map-side partial combine, so the hot account is folded inside each
   map task before the shuffle;
3. join that small table to ``savings_accounts`` and aggregate per member.

All ledger features come out of the same two aggregates (one shared scan).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouplend.functions.expressions import (
    TODAY_SQL_LITERAL,
    clip_at_zero,
    days_between_dates,
    flag,
    floor_div,
    round_even_sql,
    round_half_even,
    safe_ratio,
    today_date,
)

RECENT_CREDIT_DAYS = 180
DEPOSIT_TREND_DAYS = 90


def savings_summary(accounts: DataFrame, as_of) -> DataFrame:
    """Balance (nulls as 0), tenure in 30-day months and account count per member."""
    today = F.lit(today_date(as_of))
    agg = accounts.groupBy("member_id").agg(
        F.coalesce(F.sum("balance"), F.lit(0.0)).alias("savings_balance"),
        F.min("opening_date").alias("_first_opened"),
        F.count(F.lit(1)).alias("savings_account_count"),
    )
    return agg.select(
        "member_id", "savings_balance",
        floor_div(days_between_dates(today, F.col("_first_opened")), 30).alias("savings_tenure_months"),
        "savings_account_count",
    )


def savings_to_loan_ratio(loans: DataFrame, accounts: DataFrame, as_of="2025-09-01") -> DataFrame:
    """Member's savings balance over the loan's sanctioned amount (4 dp)."""
    summary = savings_summary(accounts, as_of).select("member_id", "savings_balance")
    return loans.select(F.col("id").alias("loan_id"), "member_id", "sanctioned_amount").join(
        summary, "member_id", "left"
    ).select(
        "loan_id",
        round_half_even(safe_ratio(F.col("savings_balance"), F.col("sanctioned_amount")), 4).alias("savings_to_loan_ratio"),
    )


def distinct_ledger(txns: DataFrame) -> DataFrame:
    """The ledger with resent copies (same id, identical rows) counted once."""
    return txns.dropDuplicates(["id"])


def _account_months(txns: DataFrame, as_of, recent_days: int, trend_days: int) -> DataFrame:
    """One row per (account, month of fin_st_dt) with every partial sum the features need."""
    today = today_date(as_of)
    recent_from = F.lit(today - _dt.timedelta(days=recent_days))
    trend_from = F.lit(today - _dt.timedelta(days=trend_days))
    d, cr, dr = F.col("fin_st_dt"), F.col("sav_cr"), F.col("sav_dr")
    deposit = (cr > 0) & d.isNotNull()
    recent = d >= recent_from
    return (
        distinct_ledger(txns.select("id", "savings_account_id", "fin_st_dt", "sav_cr", "sav_dr"))
        .groupBy("savings_account_id", F.trunc(d, "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.when(recent, cr)).alias("recent_cr_sum"),
            F.count(F.when(recent, cr)).alias("recent_cr_n"),
            F.sum(F.when(deposit & (d >= trend_from), cr)).alias("new_dep_sum"),
            F.count(F.when(deposit & (d >= trend_from), cr)).alias("new_dep_n"),
            F.sum(F.when(deposit & (d < trend_from), cr)).alias("old_dep_sum"),
            F.count(F.when(deposit & (d < trend_from), cr)).alias("old_dep_n"),
            F.count_if(deposit).alias("deposits"),
            F.sum(cr).alias("cr_sum"),
            F.sum(dr).alias("dr_sum"),
            F.max(d).alias("last_date"),
        )
    )


def savings_ledger_features(
    txns: DataFrame,
    accounts: DataFrame,
    as_of,
    recent_days: int = RECENT_CREDIT_DAYS,
    trend_days: int = DEPOSIT_TREND_DAYS,
    summary: DataFrame | None = None,
) -> DataFrame:
    """All ledger-derived features, one row per member with at least one transaction."""
    months = _account_months(txns, as_of, recent_days, trend_days)
    owners = accounts.select(F.col("id").alias("savings_account_id"), "member_id")
    member_months = (
        months.join(owners, "savings_account_id", "inner")
        .groupBy("member_id", "month")
        .agg(*[F.sum(c).alias(c) for c in (
            "n_rows", "recent_cr_sum", "recent_cr_n", "new_dep_sum", "new_dep_n",
            "old_dep_sum", "old_dep_n", "deposits", "cr_sum", "dr_sum")],
             F.max("last_date").alias("last_date"))
    )
    per_member = member_months.groupBy("member_id").agg(
        (F.sum("recent_cr_sum") / F.sum("recent_cr_n")).alias("avg_monthly_deposit"),
        F.count_if(F.col("month").isNotNull() & (F.col("deposits") > 0)).alias("deposit_consistency_months"),
        F.max("last_date").alias("_last_date"),
        (F.sum("new_dep_sum") / F.nullif(F.sum("new_dep_n"), F.lit(0))).alias("_new_mean"),
        (F.sum("old_dep_sum") / F.nullif(F.sum("old_dep_n"), F.lit(0))).alias("_old_mean"),
        F.coalesce(F.sum("cr_sum"), F.lit(0.0)).alias("_cr"),
        F.coalesce(F.sum("dr_sum"), F.lit(0.0)).alias("_dr"),
        F.count_if(F.col("month").isNotNull()).alias("_active_months"),
    )
    summary = (summary if summary is not None else savings_summary(accounts, as_of)).select(
        "member_id", "savings_tenure_months"
    )
    today = F.lit(today_date(as_of))
    return per_member.join(summary, "member_id", "left").select(
        "member_id",
        "avg_monthly_deposit",
        F.col("deposit_consistency_months").cast("long").alias("deposit_consistency_months"),
        days_between_dates(today, F.col("_last_date")).alias("days_since_last_savings_txn"),
        round_half_even(F.col("_new_mean") - F.col("_old_mean"), 2).alias("deposit_growth_trend"),
        round_half_even(safe_ratio(F.col("_cr"), F.col("_dr")), 4).alias("deposit_to_withdrawal_ratio"),
        F.when(F.col("_active_months") > 0,
               clip_at_zero(F.col("savings_tenure_months") - F.col("_active_months"))).cast("long")
        .alias("inactive_savings_months"),
    )


def _ledger_projection(column: str):
    def build(txns: DataFrame, accounts: DataFrame, as_of="2025-09-01") -> DataFrame:
        return savings_ledger_features(txns, accounts, as_of).select("member_id", column)

    build.__name__ = column
    build.__doc__ = f"Per-member ``{column}`` from the shared ledger aggregate."
    return build


avg_monthly_deposit = _ledger_projection("avg_monthly_deposit")
deposit_consistency_months = _ledger_projection("deposit_consistency_months")
days_since_last_savings_txn = _ledger_projection("days_since_last_savings_txn")
deposit_growth_trend = _ledger_projection("deposit_growth_trend")
deposit_to_withdrawal_ratio = _ledger_projection("deposit_to_withdrawal_ratio")
inactive_savings_months = _ledger_projection("inactive_savings_months")


def penalty_features(penalties: DataFrame, as_of, recent_days: int = 90) -> DataFrame:
    """Per member: all-time penalty count and a flag for a cycle month in the 90 days up to the as-of date."""
    today = today_date(as_of)
    recent = F.col("cycle_month").between(F.lit(today - _dt.timedelta(days=recent_days)), F.lit(today))
    return penalties.filter(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("penalty_count"),
        F.max(flag(recent)).alias("recent_penalty_flag"),
    )


def penalty_count(penalties: DataFrame, as_of="2025-09-01") -> DataFrame:
    return penalty_features(penalties, as_of).select("member_id", "penalty_count")


def recent_penalty_flag(penalties: DataFrame, as_of="2025-09-01", recent_days: int = 90) -> DataFrame:
    return penalty_features(penalties, as_of, recent_days).select("member_id", "recent_penalty_flag")


# ---- equivalent SQL (DuckDB, as-of 2025-09-01)

_SUMMARY_CTE = f"""summary AS (
  SELECT member_id, COALESCE(sum(balance), 0.0) AS savings_balance,
         CAST(floor(({TODAY_SQL_LITERAL} - min(opening_date)) / 30.0) AS BIGINT) AS savings_tenure_months,
         count(*) AS savings_account_count
  FROM savings_accounts GROUP BY member_id
)"""
_LEDGER_CTE = f"""{_SUMMARY_CTE},
ledger AS (
  SELECT a.member_id, t.* FROM (SELECT DISTINCT * FROM savings_transactions) t
  JOIN savings_accounts a ON a.id = t.savings_account_id
),
per_member AS (
  SELECT member_id,
         avg(sav_cr) FILTER (WHERE fin_st_dt >= {TODAY_SQL_LITERAL} - INTERVAL 180 DAY) AS avg_monthly_deposit,
         count(DISTINCT date_trunc('month', fin_st_dt)) FILTER (WHERE sav_cr > 0 AND fin_st_dt IS NOT NULL)
           AS deposit_consistency_months,
         max(fin_st_dt) AS last_date,
         avg(sav_cr) FILTER (WHERE sav_cr > 0 AND fin_st_dt >= {TODAY_SQL_LITERAL} - INTERVAL 90 DAY) AS new_mean,
         avg(sav_cr) FILTER (WHERE sav_cr > 0 AND fin_st_dt < {TODAY_SQL_LITERAL} - INTERVAL 90 DAY) AS old_mean,
         COALESCE(sum(sav_cr), 0.0) AS cr, COALESCE(sum(sav_dr), 0.0) AS dr,
         count(DISTINCT date_trunc('month', fin_st_dt)) AS active_months
  FROM ledger GROUP BY member_id
)"""
SAVINGS_SUMMARY_SQL = f"WITH {_SUMMARY_CTE} SELECT * FROM summary"
SAVINGS_TO_LOAN_RATIO_SQL = f"""WITH {_SUMMARY_CTE}
SELECT a.id AS loan_id,
       CASE WHEN a.sanctioned_amount <> 0 THEN {round_even_sql('s.savings_balance / a.sanctioned_amount', 4)} END
         AS savings_to_loan_ratio
FROM loan_accounts a LEFT JOIN summary s ON s.member_id = a.member_id"""
AVG_MONTHLY_DEPOSIT_SQL = f"WITH {_LEDGER_CTE} SELECT member_id, avg_monthly_deposit FROM per_member"
DEPOSIT_CONSISTENCY_MONTHS_SQL = f"WITH {_LEDGER_CTE} SELECT member_id, deposit_consistency_months FROM per_member"
DAYS_SINCE_LAST_SAVINGS_TXN_SQL = f"""WITH {_LEDGER_CTE}
SELECT member_id, CAST({TODAY_SQL_LITERAL} - last_date AS BIGINT) AS days_since_last_savings_txn FROM per_member"""
DEPOSIT_GROWTH_TREND_SQL = f"""WITH {_LEDGER_CTE}
SELECT member_id, {round_even_sql('new_mean - old_mean', 2)} AS deposit_growth_trend FROM per_member"""
DEPOSIT_TO_WITHDRAWAL_RATIO_SQL = f"""WITH {_LEDGER_CTE}
SELECT member_id, CASE WHEN dr <> 0 THEN {round_even_sql('cr / dr', 4)} END AS deposit_to_withdrawal_ratio
FROM per_member"""
INACTIVE_SAVINGS_MONTHS_SQL = f"""WITH {_LEDGER_CTE}
SELECT p.member_id,
       CASE WHEN p.active_months > 0 AND s.savings_tenure_months IS NOT NULL
            THEN greatest(s.savings_tenure_months - p.active_months, 0) END
         AS inactive_savings_months
FROM per_member p LEFT JOIN summary s ON s.member_id = p.member_id"""
PENALTY_COUNT_SQL = """SELECT member_id, count(*) AS penalty_count
FROM penalty_applied WHERE member_id IS NOT NULL GROUP BY member_id"""
