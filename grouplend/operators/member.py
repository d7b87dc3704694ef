"""Borrower features: age, tenure, identity flag, demographics and loan rhythm.

Loan-rhythm features read only disbursed loans.  Per-member aggregates are
computed once over ``loan_accounts`` (one shuffle by member) and joined to
``members``; the per-loan ``prior_loan_count`` is a range window on the
disbursal instant, so tied disbursals do not count each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouplend.functions.expressions import (
    TODAY_SQL_LITERAL,
    date_at_utc_midnight,
    days_sql,
    utc_midnight_sql,
    elapsed_days,
    safe_ratio,
    today_date,
)


def _today(as_of) -> F.Column:
    return date_at_utc_midnight(F.lit(today_date(as_of)))


def member_age_tenure(members: DataFrame, as_of) -> DataFrame:
    """Age and membership tenure in whole days (rounded down) at the as-of date."""
    today = _today(as_of)
    return members.select(
        F.col("id").alias("member_id"),
        elapsed_days(today, date_at_utc_midnight(F.col("date_of_birth"))).alias("member_age"),
        elapsed_days(today, F.col("created_at")).alias("member_tenure"),
    )


def member_profile(members: DataFrame) -> DataFrame:
    """Identity-number presence flag and demographics, text unchanged."""
    return members.select(
        F.col("id").alias("member_id"),
        F.when(F.col("aadhar_number").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_aadhar_verified"),
        "gender", "occupation", "caste_category", "marital_status",
    )


def disbursed_loans(loans: DataFrame) -> DataFrame:
    return loans.filter(F.col("disbursed_at").isNotNull())


def member_loan_rhythm(loans: DataFrame) -> DataFrame:
    """Per member: first disbursal, disbursed-loan count and mean gap in days.

    Gaps are whole days (rounded down) between consecutive disbursals; their
    mean is the span-free average of ``lag`` differences, computed in one
    window pass partitioned by member.
    """
    disbursed = disbursed_loans(loans).select("id", "member_id", "disbursed_at")
    w = Window.partitionBy("member_id").orderBy("disbursed_at", "id")
    gaps = disbursed.withColumn("gap", elapsed_days(F.col("disbursed_at"), F.lag("disbursed_at").over(w)))
    return gaps.groupBy("member_id").agg(
        F.min("disbursed_at").alias("first_disbursed_at"),
        F.count(F.lit(1)).alias("disbursed_loans"),
        F.avg("gap").alias("avg_loan_gap_days"),
    )


def days_to_first_loan(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Whole days from registration to the first disbursal; may be negative."""
    rhythm = member_loan_rhythm(loans)
    return members.select(F.col("id").alias("member_id"), "created_at").join(rhythm, "member_id", "left").select(
        "member_id", elapsed_days(F.col("first_disbursed_at"), F.col("created_at")).alias("days_to_first_loan")
    )


def avg_loan_gap_days(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Mean whole-day gap between consecutive disbursed loans; null under two loans."""
    rhythm = member_loan_rhythm(loans)
    return members.select(F.col("id").alias("member_id")).join(rhythm, "member_id", "left").select(
        "member_id", "avg_loan_gap_days"
    )


def loan_frequency_per_year(members: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """Disbursed loans per 365 days of membership; null with no loan or zero tenure."""
    rhythm = member_loan_rhythm(loans)
    tenure = elapsed_days(_today(as_of), F.col("created_at"))
    n = F.col("disbursed_loans")
    return members.select(F.col("id").alias("member_id"), "created_at").join(rhythm, "member_id", "left").select(
        "member_id",
        F.when(n > 0, safe_ratio(n.cast("double"), tenure / F.lit(365.0))).alias("loan_frequency_per_year"),
    )


def member_features(members: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """All member-grain features in one pass over members and loans."""
    rhythm = member_loan_rhythm(loans)
    today = _today(as_of)
    tenure = elapsed_days(today, F.col("created_at"))
    n = F.col("disbursed_loans")
    return members.join(rhythm.withColumnRenamed("member_id", "id"), "id", "left").select(
        F.col("id").alias("member_id"),
        "group_id",
        elapsed_days(today, date_at_utc_midnight(F.col("date_of_birth"))).alias("member_age"),
        tenure.alias("member_tenure"),
        F.when(F.col("aadhar_number").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_aadhar_verified"),
        "gender", "occupation", "caste_category", "marital_status",
        elapsed_days(F.col("first_disbursed_at"), F.col("created_at")).alias("days_to_first_loan"),
        "avg_loan_gap_days",
        F.when(n > 0, safe_ratio(n.cast("double"), tenure / F.lit(365.0))).alias("loan_frequency_per_year"),
    )


def prior_loan_count(loans: DataFrame) -> DataFrame:
    """Per loan: the member's loans disbursed strictly earlier (ties excluded).

    A range frame on the disbursal instant ending one microsecond before the
    current row excludes same-instant loans; undisbursed loans get 0.
    """
    w = (
        Window.partitionBy("member_id")
        .orderBy(F.unix_micros(F.col("disbursed_at")))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    counted = disbursed_loans(loans).select(
        F.col("id").alias("loan_id"), F.count(F.lit(1)).over(w).alias("prior_loan_count")
    )
    return loans.select(F.col("id").alias("loan_id")).join(counted, "loan_id", "left").select(
        "loan_id", F.coalesce(F.col("prior_loan_count"), F.lit(0)).cast("long").alias("prior_loan_count")
    )


# ---- equivalent SQL (DuckDB, as-of 2025-09-01 00:00 UTC)

_TODAY = utc_midnight_sql(TODAY_SQL_LITERAL)
_RHYTHM_CTE = f"""rhythm AS (
  SELECT member_id, min(disbursed_at) AS first_disbursed_at, count(*) AS n, avg(gap) AS avg_loan_gap_days
  FROM (SELECT member_id, disbursed_at,
               {days_sql('disbursed_at', 'lag(disbursed_at) OVER (PARTITION BY member_id ORDER BY disbursed_at, id)')} AS gap
        FROM loan_accounts WHERE disbursed_at IS NOT NULL)
  GROUP BY member_id
)"""

MEMBER_AGE_TENURE_SQL = f"""SELECT id AS member_id,
       {days_sql(_TODAY, utc_midnight_sql('date_of_birth'))} AS member_age,
       {days_sql(_TODAY, 'created_at')} AS member_tenure
FROM members"""
MEMBER_PROFILE_SQL = """SELECT id AS member_id, CASE WHEN aadhar_number IS NOT NULL THEN 1 ELSE 0 END AS is_aadhar_verified,
       gender, occupation, caste_category, marital_status
FROM members"""
DAYS_TO_FIRST_LOAN_SQL = f"""WITH {_RHYTHM_CTE}
SELECT m.id AS member_id, {days_sql('r.first_disbursed_at', 'm.created_at')} AS days_to_first_loan
FROM members m LEFT JOIN rhythm r ON r.member_id = m.id"""
PRIOR_LOAN_COUNT_SQL = """SELECT a.id AS loan_id,
       (SELECT count(*) FROM loan_accounts b WHERE b.member_id = a.member_id AND b.disbursed_at IS NOT NULL
          AND b.disbursed_at < a.disbursed_at) AS prior_loan_count
FROM loan_accounts a"""
AVG_LOAN_GAP_DAYS_SQL = f"""WITH {_RHYTHM_CTE}
SELECT m.id AS member_id, r.avg_loan_gap_days FROM members m LEFT JOIN rhythm r ON r.member_id = m.id"""
LOAN_FREQUENCY_PER_YEAR_SQL = f"""WITH {_RHYTHM_CTE}
SELECT m.id AS member_id,
       CASE WHEN r.n > 0 AND {days_sql(_TODAY, 'm.created_at')} <> 0
            THEN r.n / ({days_sql(_TODAY, 'm.created_at')} / 365.0) END AS loan_frequency_per_year
FROM members m LEFT JOIN rhythm r ON r.member_id = m.id"""
