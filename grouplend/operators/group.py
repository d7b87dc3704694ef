"""Group, attendance and repayment-culture features.

Attendance features are per member; default, repayment and stability rates
are per lending group.  Every plan aggregates at its own grain first and
joins only the small aggregate onward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouplend.functions.expressions import (
    clip_at_zero,
    date_at_utc_midnight,
    elapsed_days,
    flag,
    is_non_performing,
    lower_equals,
)
from grouplend.functions.payments import PAID_TIME_EXPR, parse_payment_time

RECENT_MEETINGS = 5


def latest_meetings(meetings: DataFrame, n: int = RECENT_MEETINGS) -> DataFrame:
    """Each group's latest ``n`` meetings: date descending (a null date counts as
    latest), then higher id first.  ``row_number() <= n`` lets Spark apply a
    per-partition group limit before the shuffle."""
    w = Window.partitionBy("group_id").orderBy(F.col("meeting_date").desc_nulls_first(), F.col("id").desc())
    return (
        meetings.select("id", "group_id", "meeting_date")
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= n)
        .select(F.col("id").alias("meeting_id"))
    )


def last5_meetings_attendance(attendance: DataFrame, meetings: DataFrame, n: int = RECENT_MEETINGS) -> DataFrame:
    """Presences at any group's latest meetings, per member of the attendance table."""
    selected = latest_meetings(meetings, n).withColumn("_selected", F.lit(True))
    return (
        attendance.select("member_id", "meeting_id", "present")
        .join(selected, "meeting_id", "left")
        .groupBy("member_id")
        .agg(F.count_if(F.col("_selected") & F.coalesce(F.col("present"), F.lit(False))).alias("last5_meetings_attendance"))
    )


def max_consecutive_missed(attendance: DataFrame, meetings: DataFrame) -> DataFrame:
    """Longest run of ``present = false`` in meeting order, per member.

    Gaps and islands: a running count of rows that are not misses (present
    or unknown) numbers the islands; misses are counted per island.
    Attendance rows whose meeting is unknown are dropped; members whose rows
    all drop out still get 0.
    """
    matched = attendance.select(F.col("id").alias("attendance_id"), "member_id", "meeting_id", "present").join(
        meetings.select(F.col("id").alias("meeting_id"), "meeting_date"), "meeting_id", "inner"
    )
    w = Window.partitionBy("member_id").orderBy(
        F.col("meeting_date").asc_nulls_last(), "meeting_id", "attendance_id"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    miss = F.coalesce(~F.col("present"), F.lit(False))
    islands = matched.withColumn("_island", F.sum(F.when(miss, 0).otherwise(1)).over(w)).withColumn("_miss", miss)
    runs = islands.groupBy("member_id", "_island").agg(F.count_if(F.col("_miss")).alias("_run"))
    longest = runs.groupBy("member_id").agg(F.max("_run").alias("_longest"))
    members = attendance.select("member_id").distinct()
    return members.join(longest, "member_id", "left").select(
        "member_id", F.coalesce(F.col("_longest"), F.lit(0)).cast("long").alias("max_consecutive_missed")
    )


def member_npa_flags(ageing: DataFrame) -> DataFrame:
    """Per member id of the ageing table: 1 if any snapshot is non-performing."""
    return ageing.groupBy("member_id").agg(F.max(flag(is_non_performing(F.col("npa_classification")))).alias("ever_npa"))


def group_default_rate(members: DataFrame, ageing: DataFrame, member_flags: DataFrame | None = None) -> DataFrame:
    """Share of a group's members ever non-performing in any ageing snapshot."""
    flags = (member_flags if member_flags is not None else member_npa_flags(ageing)).select(
        F.col("member_id").alias("id"), "ever_npa"
    )
    return (
        members.filter(F.col("group_id").isNotNull())
        .select("id", "group_id")
        .join(flags, "id", "left")
        .groupBy("group_id")
        .agg(F.avg(F.coalesce(F.col("ever_npa"), F.lit(0))).alias("group_default_rate"))
    )


def installment_summary(installments: DataFrame) -> DataFrame:
    """Per loan, over installments with a readable payment time: summed whole-day
    delays (negatives as 0, null due dates skipped), their count, paid count and
    on-time count (paid by 00:00 UTC of the due date; a null due date is late).

    One aggregate serves the on-time rates and the prior-loan history."""
    paid_time = F.col("paid_time")
    due = F.col("_due")
    delay = F.when(due.isNotNull(), clip_at_zero(elapsed_days(paid_time, due)))
    return (
        installments.select(
            "loan_id", parse_payment_time(F.col("paid_at")).alias("paid_time"),
            date_at_utc_midnight(F.col("due_date")).alias("_due"),
        )
        .filter(paid_time.isNotNull())
        .groupBy("loan_id")
        .agg(
            F.sum(delay).alias("delay_sum"),
            F.count(delay).alias("delay_n"),
            F.count(F.lit(1)).alias("paid_n"),
            F.count_if(paid_time <= due).alias("ontime_n"),
        )
    )


def ontime_from_summary(summary: DataFrame) -> DataFrame:
    return summary.select("loan_id", (F.col("ontime_n") / F.col("paid_n")).alias("loan_ontime_rate"))


def loan_ontime_rate(installments: DataFrame) -> DataFrame:
    """Per loan: share of paid installments paid by 00:00 UTC of the due date (no grace)."""
    return ontime_from_summary(installment_summary(installments))


def member_repayment_rate(installments: DataFrame, loans: DataFrame, loan_rates: DataFrame | None = None) -> DataFrame:
    """Per member: unweighted mean of its loans' on-time rates."""
    owners = loans.select(F.col("id").alias("loan_id"), "member_id")
    rates = loan_rates if loan_rates is not None else loan_ontime_rate(installments)
    return (
        rates.join(owners, "loan_id", "inner")
        .groupBy("member_id")
        .agg(F.avg("loan_ontime_rate").alias("member_ontime_rate"))
    )


def group_avg_repayment_rate(installments: DataFrame, loans: DataFrame, members: DataFrame,
                             loan_rates: DataFrame | None = None) -> DataFrame:
    """Mean of member means of loan on-time rates, per group (not flattened)."""
    per_member = member_repayment_rate(installments, loans, loan_rates).withColumnRenamed("member_id", "id")
    return (
        members.filter(F.col("group_id").isNotNull()).select("id", "group_id")
        .join(per_member, "id", "inner")
        .groupBy("group_id")
        .agg(F.avg("member_ontime_rate").alias("group_avg_repayment_rate"))
    )


def group_stability_ratio(members: DataFrame) -> DataFrame:
    """Active members over all members per group; null when none is active."""
    active = lower_equals(F.col("status"), "active")
    return (
        members.filter(F.col("group_id").isNotNull())
        .groupBy("group_id")
        .agg((F.nullif(F.count_if(active), F.lit(0)) / F.count(F.lit(1))).alias("group_stability_ratio"))
    )


# ---- equivalent SQL (DuckDB)

_SELECTED_MEETINGS = """(SELECT id FROM (
    SELECT id, row_number() OVER (PARTITION BY group_id ORDER BY meeting_date DESC NULLS FIRST, id DESC) AS rn
    FROM meeting_records) WHERE rn <= 5)"""
LAST5_MEETINGS_ATTENDANCE_SQL = f"""SELECT member_id,
       count(*) FILTER (WHERE present AND meeting_id IN {_SELECTED_MEETINGS}) AS last5_meetings_attendance
FROM attendance_records GROUP BY member_id"""
MAX_CONSECUTIVE_MISSED_SQL = """WITH matched AS (
  SELECT a.id AS attendance_id, a.member_id, a.meeting_id, a.present, m.meeting_date
  FROM attendance_records a JOIN meeting_records m ON m.id = a.meeting_id
),
islands AS (
  SELECT member_id, COALESCE(NOT present, false) AS miss,
         sum(CASE WHEN COALESCE(NOT present, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY member_id ORDER BY meeting_date ASC NULLS LAST, meeting_id, attendance_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM matched
),
runs AS (SELECT member_id, max(n) AS longest FROM
           (SELECT member_id, island, count(*) FILTER (WHERE miss) AS n FROM islands GROUP BY member_id, island)
         GROUP BY member_id)
SELECT m.member_id, COALESCE(r.longest, 0) AS max_consecutive_missed
FROM (SELECT DISTINCT member_id FROM attendance_records) m LEFT JOIN runs r ON r.member_id = m.member_id"""
GROUP_DEFAULT_RATE_SQL = """WITH flags AS (
  SELECT member_id, max(CASE WHEN npa_classification IS DISTINCT FROM 'standard' THEN 1 ELSE 0 END) AS f
  FROM loan_ageing_snapshot GROUP BY member_id
)
SELECT m.group_id, avg(COALESCE(f.f, 0)) AS group_default_rate
FROM members m LEFT JOIN flags f ON f.member_id = m.id WHERE m.group_id IS NOT NULL GROUP BY m.group_id"""
LOAN_ONTIME_RATE_CTE = f"""paid AS (
  SELECT loan_id, due_date, {PAID_TIME_EXPR} AS paid_time FROM loan_installments
),
loan_rates AS (
  SELECT loan_id,
         count(*) FILTER (WHERE paid_time <= timezone('UTC', CAST(due_date AS TIMESTAMP))) / count(*) AS loan_ontime_rate
  FROM paid WHERE paid_time IS NOT NULL GROUP BY loan_id
)"""
LOAN_ONTIME_RATE_SQL = f"WITH {LOAN_ONTIME_RATE_CTE} SELECT * FROM loan_rates"
GROUP_AVG_REPAYMENT_RATE_SQL = f"""WITH {LOAN_ONTIME_RATE_CTE},
member_rates AS (SELECT a.member_id, avg(r.loan_ontime_rate) AS rate
                 FROM loan_rates r JOIN loan_accounts a ON a.id = r.loan_id GROUP BY a.member_id)
SELECT m.group_id, avg(r.rate) AS group_avg_repayment_rate
FROM members m JOIN member_rates r ON r.member_id = m.id WHERE m.group_id IS NOT NULL GROUP BY m.group_id"""
GROUP_STABILITY_RATIO_SQL = """SELECT group_id,
       CASE WHEN count(*) FILTER (WHERE lower(status) = 'active') > 0
            THEN count(*) FILTER (WHERE lower(status) = 'active') / count(*) END AS group_stability_ratio
FROM members WHERE group_id IS NOT NULL GROUP BY group_id"""
