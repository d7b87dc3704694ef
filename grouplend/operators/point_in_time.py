"""Loan features that use only what was known before the loan was disbursed.

A borrower's payments, deposits, penalties, meetings and identity checks are
events with a time.  Each event is credited to the borrower's first labelled
disbursal after it, so it is summed before any shuffle of events by time; running
totals over the borrower's few disbursals then give "everything before".
Default rates of groups and branches are running totals over days, since
deadlines fall on midnight; a branch with very many loans still has one row a day.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouplend.functions.expressions import DAY_MICROS, date_at_utc_midnight, floor_div, safe_ratio
from grouplend.functions.payments import PAID_TIME_EXPR, parse_payment_time
from grouplend.operators.history import OVERDUE_BUCKETS
from grouplend.operators.labels import LABELS_CTE

POINT_IN_TIME_COLUMNS = ["due_count", "ontime_share", "max_overdue", "deposits", "penalties", "attendance_share",
                         "kyc_status", "group_fpd_rate", "branch_fpd_rate"]


def _events(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """What happened to each borrower (member_id) and when it was known (at)."""
    loans = tables["loan_accounts"].filter(F.col("disbursed_at").isNotNull()).select(
        F.col("id").alias("loan_id"), "member_id", "disbursed_at")
    due = date_at_utc_midnight(F.col("due_date"))
    installments = tables["loan_installments"].filter(F.col("due_date").isNotNull()).select(
        "loan_id", due.alias("due"), F.coalesce(parse_payment_time(F.col("paid_at")) <= due, F.lit(False)).alias("ontime"))
    overdue = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in OVERDUE_BUCKETS])
    ageing = tables["loan_ageing_snapshot"].select(
        F.col("loan_account_id").alias("loan_id"), date_at_utc_midnight(F.col("snapshot_date")).alias("seen"),
        overdue.alias("overdue"))
    accounts = tables["savings_accounts"].select(F.col("id").alias("savings_account_id"), "member_id")
    ledger = tables["savings_transactions"].select("id", "savings_account_id", "created_at", "sav_cr").dropDuplicates(["id"])
    # An installment or snapshot of an earlier loan counts once that loan and the date itself are both past.
    return [
        installments.join(loans, "loan_id").select(
            "member_id", F.greatest("disbursed_at", "due").alias("at"), F.lit(1).alias("due"), F.col("ontime").cast("int").alias("ontime")),
        ageing.join(loans, "loan_id").select("member_id", F.greatest("disbursed_at", "seen").alias("at"), "overdue"),
        ledger.join(accounts, "savings_account_id").select("member_id", F.col("created_at").alias("at"), F.col("sav_cr").alias("deposit")),
        tables["penalty_applied"].select("member_id", F.col("created_at").alias("at"), F.lit(1).alias("penalty")),
        tables["attendance_records"].filter(F.col("present").isNotNull()).select(
            "member_id", F.col("marked_at").alias("at"), F.lit(1).alias("meeting"), F.col("present").cast("int").alias("attended")),
        tables["kyc_submissions"].filter(F.col("reviewed_at").isNotNull()).select(
            "member_id", F.col("reviewed_at").alias("at"), F.struct("reviewed_at", "id", "status").alias("review")),
    ]


_SUMS = ["due", "ontime", "deposit", "penalty", "meeting", "attended"]
_LATEST = ["overdue", "review"]


def _before_disbursal(tables: Mapping[str, DataFrame], spine: DataFrame) -> DataFrame:
    """Totals of a borrower's events before each labelled disbursal (member_id, disbursed_at)."""
    moments = spine.select("member_id", "disbursed_at").distinct()
    times = moments.groupBy("member_id").agg(F.collect_list("disbursed_at").alias("_times"))
    parts = [moments]
    for events in _events(tables):
        first_after = F.array_min(F.filter("_times", lambda t: t > F.col("at")))
        found = events.join(times, "member_id").withColumn("disbursed_at", first_after).filter(F.col("disbursed_at").isNotNull())
        values = [F.sum(c).alias(c) for c in _SUMS if c in events.columns] + [F.max(c).alias(c) for c in _LATEST if c in events.columns]
        parts.append(found.groupBy("member_id", "disbursed_at").agg(*values))
    each = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("member_id", "disbursed_at").agg(
        *[F.sum(c).alias(c) for c in _SUMS], *[F.max(c).alias(c) for c in _LATEST])
    so_far = Window.partitionBy("member_id").orderBy("disbursed_at").rowsBetween(Window.unboundedPreceding, 0)
    return each.select("member_id", "disbursed_at", *[F.sum(c).over(so_far).alias(c) for c in _SUMS],
                       *[F.max(c).over(so_far).alias(c) for c in _LATEST])


def _day(time: F.Column) -> F.Column:
    """Number of the last midnight strictly before an instant."""
    return floor_div(F.unix_micros(time) - 1, DAY_MICROS)


def _rate_before(labelled: DataFrame, spine: DataFrame, key: str, name: str) -> DataFrame:
    """Default rate by ``key`` of the labels whose deadline lies before each ``_day`` of ``spine``."""
    deadline = floor_div(F.unix_micros("fpd_deadline"), DAY_MICROS).alias("_day")
    ended = labelled.filter(F.col(key).isNotNull()).groupBy(key, deadline).agg(
        F.sum("fpd").alias("_bad"), F.count("fpd").alias("_all"))
    asked = spine.filter(F.col(key).isNotNull()).select(key, "_day").distinct()
    days = ended.unionByName(asked, allowMissingColumns=True).groupBy(key, "_day").agg(
        F.sum("_bad").alias("_bad"), F.sum("_all").alias("_all"))
    so_far = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(key, "_day", safe_ratio(F.sum("_bad").over(so_far).cast("double"), F.sum("_all").over(so_far)).alias(name))


def point_in_time_features(tables: Mapping[str, DataFrame], labels: DataFrame) -> DataFrame:
    """One row per label whose loan has been disbursed, with its label's times and the features.

    Counts, deposits and the largest overdue amount are 0 where nothing is
    known; shares, rates and the identity-check status are null.
    """
    loans = tables["loan_accounts"].select(F.col("id").alias("loan_id"), "member_id", "branch_id", "disbursed_at")
    groups = tables["members"].select(F.col("id").alias("member_id"), "group_id")
    labelled = labels.select("installment_id", "loan_id", "fpd", "fpd_deadline").join(loans, "loan_id").join(groups, "member_id", "left")
    spine = labelled.filter(F.col("disbursed_at").isNotNull()).withColumn("_day", _day(F.col("disbursed_at")))
    rows = (
        spine.join(_before_disbursal(tables, spine), ["member_id", "disbursed_at"], "left")
        .join(_rate_before(labelled, spine, "group_id", "group_fpd_rate"), ["group_id", "_day"], "left")
        .join(_rate_before(labelled, spine, "branch_id", "branch_fpd_rate"), ["branch_id", "_day"], "left")
    )
    return rows.select(
        "installment_id", "fpd", "disbursed_at", "fpd_deadline",
        F.coalesce("due", F.lit(0)).alias("due_count"),
        safe_ratio(F.col("ontime").cast("double"), F.col("due")).alias("ontime_share"),
        F.coalesce("overdue", F.lit(0.0)).alias("max_overdue"),
        F.coalesce("deposit", F.lit(0.0)).alias("deposits"),
        F.coalesce("penalty", F.lit(0)).alias("penalties"),
        safe_ratio(F.col("attended").cast("double"), F.col("meeting")).alias("attendance_share"),
        F.col("review.status").alias("kyc_status"), "group_fpd_rate", "branch_fpd_rate",
    )


# ---- equivalent SQL (DuckDB, as-of 2025-09-01 00:00 UTC, grace 5 days)

_OVERDUE_SQL = " + ".join(f"COALESCE(g.{c}, 0.0)" for c in OVERDUE_BUCKETS)
POINT_IN_TIME_FEATURES_SQL = f"""WITH {LABELS_CTE},
known AS (
  SELECT l.installment_id, l.fpd, l.fpd_deadline, a.member_id, a.branch_id, a.disbursed_at AS t, m.group_id
  FROM labels l JOIN loan_accounts a ON a.id = l.loan_id LEFT JOIN members m ON m.id = a.member_id
),
spine AS (SELECT * FROM known WHERE t IS NOT NULL),
paid AS (
  SELECT a.member_id, a.disbursed_at, timezone('UTC', CAST(i.due_date AS TIMESTAMP)) AS due, i.paid_time
  FROM (SELECT *, {PAID_TIME_EXPR} AS paid_time FROM loan_installments) i JOIN loan_accounts a ON a.id = i.loan_id
),
due AS (
  SELECT s.installment_id, count(*) AS n, count(*) FILTER (WHERE p.paid_time <= p.due) AS ontime
  FROM spine s JOIN paid p ON p.member_id = s.member_id AND p.disbursed_at < s.t AND p.due < s.t GROUP BY 1
),
aged AS (
  SELECT s.installment_id, max({_OVERDUE_SQL}) AS most
  FROM spine s JOIN loan_accounts a ON a.member_id = s.member_id AND a.disbursed_at < s.t
  JOIN loan_ageing_snapshot g ON g.loan_account_id = a.id AND timezone('UTC', CAST(g.snapshot_date AS TIMESTAMP)) < s.t
  GROUP BY 1
),
saved AS (
  SELECT s.installment_id, sum(x.sav_cr) AS total
  FROM spine s JOIN savings_accounts c ON c.member_id = s.member_id
  JOIN (SELECT DISTINCT id, savings_account_id, created_at, sav_cr FROM savings_transactions) x
    ON x.savings_account_id = c.id AND x.created_at < s.t
  GROUP BY 1
),
fined AS (
  SELECT s.installment_id, count(*) AS n FROM spine s JOIN penalty_applied p ON p.member_id = s.member_id AND p.created_at < s.t
  GROUP BY 1
),
met AS (
  SELECT s.installment_id, avg(CAST(r.present AS INT)) AS share
  FROM spine s JOIN attendance_records r ON r.member_id = s.member_id AND r.marked_at < s.t GROUP BY 1
),
checked AS (
  SELECT s.installment_id, k.status FROM spine s JOIN kyc_submissions k ON k.member_id = s.member_id AND k.reviewed_at < s.t
  QUALIFY row_number() OVER (PARTITION BY s.installment_id ORDER BY k.reviewed_at DESC, k.id DESC) = 1
),
of_group AS (
  SELECT s.installment_id, avg(k.fpd) AS rate FROM spine s JOIN known k ON k.group_id = s.group_id AND k.fpd_deadline < s.t GROUP BY 1
),
of_branch AS (
  SELECT s.installment_id, avg(k.fpd) AS rate FROM spine s JOIN known k ON k.branch_id = s.branch_id AND k.fpd_deadline < s.t GROUP BY 1
)
SELECT s.installment_id, s.fpd, COALESCE(due.n, 0) AS due_count, due.ontime / due.n AS ontime_share,
       COALESCE(aged.most, 0.0) AS max_overdue, COALESCE(saved.total, 0.0) AS deposits, COALESCE(fined.n, 0) AS penalties,
       met.share AS attendance_share, checked.status AS kyc_status, of_group.rate AS group_fpd_rate, of_branch.rate AS branch_fpd_rate
FROM spine s LEFT JOIN due USING (installment_id) LEFT JOIN aged USING (installment_id) LEFT JOIN saved USING (installment_id)
LEFT JOIN fined USING (installment_id) LEFT JOIN met USING (installment_id) LEFT JOIN checked USING (installment_id)
LEFT JOIN of_group USING (installment_id) LEFT JOIN of_branch USING (installment_id)"""
