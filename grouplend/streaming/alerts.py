"""Alerts for installments whose grace period ended unpaid, from installment rows read as a stream.

Whether an installment is late shows in its own row; when that becomes true
depends on the clock.  So there are two steps.  The stream picks out rows that are or will
be late and stores them by month of their deadline; its checkpoint makes sure that each row gets there
once.  ``raise_alerts`` then raises what has fallen due by a given time and was not raised before.  It
may run after each batch or by schedule, also when no rows arrived.  One that was cut off
leaves some alerts out, which the next raises; none is raised twice.  The order in which rows
arrive makes no difference, and no state has to be kept in memory until a deadline passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouplend.functions.expressions import AS_OF_SQL_LITERAL, as_of_literal, date_at_utc_midnight, utc_midnight_sql
from grouplend.functions.payments import PAID_TIME_EXPR, parse_payment_time
from grouplend.operators.labels import DEFAULT_GRACE_DAYS
from grouplend.streaming.sources import table_stream

_LATE = "installment_id bigint, loan_id bigint, installment_number int, alert_time timestamp, total_due double, paid_time timestamp, due_month date"


def late_installments(installments: DataFrame, grace_days: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """Installments of any number that aren't paid by their deadline, whether it has passed or not (batch or stream)."""
    rows = installments.filter("due_date is not null").select(
        F.col("id").alias("installment_id"), "loan_id", "installment_number", date_at_utc_midnight(F.date_add("due_date", grace_days)).alias("alert_time"),
        "total_due", parse_payment_time(F.col("paid_at")).alias("paid_time"), F.trunc("due_date", "month").alias("due_month"))
    return rows.filter(F.col("paid_time").isNull() | (F.col("paid_time") > F.col("alert_time")))


def start_late_stream(spark: SparkSession, source_dir: str, folder: str, grace_days: int = DEFAULT_GRACE_DAYS, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Start storing late installments under ``folder``; returns the ``StreamingQuery``."""
    late = late_installments(table_stream(spark, source_dir, "loan_installments", max_files_per_trigger), grace_days)
    writer = late.writeStream.format("parquet").partitionBy("due_month").option("path", f"{folder}/late").option(
        "checkpointLocation", f"{folder}/checkpoint").outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def _raised(spark: SparkSession, folder: str) -> DataFrame:
    spark.createDataFrame([], _LATE).write.mode("append").parquet(f"{folder}/alerts")  # so that the table exists
    return spark.read.schema(_LATE).parquet(f"{folder}/alerts")


def raise_alerts(spark: SparkSession, folder: str, now) -> DataFrame:
    """Add the alerts that have fallen due before ``now`` and aren't in the table yet; returns the whole table."""
    late = spark.read.schema(_LATE).parquet(f"{folder}/late").filter(F.col("alert_time") < as_of_literal(now))
    new = late.join(_raised(spark, folder).select("installment_id"), "installment_id", "left_anti").dropDuplicates(["installment_id"])
    new.select(*[c.split()[0] for c in _LATE.split(", ")]).write.mode("append").parquet(f"{folder}/alerts")
    return _raised(spark, folder)


def alert_report(alerts: DataFrame, loans: DataFrame, now) -> DataFrame:
    """Alerts with their loan's member, and when the installment was settled, as far as known before ``now``."""
    members = loans.select(F.col("id").alias("loan_id"), "member_id")
    settled = F.when(F.col("paid_time") < as_of_literal(now), F.col("paid_time")).alias("settled_at")
    return alerts.join(members, "loan_id", "left").select(
        "installment_id", "loan_id", "member_id", "installment_number", "alert_time", "total_due", settled)


def missed_payment_alerts(spark: SparkSession, source_dir: str, loans: DataFrame, folder: str, now, grace_days: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """Take in all rows that have arrived, raise what is due, and report every alert so far."""
    start_late_stream(spark, source_dir, folder, grace_days).awaitTermination()
    return alert_report(raise_alerts(spark, folder, now), loans, now)


# ---- equivalent SQL (DuckDB, as-of 2025-09-01 00:00 UTC, grace 5 days)

MISSED_PAYMENT_ALERTS_SQL = f"""WITH due AS (
  SELECT *, {utc_midnight_sql('due_date')} + INTERVAL 5 DAY AS alert_time, {PAID_TIME_EXPR} AS paid_time
  FROM loan_installments
)
SELECT d.id AS installment_id, loan_id, member_id, installment_number, alert_time, total_due,
       CASE WHEN paid_time < {AS_OF_SQL_LITERAL} THEN paid_time END AS settled_at
FROM due d LEFT JOIN loan_accounts a ON a.id = d.loan_id
WHERE alert_time < {AS_OF_SQL_LITERAL} AND (paid_time IS NULL OR paid_time > alert_time)"""
