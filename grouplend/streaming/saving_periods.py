"""Each member's periods of steady saving, from the savings ledger read as a stream.

A deposit may be posted late, and one that falls between two periods can join
them.  So the stream itself only takes deposits in: it appends them to a table,
and its checkpoint makes sure that each file's rows get there once, also across
stops.  ``saving_periods`` then cuts everything stored so far into periods.  It
may run after each batch or by schedule; the order in which rows arrived makes no
difference, and no state has to be kept in memory.

Deposits are first added up by account and day, so a pooled account with a large share
of the ledger is a few thousand rows by the time it meets its member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouplend.streaming.savings_totals import ledger_stream

GAP_DAYS = 60
_DEPOSITS = "id bigint, savings_account_id bigint, fin_st_dt date, sav_cr double"


def start_deposit_stream(spark: SparkSession, source_dir: str, folder: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Start storing deposits under ``folder``; returns the ``StreamingQuery``."""
    ledger = ledger_stream(spark, source_dir, max_files_per_trigger)
    deposits = ledger.filter("sav_cr > 0 and fin_st_dt is not null").select("id", "savings_account_id", "fin_st_dt", "sav_cr")
    writer = deposits.writeStream.format("parquet").option("path", f"{folder}/deposits").option(
        "checkpointLocation", f"{folder}/checkpoint").outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def saving_periods(deposits: DataFrame, accounts: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """One row for each member and period; more than ``gap_days`` days without a deposit end a period.

    Resent transactions (equal ids) count once.  Deposits on unknown accounts are left out until the account is known.
    """
    daily = deposits.dropDuplicates(["id"]).groupBy("savings_account_id", "fin_st_dt").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sav_cr").alias("total"))
    owners = accounts.filter("member_id is not null").select(F.col("id").alias("savings_account_id"), "member_id").distinct()
    # Half a day more than the gap, in hours, so that neither the boundary nor a clock change decides.
    midnight = F.timestamp_seconds(F.unix_date("fin_st_dt").cast("bigint") * 86_400)
    period = F.session_window(midnight, f"{24 * gap_days + 12} hours").alias("period")
    return daily.join(owners, "savings_account_id").groupBy("member_id", period).agg(
        F.min("fin_st_dt").alias("start_date"), F.max("fin_st_dt").alias("end_date"),
        F.sum("n").alias("deposit_count"), F.sum("total").alias("deposit_total")).drop("period")


def savings_activity_sessions(spark: SparkSession, source_dir: str, accounts: DataFrame, folder: str, gap_days: int = GAP_DAYS) -> DataFrame:
    """Take in all deposits that have arrived and return every period so far."""
    start_deposit_stream(spark, source_dir, folder).awaitTermination()
    return saving_periods(spark.read.schema(_DEPOSITS).parquet(f"{folder}/deposits"), accounts, gap_days)


# ---- equivalent SQL (DuckDB, gap of 60 days)

SAVINGS_ACTIVITY_SESSIONS_SQL = """WITH deposits AS (
  SELECT DISTINCT ON (id) id, savings_account_id, fin_st_dt, sav_cr FROM savings_transactions WHERE sav_cr > 0 AND fin_st_dt IS NOT NULL
), owned AS (
  SELECT member_id, fin_st_dt, sav_cr, lag(fin_st_dt) OVER (PARTITION BY member_id ORDER BY fin_st_dt) AS earlier
  FROM deposits JOIN (SELECT DISTINCT id AS account, member_id FROM savings_accounts WHERE member_id IS NOT NULL) ON account = savings_account_id
), numbered AS (
  SELECT *, count(*) FILTER (earlier IS NULL OR fin_st_dt - earlier > 60)
            OVER (PARTITION BY member_id ORDER BY fin_st_dt RANGE UNBOUNDED PRECEDING) AS period
  FROM owned
)
SELECT member_id, min(fin_st_dt) AS start_date, max(fin_st_dt) AS end_date, count(*) AS deposit_count, sum(sav_cr) AS deposit_total
FROM numbered GROUP BY member_id, period"""
