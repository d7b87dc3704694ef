"""Per-member savings totals maintained from the ledger read as a stream.

Resent copies are dropped with streaming deduplication on the transaction
id (state kept in the checkpoint, so a restart neither loses nor double
counts a row).  The stream totals each account; accounts are matched to their
members when a batch is published, from the accounts known by then, so an
account added later brings its earlier transactions along, and a pooled
account with many rows is one row by the time it is joined.  Late postings
still count: the aggregate is not windowed and no watermark drops rows.

Deduplication state grows with the number of distinct transaction ids; for
very long-running streams, configure the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state lives on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouplend.streaming.sources import table_stream

TOTALS_SCHEMA = "member_id bigint, txn_count bigint, total_credit double, total_debit double, last_txn_date date"


def ledger_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, source_dir, "savings_transactions", max_files_per_trigger)


def account_totals(ledger: DataFrame) -> DataFrame:
    """Distinct transactions totalled by account (batch or stream)."""
    return ledger.dropDuplicates(["id"]).groupBy("savings_account_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("sav_cr").alias("total_credit"),
        F.sum("sav_dr").alias("total_debit"), F.max("fin_st_dt").alias("last_txn_date"))


def member_totals(totals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account totals added up for each member."""
    owners = accounts.select(F.col("id").alias("savings_account_id"), "member_id")
    return totals.join(owners, "savings_account_id").groupBy("member_id").agg(
        F.sum("txn_count").alias("txn_count"),
        F.coalesce(F.sum("total_credit"), F.lit(0.0)).alias("total_credit"),
        F.coalesce(F.sum("total_debit"), F.lit(0.0)).alias("total_debit"),
        F.max("last_txn_date").alias("last_txn_date"))


def start_totals_stream(spark: SparkSession, source_dir: str, accounts: Callable[[], DataFrame], output_path: str,
                        checkpoint_path: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the running-totals query; each trigger rewrites the complete totals table.

    ``accounts`` gives the accounts table as it stands when a batch is published.
    """
    totals = account_totals(ledger_stream(spark, source_dir, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        member_totals(batch, accounts()).write.mode("overwrite").parquet(output_path)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_member_savings_totals(spark: SparkSession, source_dir: str, accounts: Callable[[], DataFrame], output_path: str,
                                    checkpoint_path: str) -> DataFrame:
    """Consume everything available, then return the published totals."""
    query = start_totals_stream(spark, source_dir, accounts, output_path, checkpoint_path)
    query.awaitTermination()
    try:
        return spark.read.schema(TOTALS_SCHEMA).parquet(output_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], TOTALS_SCHEMA)
        raise
