"""Labelling first installments continuously from a stream of installment rows.

The label is a pure function of one installment row and the fixed as-of
time, so the streaming query is stateless: each micro-batch filters first
installments, labels them and appends to a Parquet sink.  The file sink and
the checkpoint together make the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grouplend.operators import labels as label_ops
from grouplend.streaming.sources import table_stream


def installment_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, source_dir, "loan_installments", max_files_per_trigger)


def start_label_stream(spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str, as_of,
                       grace_days: int = label_ops.DEFAULT_GRACE_DAYS, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Start the labelling query; returns the ``StreamingQuery``."""
    labelled = label_ops.fpd_label(installment_stream(spark, source_dir, max_files_per_trigger), as_of, grace_days)
    writer = (
        labelled.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_fpd_labels(spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str, as_of,
                         grace_days: int = label_ops.DEFAULT_GRACE_DAYS) -> DataFrame:
    """Consume everything available, then return the labels written so far."""
    query = start_label_stream(spark, source_dir, output_path, checkpoint_path, as_of, grace_days)
    query.awaitTermination()
    return spark.read.schema(label_schema()).parquet(output_path)


def label_schema():
    from pyspark.sql import types as T

    return T.StructType([
        T.StructField("installment_id", T.LongType()), T.StructField("loan_id", T.LongType()),
        T.StructField("due_date", T.DateType()), T.StructField("paid_time", T.TimestampType()),
        T.StructField("fpd_deadline", T.TimestampType()), T.StructField("fpd", T.IntegerType()),
    ])
