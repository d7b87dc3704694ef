"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str, level: int = 3) -> DataFrame:
    """Write a table and continue from it: later steps neither recompute it nor depend on lost executors.

    ``level`` is that of the compression; higher ones save space in copies of whole texts.
    """
    df.write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", str(level)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
