"""Where jobs write their tables, models and checkpoints.

Outputs go under a shared folder: the session's ``spark.checkpoint.dir``
(which a cluster points at shared storage) unless the caller names one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """The folder under which jobs write, named by the caller or the session."""
    if output_dir:
        return output_dir.rstrip("/")
    configured = spark.conf.get(CONF_KEY, None)
    if not configured:
        raise RuntimeError(f"set {CONF_KEY} to a folder that all executors share, or pass output_dir")
    return configured.rstrip("/")


def job_path(spark: SparkSession, *parts: str, output_dir: str | None = None) -> str:
    return "/".join([shared_root(spark, output_dir), "grouplend", *parts])


def as_of_tag(as_of) -> str:
    from grouplend.functions.expressions import to_utc_datetime

    return to_utc_datetime(as_of).strftime("%Y%m%dT%H%M%SZ")
