"""Streaming reads of source tables stored as Parquet folders or single files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grouplend.sources.schemas import SCHEMAS
from grouplend.sources.tables import conform


def table_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream with its declared schema.

    A table kept as a folder is watched as a folder; a table kept as one
    file is watched through its parent folder, filtered to that file name.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    stored = spark.read.parquet(path)
    conform(stored, SCHEMAS[name], name)  # the stream below would read a missing column as nulls
    files = stored.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        raw = reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))
    else:
        raw = reader.parquet(path)
    return conform(raw, SCHEMAS[name], name)
