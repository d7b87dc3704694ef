"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept, as a DataFrame with
the columns of ``documents``, and applies its decisions: rejected documents go,
shared lines go, one document of each near-duplicate group stays, secrets are
masked, and the rest is packed.  Between stages the documents are written as
Parquet and read again, so no stage repeats an earlier one's work.

Decisions are about rows, not ids: rows that share a doc_id or have none are
judged each by its own text.  Only the count of documents that hold a line takes
rows with one doc_id as one document, so that repeated rows don't make a line common.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouplend.llm.line_dedup import dedup_lines
from grouplend.llm.near_duplicates import Settings, near_duplicates
from grouplend.llm.packing import pack_documents
from grouplend.llm.quality_rules import judge, measure
from grouplend.llm.secret_scan import mask_secrets
from grouplend.llm.storage import run_folder, stored

USED = ["doc_id", "text", "lang"]  # what the stages read of a document
# One document stays of those that are 80 percent alike; 39 bands miss a pair at that limit with a probability of 2e-7.
NEAR_COPIES = Settings(similarity_percent=80, bands=39)


def _numbered(docs: DataFrame, folder: str) -> DataFrame:
    """row (a number), doc_id, text, lang and ``others``, the remaining columns in one, so that no name can clash.

    The rows are stored, so every read finds the same numbers.
    """
    others = F.struct(F.lit(True), *[F.col(f"`{c}`").alias(f"column_{i}") for i, c in enumerate(docs.columns) if c not in USED])
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), *USED, others.alias("others")), f"{folder}/rows", level=6)


def _like(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The columns of ``docs`` from numbered rows, with ``n_chars`` counted anew."""
    columns = [F.col(c) if c in USED else F.col(f"others.column_{i}").alias(c) for i, c in enumerate(docs.columns)]
    return _counted(docs, rows.select(*columns))


def _counted(docs: DataFrame, changed: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    folder = run_folder(spark, "quality")
    rows = _numbered(docs, folder)
    measures = stored(measure(rows.select(F.col("row").alias("doc_id"), "text", "lang")), f"{folder}/measures")
    rejected = judge(measures).filter("not kept").select(F.col("doc_id").alias("row"))
    return _like(docs, rows.join(rejected, "row", "left_anti"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    folder = run_folder(spark, "lines")
    rows = _numbered(docs, folder).withColumnRenamed("doc_id", "own_id")
    rows = rows.withColumn("doc_id", F.coalesce(F.col("own_id").cast("long"), -1 - F.col("row")))
    return _like(docs, dedup_lines(rows, folder).drop("doc_id").withColumnRenamed("own_id", "doc_id"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group, the row with the smallest doc_id stays."""
    folder = run_folder(spark, "near-duplicates")
    rows = _numbered(docs, folder)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), folder, NEAR_COPIES)
    ids = rows.select("row", F.col("doc_id").isNull().alias("no_id"), "doc_id")
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
    kept = members.groupBy("component_id").agg(F.min(F.struct("no_id", "doc_id", "row")).alias("first")).select("first.row")
    return _like(docs, rows.join(kept, "row", "left_semi"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _counted(docs, mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(docs, ranks, run_folder(spark, "packing"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the packed pieces."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
