"""Batch jobs that read the sources and write tables.

Each job reads with the declared schemas, writes its result under a shared
folder (replacing earlier output for the same as-of), and returns the stored
table so callers continue from written data.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from grouplend.functions.payments import PAID_TIME_EXPR, is_unreadable_payment
from grouplend.operators import labels as label_ops
from grouplend.operators import references
from grouplend.operators.labels import FPD_LABEL_SQL
from grouplend.operators.point_in_time import point_in_time_features
from grouplend.plans.feature_matrix import feature_matrix
from grouplend.plans.training import materialise
from grouplend.plans.workspace import as_of_tag, job_path
from grouplend.sources.schemas import SCHEMAS
from grouplend.sources.tables import Tables, write_table

MONTH_FILES = 16  # most files that hold the labels of one month


def fpd_label_job(t: Tables, as_of, grace_days: int = label_ops.DEFAULT_GRACE_DAYS,
                  output_dir: str | None = None) -> DataFrame:
    """Write the FPD labels for ``as_of`` (overwriting that as-of's earlier output)."""
    path = job_path(t.spark, "labels", as_of_tag(as_of), output_dir=output_dir)
    return materialise(t.spark, label_ops.fpd_label(t["loan_installments"], as_of, grace_days), path)


def fpd_feature_matrix_job(t: Tables, as_of, output_dir: str | None = None) -> DataFrame:
    """Write the per-label feature matrix for ``as_of``."""
    path = job_path(t.spark, "feature_matrix", as_of_tag(as_of), output_dir=output_dir)
    return materialise(t.spark, feature_matrix(t, as_of), path)


def load_report(t: Tables, names=None) -> DataFrame:
    """Rows read, distinct rows and repeated rows per source table (schemas enforced on read)."""
    parts = []
    for name in names or SCHEMAS:
        df = t[name]
        stats = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(name).alias("table_name"), "distinct_rows"
        )
        parts.append(stats.join(distinct, "table_name"))
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "table_name", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")
    )


def load_sources(t: Tables, output_dir: str | None = None) -> DataFrame:
    """Read all twelve tables with their declared schemas and write the load report."""
    path = job_path(t.spark, "load_report", output_dir=output_dir)
    return materialise(t.spark, load_report(t).coalesce(1), path)


def unreadable_payments(installments: DataFrame) -> DataFrame:
    """Installment rows whose paid_at text is present but not an ISO date or date-time."""
    return installments.filter(is_unreadable_payment(F.col("paid_at"))).select(
        "id", "loan_id", "installment_number", "paid_at"
    )


def quarantine_unreadable_payments(t: Tables, output_dir: str | None = None) -> DataFrame:
    """Write the unreadable-payment rows to a quarantine table (labels treat them as unpaid)."""
    path = job_path(t.spark, "quarantine", "loan_installments_paid_at", output_dir=output_dir)
    return materialise(t.spark, unreadable_payments(t["loan_installments"]), path)


def orphan_quarantine(t: Tables, output_dir: str | None = None) -> DataFrame:
    """Write the rows that refer to nothing and the report of all references; returns the report."""
    path = job_path(t.spark, "quarantine", "orphans", output_dir=output_dir)
    keys = materialise(t.spark, references.orphan_keys(t), f"{path}/keys")
    write_table(references.orphan_rows(t, keys), f"{path}/rows")
    return materialise(t.spark, references.reference_report(t, keys).coalesce(1), f"{path}/report")


def point_in_time_job(t: Tables, as_of, output_dir: str | None = None) -> DataFrame:
    """Write the features known before disbursal for the labels at ``as_of``."""
    path = job_path(t.spark, "point_in_time", as_of_tag(as_of), output_dir=output_dir)
    return materialise(t.spark, point_in_time_features(t, label_ops.fpd_label(t["loan_installments"], as_of)), path)


# ---------------------------------------------------------------- upsert


_LOG_SCHEMA = "version bigint, as_of string, month int, batch string, rows bigint, digest decimal(38,0)"


def _month() -> Column:
    return (F.year("due_date") * 100 + F.month("due_date")).alias("month")


def _month_digests(labels: DataFrame) -> DataFrame:
    """Rows and an order-free checksum of the labels of each due month."""
    digest = F.sum(F.xxhash64(*label_ops.LABEL_COLUMNS).cast("decimal(20,0)")).cast("decimal(38,0)")
    return labels.groupBy(_month()).agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest"))


def _current_months(spark: SparkSession, table_path: str) -> list[Row]:
    """The last committed state of each month; the log has one row for each month that a run replaced."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{table_path}/_commits")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return log.groupBy("month").agg(F.max_by(F.struct(*log.columns), "version").alias("last")).select("last.*").collect()


def current_label_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The committed rows of an upserted label table, or None before its first run."""
    months = _current_months(spark, table_path)
    if not months:
        return None
    folders = [f"{table_path}/labels/{m['batch']}/month={m['month']}" for m in months if m["rows"]]
    if not folders:
        return spark.createDataFrame([], label_ops.LABEL_SCHEMA)
    return spark.read.schema(label_ops.LABEL_SCHEMA).parquet(*folders)


def fpd_label_upsert(t: Tables, as_of, table_path: str | None = None, output_dir: str | None = None,
                     grace_days: int = label_ops.DEFAULT_GRACE_DAYS) -> DataFrame:
    """Merge the labels at ``as_of`` into a label table that is kept by due month.

    Only months whose labels changed are written: new labels join their month,
    changed ones are replaced by installment id, and those no longer due leave.
    Changes show in a checksum of each month, so stored labels aren't read.

    A run writes its months to a folder of its own and then commits them all
    with one file of the log.  Readers see only committed months, so a run
    stopped midway leaves the table as it was and can simply be repeated.
    """
    spark = t.spark
    table_path = table_path or job_path(spark, "label_table", output_dir=output_dir)
    known = {m["month"]: m for m in _current_months(spark, table_path)}
    incoming = label_ops.fpd_label(t["loan_installments"], as_of, grace_days)
    found = {m["month"]: (m["rows"], m["digest"]) for m in _month_digests(incoming).collect()}
    changed = [m for m, state in found.items() if m not in known or (known[m]["rows"], known[m]["digest"]) != state]
    emptied = [m for m, last in known.items() if last["rows"] and m not in found]
    if changed or emptied:
        version, batch = 1 + max((m["version"] for m in known.values()), default=0), uuid.uuid4().hex
        path = f"{table_path}/labels/{batch}"
        written = []
        if changed:
            rows = incoming.withColumn("month", _month()).filter(F.col("month").isin(changed))
            write_table(rows.repartition("month", F.pmod("installment_id", F.lit(MONTH_FILES))), path, partition_by=["month"])
            # The log describes what was stored, even if a source changed since it was compared.
            written = _month_digests(spark.read.parquet(path)).collect()
        entries = [(version, as_of_tag(as_of), m["month"], batch, m["rows"], m["digest"]) for m in written]
        entries += [(version, as_of_tag(as_of), m, batch, 0, None) for m in emptied]
        spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_path}/_commits")
    stored = current_label_table(spark, table_path)
    return spark.createDataFrame([], label_ops.LABEL_SCHEMA) if stored is None else stored


# ---- equivalent SQL (DuckDB)

FPD_LABEL_JOB_SQL = FPD_LABEL_SQL
QUARANTINE_UNREADABLE_PAYMENTS_SQL = f"""SELECT id, loan_id, installment_number, paid_at FROM loan_installments
WHERE paid_at IS NOT NULL AND length(trim(paid_at)) > 0 AND ({PAID_TIME_EXPR}) IS NULL"""
LOAD_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
    f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows"
    for name in SCHEMAS
)
FPD_LABEL_UPSERT_SQL = FPD_LABEL_SQL
STREAMING_FPD_LABELS_SQL = FPD_LABEL_SQL
STREAMING_MEMBER_SAVINGS_TOTALS_SQL = """SELECT a.member_id, count(*) AS txn_count,
       COALESCE(sum(t.sav_cr), 0.0) AS total_credit, COALESCE(sum(t.sav_dr), 0.0) AS total_debit,
       max(t.fin_st_dt) AS last_txn_date
FROM (SELECT DISTINCT * FROM savings_transactions) t JOIN savings_accounts a ON a.id = t.savings_account_id
GROUP BY a.member_id"""
