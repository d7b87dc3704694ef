"""Rows that refer to a row which does not exist.

An inner join drops such rows without a word.  Each reference is checked by its
distinct values, counted before any join, so a value that many rows share costs
no more than others; whole rows are read again only for the values that fail.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Reference(NamedTuple):
    """``column`` of ``table`` holds ids of ``parent``."""

    table: str
    column: str
    parent: str


REFERENCES = [
    Reference("loan_accounts", "member_id", "members"),
    Reference("savings_accounts", "member_id", "members"),
    Reference("attendance_records", "member_id", "members"),
    Reference("kyc_submissions", "member_id", "members"),
    Reference("loan_ageing_snapshot", "member_id", "members"),
    Reference("penalty_applied", "member_id", "members"),
    Reference("loan_guarantors", "guarantor_member_id", "members"),
    Reference("guarantor_exposure_snapshots", "guarantor_member_id", "members"),
    Reference("loan_installments", "loan_id", "loan_accounts"),
    Reference("loan_guarantors", "loan_account_id", "loan_accounts"),
    Reference("loan_ageing_snapshot", "loan_account_id", "loan_accounts"),
    Reference("loan_accounts", "branch_id", "branches"),
    Reference("loan_ageing_snapshot", "branch_id", "branches"),
    Reference("loan_accounts", "loan_product_id", "loan_products"),
    Reference("savings_transactions", "savings_account_id", "savings_accounts"),
    Reference("attendance_records", "meeting_id", "meeting_records"),
]


def _named(ref: Reference) -> list[F.Column]:
    return [F.lit(ref.table).alias("table_name"), F.lit(ref.column).alias("column_name"), F.lit(ref.parent).alias("parent_table")]


def orphan_keys(tables: Mapping[str, DataFrame], references: list[Reference] = REFERENCES) -> DataFrame:
    """Each value that is no id of its parent table, with the number of rows that hold it."""
    parts = []
    for ref in references:
        keys = tables[ref.table].filter(F.col(ref.column).isNotNull()).groupBy(F.col(ref.column).alias("key")).agg(
            F.count(F.lit(1)).alias("orphan_rows"))
        parents = tables[ref.parent].select(F.col("id").alias("key"))
        parts.append(keys.join(parents, "key", "left_anti").select(*_named(ref), "key", "orphan_rows"))
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(tables: Mapping[str, DataFrame], keys: DataFrame, references: list[Reference] = REFERENCES) -> DataFrame:
    """The rows that hold one of ``keys`` as JSON, each with the reference it breaks."""
    parts = []
    for ref in references:
        bad = keys.filter((F.col("table_name") == ref.table) & (F.col("column_name") == ref.column)).select(
            F.col("key").alias(ref.column))
        rows = tables[ref.table].join(bad, ref.column, "left_semi")
        parts.append(rows.select(*_named(ref), F.col(ref.column).alias("key"), F.to_json(F.struct("*")).alias("row")))
    return reduce(DataFrame.unionByName, parts)


def reference_report(tables: Mapping[str, DataFrame], keys: DataFrame, references: list[Reference] = REFERENCES) -> DataFrame:
    """One row per reference: rows, rows without a value, and rows and values that point to nothing."""
    parts = []
    for table in dict.fromkeys(ref.table for ref in references):
        mine = [ref for ref in references if ref.table == table]
        counts = tables[table].agg(F.count(F.lit(1)).alias("rows"), *[F.count(ref.column).alias(ref.column) for ref in mine])
        cells = [F.struct(*_named(ref), (F.col("rows") - F.col(ref.column)).alias("null_rows")) for ref in mine]
        parts.append(counts.select("rows", F.explode(F.array(*cells)).alias("r")).select("r.*", "rows"))
    broken = keys.groupBy("table_name", "column_name").agg(
        F.sum("orphan_rows").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys"))
    return reduce(DataFrame.unionByName, parts).join(broken, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "parent_table", "rows", "null_rows",
        F.coalesce("orphan_rows", F.lit(0)).alias("orphan_rows"), F.coalesce("orphan_keys", F.lit(0)).alias("orphan_keys"))


# ---- equivalent SQL (DuckDB)

ORPHAN_QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, '{r.parent}' AS parent_table, count(*) AS rows,
       count(*) FILTER (WHERE {r.column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {r.column} NOT IN (SELECT id FROM {r.parent})) AS orphan_rows,
       count(DISTINCT {r.column}) FILTER (WHERE {r.column} NOT IN (SELECT id FROM {r.parent})) AS orphan_keys
FROM {r.table}""" for r in REFERENCES)
