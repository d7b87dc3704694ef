"""Guarantor exposure features, attached per loan by the loan's own id.

Each guarantor's latest known exposure is reduced to one row per guarantor
first (one aggregate over the monthly snapshots), then joined to the
guarantee rows and aggregated per loan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouplend.functions.expressions import latest_non_null

EXPOSURE_COLUMNS = [
    "active_guarantee_count", "borrowers_overdue_count", "circular_guarantee_flag",
    "guarantor_burden_tier", "contingent_principal",
]

# Burden tier scores, keyed by the upper-cased tier text.
BURDEN_TIER_SCORES = {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "VERY_HIGH": 4}


def latest_guarantor_exposure(snapshots: DataFrame) -> DataFrame:
    """Per guarantor, each exposure column's latest non-null value.

    Snapshots are ordered by date with undated rows after all dated ones, then id.
    """
    order = (F.col("snapshot_date").isNull(), F.col("snapshot_date"), F.col("id"))
    return snapshots.groupBy("guarantor_member_id").agg(
        *[latest_non_null(F.col(c), *order).alias(c) for c in EXPOSURE_COLUMNS]
    )


def burden_score(tier: F.Column) -> F.Column:
    scores = F.create_map(*[x for k, v in BURDEN_TIER_SCORES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(scores, F.upper(tier))


def guarantor_loan_features(guarantors: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per loan of the guarantee table: its guarantee rows and the five exposure aggregates."""
    latest = latest_guarantor_exposure(snapshots)
    rows = guarantors.select("loan_account_id", "guarantor_member_id").join(latest, "guarantor_member_id", "left")
    return rows.groupBy(F.col("loan_account_id").alias("loan_id")).agg(
        F.count(F.lit(1)).alias("guarantor_count"),
        F.avg(burden_score(F.col("guarantor_burden_tier"))).alias("avg_guarantor_burden_tier"),
        F.coalesce(F.sum("contingent_principal"), F.lit(0.0)).alias("total_contingent_liability"),
        F.count_if(F.coalesce(F.col("borrowers_overdue_count"), F.lit(0)) > 0).alias("guarantors_with_overdue"),
        F.bool_or("circular_guarantee_flag").alias("has_circular_guarantee"),
        F.avg("active_guarantee_count").alias("avg_active_guarantees_per_guar"),
    )


def guarantor_count(guarantors: DataFrame, loans: DataFrame) -> DataFrame:
    """Guarantee rows per loan of ``loan_accounts``; 0 when none."""
    counts = guarantors.groupBy(F.col("loan_account_id").alias("loan_id")).agg(F.count(F.lit(1)).alias("_n"))
    return loans.select(F.col("id").alias("loan_id")).join(counts, "loan_id", "left").select(
        "loan_id", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("guarantor_count")
    )


def _projection(column: str):
    def build(guarantors: DataFrame, snapshots: DataFrame) -> DataFrame:
        return guarantor_loan_features(guarantors, snapshots).select("loan_id", column)

    build.__name__ = column
    build.__doc__ = f"Per-loan ``{column}`` from the shared guarantor aggregate."
    return build


avg_guarantor_burden_tier = _projection("avg_guarantor_burden_tier")
total_contingent_liability = _projection("total_contingent_liability")
guarantors_with_overdue = _projection("guarantors_with_overdue")
has_circular_guarantee = _projection("has_circular_guarantee")
avg_active_guarantees_per_guar = _projection("avg_active_guarantees_per_guar")


# ---- equivalent SQL (DuckDB)

_ORDER = "(snapshot_date IS NULL, snapshot_date, id)"
LATEST_EXPOSURE_CTE = "latest AS (\n  SELECT guarantor_member_id,\n" + ",\n".join(
    f"         arg_max({c}, {_ORDER}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in EXPOSURE_COLUMNS
) + "\n  FROM guarantor_exposure_snapshots GROUP BY guarantor_member_id\n)"
_LOAN_AGG_CTE = f"""{LATEST_EXPOSURE_CTE},
loan_agg AS (
  SELECT g.loan_account_id AS loan_id,
         avg(CASE upper(l.guarantor_burden_tier) WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3
                  WHEN 'VERY_HIGH' THEN 4 END) AS avg_guarantor_burden_tier,
         COALESCE(sum(l.contingent_principal), 0.0) AS total_contingent_liability,
         count(*) FILTER (WHERE COALESCE(l.borrowers_overdue_count, 0) > 0) AS guarantors_with_overdue,
         bool_or(l.circular_guarantee_flag) AS has_circular_guarantee,
         avg(l.active_guarantee_count) AS avg_active_guarantees_per_guar
  FROM loan_guarantors g LEFT JOIN latest l ON l.guarantor_member_id = g.guarantor_member_id
  GROUP BY g.loan_account_id
)"""
LATEST_GUARANTOR_EXPOSURE_SQL = f"WITH {LATEST_EXPOSURE_CTE} SELECT * FROM latest"
GUARANTOR_COUNT_SQL = """SELECT a.id AS loan_id, count(g.id) AS guarantor_count
FROM loan_accounts a LEFT JOIN loan_guarantors g ON g.loan_account_id = a.id GROUP BY a.id"""
AVG_GUARANTOR_BURDEN_TIER_SQL = f"WITH {_LOAN_AGG_CTE} SELECT loan_id, avg_guarantor_burden_tier FROM loan_agg"
TOTAL_CONTINGENT_LIABILITY_SQL = f"WITH {_LOAN_AGG_CTE} SELECT loan_id, total_contingent_liability FROM loan_agg"
GUARANTORS_WITH_OVERDUE_SQL = f"WITH {_LOAN_AGG_CTE} SELECT loan_id, guarantors_with_overdue FROM loan_agg"
HAS_CIRCULAR_GUARANTEE_SQL = f"WITH {_LOAN_AGG_CTE} SELECT loan_id, has_circular_guarantee FROM loan_agg"
AVG_ACTIVE_GUARANTEES_PER_GUAR_SQL = f"WITH {_LOAN_AGG_CTE} SELECT loan_id, avg_active_guarantees_per_guar FROM loan_agg"
