"""Studies that refit the default model under other labels or at earlier dates."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouplend.functions.expressions import as_of_literal, date_at_utc_midnight, round_half_even, safe_ratio, to_utc_datetime
from grouplend.operators import evaluation as ev
from grouplend.operators import labels as label_ops
from grouplend.operators import models as mdl
from grouplend.operators.point_in_time import POINT_IN_TIME_COLUMNS, point_in_time_features
from grouplend.plans.feature_matrix import feature_matrix
from grouplend.plans.training import materialise, split_matrix
from grouplend.plans.workspace import as_of_tag, job_path
from grouplend.sources.tables import Tables

SCORE_SCHEMA = "model string, installment_id long, label int, probability double, prediction int"


def fit_and_score(split: DataFrame, model: str, settings: mdl.ModelSettings | None = None) -> DataFrame:
    """Scores of the test rows of a split matrix; none if the training or test rows lack a class."""
    classes = split.groupBy("split").agg(F.count_distinct("fpd").alias("n")).collect()
    if sorted(r["n"] for r in classes) != [2, 2]:
        return split.sparkSession.createDataFrame([], SCORE_SCHEMA)
    return mdl.train_and_score(model, mdl.prepare_split(split), settings)[1]


def grace_period_study(t: Tables, as_of, grace_days=(5, 30), model: str = "logistic",
                       settings: mdl.ModelSettings | None = None, output_dir: str | None = None) -> DataFrame:
    """Defaults, and how well a model predicts them, for several grace periods.

    All periods use the installments that the longest one has ended for.
    """
    spark = t.spark
    root = job_path(spark, "grace_periods", as_of_tag(as_of), output_dir=output_dir)
    ended = label_ops.matured_first_installments(t["loan_installments"], as_of, max(grace_days))
    late = {days: F.col("paid_time").isNull() | (F.col("paid_time") > date_at_utc_midnight(F.date_add("due_date", days)))
            for days in grace_days}
    labels = materialise(spark, ended.select("installment_id", "loan_id", *[
        c.cast("int").alias(f"late_{days}") for days, c in late.items()]), f"{root}/labels")
    matrix = materialise(spark, feature_matrix(t, as_of, labels=labels.withColumn("fpd", F.lit(0))), f"{root}/feature_matrix")
    rows = []
    for days in grace_days:
        fpd = labels.select("installment_id", F.col(f"late_{days}").alias("fpd"))
        split = split_matrix(matrix.drop("fpd").join(fpd, "installment_id"))
        auc = ev.roc_auc(materialise(spark, fit_and_score(split, model, settings), f"{root}/scores/{days}")).select("auc").first()
        counts = fpd.agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("fpd") == 1).alias("defaults"))
        pct = round_half_even(safe_ratio(F.col("defaults") * F.lit(100.0), F.col("labelled")), 2)
        rows.append(counts.select(F.lit(days).alias("grace_days"), "labelled", "defaults", pct.alias("default_pct"),
                                  F.lit(auc["auc"] if auc else None).cast("double").alias("auc")))
    return reduce(DataFrame.unionByName, rows)


def latest_quarters(as_of, count: int = 4) -> list[tuple[dt.date, dt.date]]:
    """First day and the day after the last of the latest calendar quarters that ended by ``as_of``."""
    now = to_utc_datetime(as_of)
    number = now.year * 4 + (now.month - 1) // 3
    first_day = lambda n: dt.date(n // 4, n % 4 * 3 + 1, 1)
    return [(first_day(n), first_day(n + 1)) for n in range(number - count, number)]


def walk_forward_backtest(t: Tables, as_of, model: str = "logistic", settings: mdl.ModelSettings | None = None,
                          output_dir: str | None = None) -> DataFrame:
    """Train on labels known by each quarter's start and score the loans disbursed in that quarter.

    Writes the scores of each quarter beside the features.
    """
    spark = t.spark
    root = job_path(spark, "backtest", as_of_tag(as_of), model, output_dir=output_dir)
    known = materialise(spark, point_in_time_features(t, label_ops.fpd_label(t["loan_installments"], as_of)), f"{root}/features")
    rows = []
    for start, end in latest_quarters(as_of):
        begin, after = as_of_literal(start), as_of_literal(end)
        side = F.when((F.col("disbursed_at") < begin) & (F.col("fpd_deadline") < begin), "train").when(
            (F.col("disbursed_at") >= begin) & (F.col("disbursed_at") < after), "test")
        split = known.withColumn("split", side).filter(F.col("split").isNotNull()).select(
            "installment_id", "fpd", *POINT_IN_TIME_COLUMNS, "split")
        scores = materialise(spark, fit_and_score(split, model, settings), f"{root}/scores/quarter_start={start}")
        auc = ev.roc_auc(scores).select("auc").first()
        rows.append(split.agg(
            F.count_if(F.col("split") == "train").alias("train_rows"), F.count_if(F.col("split") == "test").alias("test_rows"),
            F.count_if((F.col("split") == "test") & (F.col("fpd") == 1)).alias("test_defaults"),
        ).select(F.lit(start).alias("quarter_start"), "*", F.lit(auc["auc"] if auc else None).cast("double").alias("auc")))
    return reduce(DataFrame.unionByName, rows)
