"""Preparation and models on a frame with a planted signal (made up for the test)."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F
from grouplend.operators import models as mdl
from grouplend.operators import preprocessing as prep
from grouplend.plans.training import score_all, split_matrix


@pytest.fixture(scope="module")
def planted(spark):
    n = 1200
    df = spark.range(n).select(
        (F.col("id") + 1000).alias("installment_id"),
        (F.rand(3) * 10).alias("signal"),
        F.when(F.col("id") % 5 == 0, None).otherwise(F.rand(4) * 50000).alias("big_amount"),
        F.lit(7).alias("constant_count"),
        F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit("c"), F.lit(None).cast("string")),
                     (F.col("id") % 4 + 1).cast("int")).alias("category"),
        (F.col("id") % 3 == 0).alias("flag"),
        F.lit(None).cast("string").alias("empty_text"),
        F.when(F.col("id") % 7 == 0, None).otherwise(F.rand(5) * 100).alias("max_par30_amount"),
    )
    return df.withColumn("fpd", F.when(F.col("signal") + F.rand(6) * 3 > 8, 1).otherwise(0).cast("int"))


def test_plan_choices(spark, planted):
    plan = prep.fit_plan(planted.drop("fpd").withColumn("fpd", F.lit(0)))
    assert "constant_count" in plan.dropped_constant
    assert "big_amount" in plan.logged and "empty_text" in plan.dropped_null
    assert plan.text_levels == {"category": ["a", "b", "c"]}
    assert plan.zero_fill == ["max_par30_amount"]
    assert "big_amount_log" in plan.medians
    names = plan.slot_names()
    assert names[-2:] == ["category_b", "category_c"] and "big_amount_log" in names


def test_network_rows_are_spread_evenly_over_all_cores(spark, planted, monkeypatch):
    class Fitted(Exception):
        pass

    class Estimator:
        def fit(self, rows):
            raise Fitted(rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect())

    monkeypatch.setattr(mdl, "make_estimator", lambda *args, **kwargs: Estimator())
    monkeypatch.setitem(mdl.FEWEST_ROWS_PER_PARTITION, "neural_net", 100)
    data = mdl.prepare_split(split_matrix(planted))
    for fit in (lambda: mdl.fit_model("neural_net", data), lambda: mdl.validation_metrics(data)):
        with pytest.raises(Fitted) as found:
            fit()
        sizes = found.value.args[0]
        assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 1.3 * min(sizes)


def test_models_of_many_short_jobs_are_fitted_side_by_side(spark, monkeypatch):
    everyone = Barrier(len(mdl.MODEL_NAMES) - 1, timeout=30)

    def fit(name, data, settings):
        if name != "random_forest":
            everyone.wait()
        return [name], spark.createDataFrame([(name,)], "model string")

    monkeypatch.setattr(mdl, "train_and_score", fit)
    rows = spark.range(1)
    fitted, scores = score_all(mdl.PreparedSplit(rows, rows, None, None, 1))
    assert fitted == {name: [name] for name in mdl.MODEL_NAMES}
    assert [r["model"] for r in scores.collect()] == mdl.MODEL_NAMES


def test_standardizer_population_scale(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(Vectors.dense([1.0, 5.0]),), (Vectors.dense([3.0, 5.0]),)], ["features"])
    scaler = prep.fit_standardizer(df)
    assert scaler.getOrDefault(scaler.mean) == [2.0, 5.0]
    assert scaler.getOrDefault(scaler.scale) == [1.0, 1.0]
    out = [r["scaled"].toArray().tolist() for r in scaler.transform(df).collect()]
    assert sorted(out) == [[-1.0, 0.0], [1.0, 0.0]]


def test_exact_median(spark):
    df = spark.range(1, 102).select(F.col("id").cast("double").alias("x"),
                                    F.when(F.col("id") <= 100, F.col("id")).alias("y"))
    medians = prep.exact_medians(df, ["x", "y"])
    assert medians["x"] == 51.0 and medians["y"] == 50.5
