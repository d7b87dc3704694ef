"""Profiles and preparation reports on a small matrix with known answers (made up for the test)."""

import math

import pytest

from grouplend.operators import models as mdl
from grouplend.operators import preprocessing as prep
from grouplend.operators import profiling as prof
from grouplend.plans import training

SCHEMA = ("installment_id long, fpd int, amount double, same int, nothing double, max_par30_amount double, "
          "kind string, empty_text string, flag boolean")


@pytest.fixture(scope="module")
def matrix(spark):
    rows = [(1, 0, 0.0, 7, None, None, "b", None, True), (2, 1, 100000.0, 7, None, 5.0, "a", None, False),
            (3, 0, None, 7, None, 3.0, "", None, None), (4, 0, -50.0, 7, None, 3.0, None, None, True)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_profiles(matrix):
    assert as_dict(prof.null_profile(matrix), "column_name", "null_count") == {
        "amount": 1, "nothing": 4, "max_par30_amount": 1, "kind": 1, "empty_text": 4, "flag": 1}
    bands = as_dict(prof.std_bands(matrix), "feature", "band")
    assert bands["same"] == prof.ZERO_BAND and bands["nothing"] == prof.NAN_BAND and bands["amount"] == prof.TOP_BAND
    spread = as_dict(prof.std_report(matrix), "feature", "std")
    assert spread["same"] == 0.0 and spread["nothing"] is None
    assert spread["max_par30_amount"] == pytest.approx(math.sqrt(4 / 3))
    values = {(r["feature"], r["value"]): r["rows"] for r in prof.categorical_profile(matrix).collect()}
    assert values[("kind", "")] == 1 and values[("kind", None)] == 1 and values[("flag", "true")] == 2
    assert as_dict(prof.approx_feature_quantiles(matrix), "feature", "p50")["max_par30_amount"] == 3.0
    distinct = as_dict(prof.approx_distinct_profile({"m": matrix}), "column_name", "distinct_values")
    assert distinct["kind"] == 3 and distinct["same"] == 1 and distinct["nothing"] == 0


def test_preparation_reports(matrix):
    assert set(as_dict(training.drop_low_variance(matrix), "feature", "feature")) == {"same", "nothing"}
    logged = as_dict(training.log_high_variance(matrix), "installment_id", "value")
    assert logged == {1: 0.0, 2: pytest.approx(math.log1p(100000)), 3: None, 4: 0.0}
    assert set(as_dict(training.drop_all_null(matrix), "feature", "feature")) == {"empty_text"}
    assert set(as_dict(training.one_hot_encode(matrix), "column_name", "level").items()) == {("kind_a", "a"), ("kind_b", "b")}
    fills = {r["feature"]: (r["numeric_fill"], r["text_fill"]) for r in training.impute_median(matrix).collect()}
    assert fills["amount"] == (0.0, None) and fills["max_par30_amount"] == (3.0, None)
    assert fills["kind"] == (None, prep.TEXT_FILL)
    summary = training.std_summary(matrix).first()
    assert summary["n_rows"] == 4


def test_median_of_a_column_with_mostly_equal_values(spark):
    df = spark.range(1000).selectExpr("CASE WHEN id < 800 THEN 0D ELSE CAST(id AS DOUBLE) END AS x",
                                      "CASE WHEN id < 500 THEN 1D ELSE 2D END AS y")
    assert prep.exact_medians(df, ["x", "y"]) == {"x": 0.0, "y": 1.5}


def test_empty_text_level_trains_saves_and_scores(spark, tmp_path):
    from pyspark.ml import PipelineModel

    df = spark.range(400).selectExpr("id AS installment_id", "CAST(id % 4 = 0 AS int) AS fpd", "rand(1) AS x",
                                     "element_at(array('', 'a', 'b', CAST(NULL AS string), 'c'), CAST(id % 5 + 1 AS int)) AS kind")
    data = mdl.prepare_split(training.split_matrix(df))
    stages, _ = mdl.train_and_score("logistic", data, mdl.ModelSettings())
    mdl.full_pipeline(data, stages).write().save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    unseen = df.limit(5).selectExpr("installment_id", "fpd", "x", "'new' AS kind")
    assert mdl.score(again.stages, unseen, "logistic").count() == 5
    metrics = mdl.validation_metrics(data, mdl.ModelSettings(network_max_iter=5))
    rows = as_dict(metrics, "split", "rows")
    assert rows["validation"] == math.ceil(0.2 * (rows["validation"] + rows["train"]))
