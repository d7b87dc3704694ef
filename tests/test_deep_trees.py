"""Deep trees on rows with a planted rule (made up for the test)."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from grouplend.operators import models as mdl

N = 3000


@pytest.fixture(scope="module")
def rows(spark):
    x = [F.floor(F.rand(i) * 20).cast("double") for i in range(5)]
    df = spark.range(N, numPartitions=3).select("id", F.array(*x).alias("x"))
    label = ((F.col("x")[0] + F.col("x")[1] > 22) != (F.rand(9) < 0.1)).cast("double")
    return df.select("id", label.alias("label"), array_to_vector("x").alias("features")).persist()


def _scores(model, rows):
    return np.array([r[0] for r in model.transform(rows).orderBy("id").select(vector_to_array("probability")[1]).collect()])


def test_deep_models_finish_branches_in_tasks(rows, monkeypatch):
    called = []
    monkeypatch.setattr(mdl, "fit_deep_trees", lambda *args: called.append(args[-1]) or "model")
    for name in ("decision_tree", "random_forest"):
        data = mdl.PreparedSplit(rows, rows, type("Plan", (), {"slot_names": lambda self: list("abcde")})(), None, N)
        assert mdl.fit_model(name, data) == ["model"]
    assert called == [20_000, 100_000]
