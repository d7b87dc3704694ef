"""Boosted trees on rows with a planted rule (made up for the test)."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from grouplend.operators import models as mdl
from grouplend.operators.preprocessing import PrepPlan

N = 2000


@pytest.fixture(scope="module")
def rows(spark):
    """Two numbers and the four dummies of a text with five levels."""
    df = spark.range(N, numPartitions=3).select("id", F.floor(F.rand(1) * 20).alias("a"), F.floor(F.rand(2) * 20).alias("b"),
                                                F.floor(F.rand(3) * 5).alias("level"))
    x = F.array("a", "b", *[(F.col("level") == i).cast("long") for i in range(1, 5)]).cast("array<double>")
    label = ((F.col("a") + 8 * (F.col("level") == 3).cast("int") > 12) != (F.rand(9) < 0.1)).cast("double")
    return df.select("id", label.alias("label"), array_to_vector(x).alias("features")).persist()


def _scores(model, rows):
    return np.array([r[0] for r in model.transform(rows).orderBy("id").select(vector_to_array("probability")[1]).collect()])


def test_many_rows_are_boosted_with_shared_columns(rows, monkeypatch):
    plan = PrepPlan(["a", "b"], [], [], {"level": list("01234")}, [], [], [], {})
    called = []
    monkeypatch.setattr(mdl, "fit_boosted_trees", lambda *args: called.append(args[2:]) or "model")
    data = mdl.PreparedSplit(rows, rows, plan, None, mdl.MANY_ROWS)
    assert mdl.fit_model("boosted_trees", data) == ["model"]
    assert called == [(mdl.MANY_ROWS, 6, [range(2, 6)])]
