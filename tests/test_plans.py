"""Plan shape of the feature matrix: pushdown, no Python, no Cartesian product, no global window."""

from grouplend.plans.feature_matrix import feature_matrix
from grouplend.sources.tables import Tables


def test_matrix_plan_shape(spark, sf01):
    fm = feature_matrix(Tables(spark, sf01), "2025-09-01T00:00:00Z")
    plan = fm._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan
    assert "EqualTo(installment_number,1)" in plan


def test_matrix_rows_match_labels_on_odd_data(spark, data_dir):
    import os

    odd = os.path.join(data_dir, "..", "odd") if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        import pytest

        pytest.skip("no odd-row tables next to the test data")
    t = Tables(spark, odd)
    fm = feature_matrix(t, "2025-09-01T00:00:00Z")
    from grouplend.operators.labels import fpd_label

    labels = fpd_label(t["loan_installments"], "2025-09-01T00:00:00Z")
    assert fm.count() == labels.count() == fm.select("installment_id").distinct().count()
