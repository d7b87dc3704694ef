"""Jobs: label upsert idempotency and restart, streaming equals batch, load report."""

import datetime

import pytest

from grouplend.operators import labels as label_ops
from grouplend.plans import jobs
from grouplend.sources.tables import Tables, load_tables
from grouplend.streaming import labels as label_stream
from grouplend.streaming import savings_totals


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_upsert_is_idempotent_and_survives_a_stop(spark, sf01, out_dir, monkeypatch):
    t = Tables(spark, sf01)
    table = f"{out_dir}/labels"
    cols = label_ops.LABEL_COLUMNS
    first = as_set(jobs.fpd_label_upsert(t, "2025-03-01T00:00:00Z", table_path=table), cols)
    with monkeypatch.context() as stopped:  # a run that wrote its labels but ended before the commit
        stopped.setattr(jobs, "as_of_tag", lambda as_of: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.fpd_label_upsert(t, "2025-09-01T00:00:00Z", table_path=table)
    assert as_set(jobs.current_label_table(spark, table), cols) == first
    final = jobs.fpd_label_upsert(t, "2025-09-01T00:00:00Z", table_path=table)
    files = set(final.inputFiles())
    again = jobs.fpd_label_upsert(t, "2025-09-01T00:00:00Z", table_path=table)
    expected = label_ops.fpd_label(t["loan_installments"], "2025-09-01T00:00:00Z")
    assert as_set(final, cols) == as_set(expected, cols) and set(again.inputFiles()) == files
    assert final.count() == final.select("installment_id").distinct().count() == expected.count()


def test_upsert_writes_only_months_that_changed(spark, out_dir):
    columns = "id long, loan_id long, installment_number int, due_date date, paid_at string"
    day = datetime.date
    rows = [(i, i, 1, day(2025, 1 + i % 3, 10), None if i % 2 else f"2025-0{1 + i % 3}-09T08:00:00Z") for i in range(12)]
    run = lambda rows: jobs.fpd_label_upsert(
        Tables(spark, frames={"loan_installments": spark.createDataFrame(rows, columns)}), "2025-06-01T00:00:00Z", table_path=f"{out_dir}/t")
    files = lambda df: {f.split("month=")[1][:6]: f.split("/month=")[0] for f in df.inputFiles()}
    before = files(run(rows))
    assert set(before) == {"202501", "202502", "202503"}
    changed = run([(1, 1, 1, day(2025, 2, 10), "2025-02-10T08:00:00Z") if r[0] == 1 else r for r in rows])  # paid after all
    after = files(changed)
    assert {m for m in before if before[m] != after[m]} == {"202502"}
    assert {r["installment_id"]: r["fpd"] for r in changed.collect()} == {i: int(i % 2 and i != 1) for i in range(12)}
    fewer = run([r for r in rows if r[3].month == 1])
    assert set(files(fewer)) == {"202501"} and fewer.count() == 4
    assert run([]).count() == 0 and run(rows).count() == 12


def test_label_stream_equals_batch_and_resumes(spark, sf01, out_dir):
    as_of = "2025-09-01T00:00:00Z"
    first = label_stream.streaming_fpd_labels(spark, sf01, f"{out_dir}/t", f"{out_dir}/c", as_of)
    rerun = label_stream.streaming_fpd_labels(spark, sf01, f"{out_dir}/t", f"{out_dir}/c", as_of)
    batch = label_ops.fpd_label(Tables(spark, sf01)["loan_installments"], as_of)
    cols = label_ops.LABEL_COLUMNS
    assert first.count() == rerun.count() == batch.count()
    assert as_set(rerun, cols) == as_set(batch, cols)


def test_savings_totals_stream_counts_copies_once(spark, sf01, out_dir):
    t = Tables(spark, sf01)
    got = savings_totals.streaming_member_savings_totals(spark, sf01, lambda: t["savings_accounts"], f"{out_dir}/t", f"{out_dir}/c")
    batch = savings_totals.member_totals(savings_totals.account_totals(t["savings_transactions"]), t["savings_accounts"])
    cols = ["member_id", "txn_count", "last_txn_date"]
    assert as_set(got, cols) == as_set(batch, cols)


def test_load_report_and_schema_check(spark, sf01):
    from pyspark.sql import types as T

    from grouplend.sources.tables import SchemaMismatch, conform

    report = {r["table_name"]: r for r in jobs.load_report(load_tables(spark, sf01)).collect()}
    assert len(report) == 12 and report["savings_transactions"]["repeated_rows"] > 0
    bad = spark.createDataFrame([("x",)], "id string")
    with pytest.raises(SchemaMismatch):
        conform(bad, T.StructType([T.StructField("id", T.LongType()), T.StructField("loan_id", T.LongType())]), "t")
