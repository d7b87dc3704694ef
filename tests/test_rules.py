"""Rules at their edges: session zones, absent classes, dates after the as-of date, long rings, changed sources."""

import datetime as dt

import pytest
import tables as small
from grouplend.operators import labels, rings, sampling, savings
from grouplend.plans import jobs, workspace
from grouplend.sources.tables import SchemaMismatch, Tables
from grouplend.streaming import savings_totals
from grouplend.streaming.sources import table_stream


@pytest.mark.parametrize("zone, due", [("America/New_York", "2024-03-08"), ("Europe/London", "2024-03-29")])
def test_deadline_is_midnight_utc_in_any_session_zone(spark, zone, due):
    rows = [{"id": 1, "loan_id": 1, "installment_number": 1, "due_date": small.d(due),
             "paid_at": f"{small.d(due) + dt.timedelta(days=5)}T00:00:00Z"}]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert labels.fpd_label(small.table(spark, "loan_installments", rows), "2025-01-01T00:00:00Z").first()["fpd"] == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_balanced_sample_of_one_class_is_empty(spark):
    assert sampling.sample_by_class(spark.range(50).selectExpr("id AS installment_id", "0 AS fpd")).count() == 0


def test_penalty_after_the_as_of_date_is_not_recent(spark):
    rows = [{"id": 1, "member_id": 1, "cycle_month": small.d("2025-10-01")}, {"id": 2, "member_id": 2, "cycle_month": small.d("2025-08-01")}]
    got = savings.recent_penalty_flag(small.table(spark, "penalty_applied", rows), "2025-09-01").collect()
    assert {r["member_id"]: r["recent_penalty_flag"] for r in got} == {1: 0, 2: 1}


def test_long_chain_that_closes_is_one_ring(spark):
    edges = spark.range(12).selectExpr("id AS src", "(id + 1) % 12 AS dst").union(spark.createDataFrame([(3, 40)], "src long, dst long"))
    got = rings.strongly_connected_components(edges).collect()
    assert {r["member_id"] for r in got} == set(range(12)) and {r["component"] for r in got} == {0}


def test_jobs_name_the_missing_setting(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CONF_KEY", "spark.checkpoint.dir.absent")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(spark)


def test_upsert_drops_labels_no_longer_due_and_skips_unchanged_runs(spark, out_dir):
    row = {"id": 1, "loan_id": 1, "installment_number": 1, "due_date": small.d("2024-01-01"), "paid_at": None}
    before = small.tables(spark, loan_installments=[row, row | {"id": 2}])
    after = small.tables(spark, loan_installments=[row, row | {"id": 2, "due_date": small.d("2026-01-01")}])
    run = lambda t: jobs.fpd_label_upsert(t, "2025-01-01T00:00:00Z", table_path=f"{out_dir}/labels").count()
    assert [run(before), run(before), run(after)] == [2, 2, 1]
    assert spark.read.parquet(f"{out_dir}/labels/_commits").count() == 2


def test_stream_checks_the_stored_schema(spark, out_dir):
    spark.createDataFrame([(1, "x")], "id long, paid_time string").write.parquet(f"{out_dir}/loan_installments.parquet")
    with pytest.raises(SchemaMismatch):
        table_stream(spark, out_dir, "loan_installments")


def test_totals_stream_resumes_and_finds_accounts_added_later(spark, out_dir):
    def post(ids, account):
        rows = [{"id": i, "savings_account_id": account, "sav_cr": 2.0, "sav_dr": 0.5, "fin_st_dt": small.d("2024-01-01")} for i in ids]
        small.table(spark, "savings_transactions", rows).write.mode("append").parquet(f"{out_dir}/savings_transactions.parquet")

    def run(*accounts):
        known = small.table(spark, "savings_accounts", [{"id": a, "member_id": 10 * a} for a in accounts])
        got = savings_totals.streaming_member_savings_totals(spark, out_dir, lambda: known, f"{out_dir}/t", f"{out_dir}/c")
        return {tuple(r)[:4] for r in got.collect()}

    post([1, 2], 1)
    post([3], 2)
    assert run(1) == {(10, 2, 4.0, 1.0)}
    post([2, 4], 1)  # 2 is sent again
    assert run(1, 2) == {(10, 3, 6.0, 1.5), (20, 1, 2.0, 0.5)}


def test_matrix_sees_new_files_and_leaves_nothing_cached(spark, sf01, out_dir):
    from grouplend.plans.feature_matrix import feature_matrix

    t = Tables(spark, sf01)
    accounts = t["savings_accounts"]
    accounts.write.parquet(f"{out_dir}/savings")
    total = lambda: feature_matrix(
        t.with_frames(savings_accounts=spark.read.parquet(f"{out_dir}/savings")), "2025-09-01T00:00:00Z",
        features=["savings_balance"]).agg({"savings_balance": "sum"}).first()[0]
    first = total()
    accounts.selectExpr("id + 1000000 AS id", *accounts.columns[1:]).write.mode("append").parquet(f"{out_dir}/savings")
    assert total() == pytest.approx(2 * first)
