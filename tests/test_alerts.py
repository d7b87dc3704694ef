"""Missed-payment alerts over a stream that stops between batches; the rows are made up for the test."""

import time

import pytest

from grouplend.streaming import alerts
from tables import d, table, ts


@pytest.fixture()
def source(spark, tmp_path):
    """One installment a file: paid in time, unpaid, settled late, due later, without a date."""
    paid = ["2025-01-06", None, "2025-03-20", None, None, "31/12/2024"]
    due = ["2025-01-01", "2025-02-01", "2025-03-01", "2025-08-01", None, "2025-01-01"]
    for i, (when, day) in enumerate(zip(paid, due)):
        row = {"id": i, "loan_id": i, "installment_number": i, "due_date": day and d(day), "paid_at": when, "total_due": 10.0}
        table(spark, "loan_installments", [row]).coalesce(1).write.mode("append").parquet(str(tmp_path / "loan_installments.parquet"))
    return str(tmp_path)


def test_alerts_are_raised_once_across_stops(spark, source, tmp_path):
    folder = str(tmp_path / "job")
    query = alerts.start_late_stream(spark, source, folder, available_now=False, max_files_per_trigger=1)
    while not query.recentProgress:
        time.sleep(0.1)
    query.stop()
    first = alerts.raise_alerts(spark, folder, "2025-03-01").count()
    alerts.start_late_stream(spark, source, folder, max_files_per_trigger=2).awaitTermination()
    ids = lambda df: sorted(r["installment_id"] for r in df.collect())
    assert first <= 2 and ids(alerts.raise_alerts(spark, folder, "2025-02-06")) == [5]  # the deadline itself is not past
    assert ids(alerts.raise_alerts(spark, folder, "2025-03-10")) == [1, 2, 5]
    assert ids(alerts.raise_alerts(spark, folder, "2025-03-10")) == [1, 2, 5]
    loans = table(spark, "loan_accounts", [{"id": 1, "member_id": 7}])
    for now, settled in (("2025-03-10", None), ("2025-09-01", ts("2025-03-20").replace(tzinfo=None))):
        report = alerts.missed_payment_alerts(spark, source, loans, folder, now)
        got = {r["installment_id"]: (r["member_id"], r["settled_at"]) for r in report.collect()}
        assert got == {1: (7, None), 2: (None, settled), 5: (None, None)} | ({3: (None, None)} if settled else {})
