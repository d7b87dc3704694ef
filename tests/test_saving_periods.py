"""Periods of steady saving over a stream that stops between batches; the rows are made up for the test."""

import time

from grouplend.streaming import saving_periods as periods
from tables import d, table


def test_late_deposits_join_periods_across_stops(spark, tmp_path):
    source, folder = str(tmp_path), str(tmp_path / "job")
    accounts = table(spark, "savings_accounts", [{"id": 1, "member_id": 7}, {"id": 2, "member_id": 7}, {"id": 3, "member_id": 8}])

    def post(*rows):
        ledger = [dict(zip(("id", "savings_account_id", "fin_st_dt", "sav_cr"), (i, a, day and d(day), amount))) for i, a, day, amount in rows]
        table(spark, "savings_transactions", ledger).coalesce(1).write.mode("append").parquet(f"{source}/savings_transactions.parquet")

    def found():
        rows = periods.savings_activity_sessions(spark, source, accounts, folder).collect()
        return sorted((r["member_id"], str(r["start_date"]), str(r["end_date"]), r["deposit_count"], r["deposit_total"]) for r in rows)

    post((1, 1, "2025-01-01", 5.0), (2, 2, "2025-03-02", 6.0), (3, 3, "2025-01-01", 1.0))  # exactly 60 days apart
    post((4, 3, "2025-03-03", 2.0), (5, 1, None, 9.0), (6, 1, "2025-02-01", 0.0), (7, 1, "2025-02-01", None), (8, 99, "2025-02-01", 4.0))
    query = periods.start_deposit_stream(spark, source, folder, available_now=False, max_files_per_trigger=1)
    while not query.recentProgress:
        time.sleep(0.1)
    query.stop()
    apart = [(8, "2025-01-01", "2025-01-01", 1, 1.0), (8, "2025-03-03", "2025-03-03", 1, 2.0)]  # 61 days apart
    assert found() == found() == [(7, "2025-01-01", "2025-03-02", 2, 11.0), *apart]
    post((9, 3, "2025-02-01", 3.0), (3, 3, "2025-01-01", 1.0))  # late, and a resent copy
    assert found() == [(7, "2025-01-01", "2025-03-02", 2, 11.0), (8, "2025-01-01", "2025-03-03", 3, 6.0)]
