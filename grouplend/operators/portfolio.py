"""How loans behave over their life: first misses by age, moves between overdue classes, money on loan.

Every report folds its source once per loan or borrower, where rows are few,
before anything is counted.  What is ordered over a whole table afterwards has
one row for each day of a loan's life or for each snapshot date, so it stays
small however large the portfolio is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouplend.functions.expressions import (
    AS_OF_SQL_LITERAL, as_of_literal, date_at_utc_midnight, days_sql, elapsed_days, lower_equals, utc_midnight_sql,
)
from grouplend.functions.payments import PAID_TIME_EXPR, parse_payment_time
from grouplend.operators.labels import DEFAULT_GRACE_DAYS

# Overdue classes from the newest debt to the oldest; a loan without an overdue amount is current.
OVERDUE_CLASSES = ["0_30", "31_60", "61_90", "91_180", "181_365", "365_plus"]
CLASSES = ["current", *OVERDUE_CLASSES]
GONE = "gone"
TIE = 1e-6  # of two costs


def default_survival_curve(installments: DataFrame, loans: DataFrame, as_of, grace_days: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """Share of loans that have never missed a payment, by age in days (the product-limit estimate).

    A loan leaves the count at its first missed deadline or, without a miss, when its
    schedule or the known time ends.  Running loans thus count for as long as they were
    watched, neither as good for ever nor as missing.  One row for each age at which a loan missed.
    """
    now, deadline = as_of_literal(as_of), date_at_utc_midnight(F.date_add("due_date", grace_days))
    paid = parse_payment_time(F.col("paid_at"))
    missed = (deadline < now) & (paid.isNull() | (paid > deadline))
    watched = installments.filter("due_date is not null").groupBy("loan_id").agg(
        F.min(F.when(missed, deadline)).alias("first_missed"), F.max(deadline).alias("last_deadline"))
    ages = loans.filter(F.col("disbursed_at") < now).select(F.col("id").alias("loan_id"), "disbursed_at").join(watched, "loan_id").select(
        elapsed_days(F.coalesce("first_missed", F.least("last_deadline", now)), F.col("disbursed_at")).cast("bigint").alias("age_days"), "first_missed")
    by_age = ages.groupBy("age_days").agg(F.count("*").alias("loans"), F.count("first_missed").alias("missed"))
    at_risk = by_age.withColumn("at_risk", F.sum("loans").over(Window.orderBy(F.desc("age_days")))).filter("missed > 0")
    survival = F.product(1 - F.col("missed") / F.col("at_risk")).over(Window.orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("age_days", "at_risk", "missed", survival.alias("survival"))


def ageing_moves(snapshots: DataFrame) -> DataFrame:
    """Number of moves between classes (numbers in ``CLASSES``; null: gone) from one snapshot date to the next."""
    oldest = F.greatest(F.lit(0), *[F.when(F.col(f"overdue_{c}") > 0, i) for i, c in enumerate(OVERDUE_CLASSES, 1)])
    classes = snapshots.groupBy("loan_account_id", "snapshot_date").agg(F.max(oldest).alias("from_class"))  # copies fall together
    dates = classes.select("snapshot_date").distinct().withColumn("next_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")))
    later = Window.partitionBy("loan_account_id").orderBy("snapshot_date")
    steps = classes.select("snapshot_date", "from_class", F.lead("snapshot_date").over(later).alias("seen"), F.lead("from_class").over(later).alias("then"))
    return steps.join(dates.filter("next_date is not null"), "snapshot_date").groupBy(
        "from_class", F.when(F.col("seen") == F.col("next_date"), F.col("then")).alias("to_class")).agg(F.count("*").alias("moves"))


def ageing_roll_rates(snapshots: DataFrame, horizon: int = 4) -> DataFrame:
    """How many loans move from each overdue class to each other, and where they are after ``horizon`` moves at these rates."""
    states = [*CLASSES, GONE]
    moves = [[0] * len(states) for _ in CLASSES]
    for row in ageing_moves(snapshots).collect():  # seven times eight numbers at most
        moves[row["from_class"]][-1 if row["to_class"] is None else row["to_class"]] = row["moves"]
    stay = [[float(a == b) for b in states] for a in states]
    rates = [[n / sum(row) for n in row] if sum(row) else stay[i] for i, row in enumerate(moves)] + [stay[-1]]
    later = stay
    for _ in range(horizon):
        later = [[sum(row[k] * rates[k][j] for k in range(len(states))) for j in range(len(states))] for row in later]
    rows = [(a, b, moves[i][j], rates[i][j] if sum(moves[i]) else None, later[i][j]) for i, a in enumerate(CLASSES) for j, b in enumerate(states)]
    return snapshots.sparkSession.createDataFrame(rows, "from_class string, to_class string, moves bigint, move_rate double, later_rate double")


def peak_exposure(loans: DataFrame) -> DataFrame:
    """The largest amount that each borrower had on loan at one time, its first moment, and the loans open then.

    Each loan counts in full from its disbursal until it is closed.  Openings and closings of one
    moment are folded first, so a loan that replaces another doesn't overlap with it.
    """
    closed = lower_equals(F.col("status"), "closed")
    amount = F.coalesce("sanctioned_amount", F.lit(0.0)).cast("decimal(24,6)")
    opened = loans.filter(F.col("disbursed_at").isNotNull() & (~closed | (F.col("updated_at") > F.col("disbursed_at"))))
    event = lambda at, sign: F.struct(F.col(at).alias("at"), (amount * sign).cast("decimal(24,6)").alias("amount"), F.lit(sign).alias("loans"))
    events = F.when(closed, F.array(event("disbursed_at", 1), event("updated_at", -1))).otherwise(F.array(event("disbursed_at", 1)))
    moments = opened.select("member_id", F.inline(events)).groupBy("member_id", "at").agg(F.sum("amount").alias("amount"), F.sum("loans").alias("loans"))
    so_far = Window.partitionBy("member_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    totals = moments.select("member_id", "at", F.round(F.sum("amount").over(so_far), 2).alias("total"), F.sum("loans").over(so_far).alias("open_loans"))
    best = F.min(F.struct((-F.col("total")).alias("negative"), "at", "open_loans"))
    return totals.filter("open_loans > 0").groupBy("member_id").agg(best.alias("best")).select(
        "member_id", (-F.col("best.negative")).cast("double").alias("peak_amount"), F.col("best.at").alias("peak_at"), "best.open_loans")


def cut_into_periods(labelled: np.ndarray, defaults: np.ndarray, penalty: float) -> list[int]:
    """First months of the periods that describe a series of default rates best.

    A period costs twice the negative log-likelihood of its own rate, and each one after the first ``penalty`` more.
    Totals within ``TIE`` of the lowest are equal; then fewer periods win, and then the earlier next start.
    """
    months = len(labelled)
    n, d = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (labelled, defaults))
    rows, bad = n[None, :] - n[:, None], d[None, :] - d[:, None]
    share = lambda part: np.where(part > 0, part * np.log(np.maximum(part, 1) / np.maximum(rows, 1)), 0.0)
    cost = np.where(np.tri(months + 1, dtype=bool), np.inf, -2 * (share(bad) + share(rows - bad)))  # from one month up to another

    rest = [cost[:, -1]]  # lowest cost from each month to the end, in 1, 2, ... periods
    while len(rest) < months and penalty * len(rest) <= rest[0][0] + TIE:
        rest.append((cost + rest[-1][None, :]).min(axis=1))
    totals = np.array([r[0] + penalty * k for k, r in enumerate(rest)])
    periods = int(np.argmax(totals <= totals.min() + TIE))
    starts, spent, most = [0], penalty * periods, totals.min() + TIE
    for left in reversed(range(periods)):
        then = int(np.argmax(spent + cost[starts[-1]] + rest[left] <= most))
        spent += cost[starts[-1], then]
        starts.append(then)
    return starts


def default_rate_breaks(spine: DataFrame, penalty: float = 6.0) -> DataFrame:
    """Periods of months of disbursal in which a branch's first-payment default rate stayed at one level.

    A branch comes to its task as one row a month, however many loans it has.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("disbursed_at") / 86_400_000_000).cast("int")), "month")
    months = spine.filter("disbursed_at is not null").groupBy("branch_id", month.alias("month")).agg(
        F.count("*").alias("labelled"), F.sum("fpd").alias("defaults"))

    def cut(branch: pd.DataFrame) -> pd.DataFrame:
        branch = branch.sort_values("month", ignore_index=True)
        starts = cut_into_periods(branch["labelled"].to_numpy(), branch["defaults"].to_numpy(), penalty)
        period = np.searchsorted(starts, np.arange(len(branch)), side="right")
        found = branch.groupby(period).agg(branch_id=("branch_id", "first"), first_month=("month", "first"), last_month=("month", "last"),
                                           labelled=("labelled", "sum"), defaults=("defaults", "sum"))
        return found.assign(default_rate=found["defaults"] / found["labelled"])

    return months.groupBy("branch_id").applyInPandas(
        cut, "branch_id bigint, first_month date, last_month date, labelled bigint, defaults bigint, default_rate double")


# ---- equivalent SQL (DuckDB, as-of 2025-09-01 00:00 UTC, grace 5 days, horizon 4)

DEFAULT_SURVIVAL_CURVE_SQL = f"""WITH due AS (
  SELECT loan_id, {utc_midnight_sql('due_date')} + INTERVAL 5 DAY AS deadline, {PAID_TIME_EXPR} AS paid_time
  FROM loan_installments WHERE due_date IS NOT NULL
), watched AS (
  SELECT loan_id, min(deadline) FILTER (WHERE deadline < {AS_OF_SQL_LITERAL} AND (paid_time IS NULL OR paid_time > deadline)) AS first_missed,
         max(deadline) AS last_deadline
  FROM due GROUP BY loan_id
), ages AS (
  SELECT CAST({days_sql(f'coalesce(first_missed, least(last_deadline, {AS_OF_SQL_LITERAL}))', 'disbursed_at')} AS BIGINT) AS age_days, first_missed
  FROM loan_accounts JOIN watched ON loan_id = id WHERE disbursed_at < {AS_OF_SQL_LITERAL}
), misses AS (
  SELECT age_days, count(*) AS missed, (SELECT count(*) FROM ages b WHERE b.age_days >= a.age_days) AS at_risk
  FROM ages a WHERE first_missed IS NOT NULL GROUP BY age_days
)
SELECT age_days, at_risk, missed, product(1 - missed / at_risk) OVER (ORDER BY age_days) AS survival FROM misses"""

_OLDEST_CLASS = " ".join(f"WHEN overdue_{c} > 0 THEN {i}" for i, c in reversed(list(enumerate(OVERDUE_CLASSES, 1))))
_STATES = ", ".join(f"({i}, '{c}')" for i, c in enumerate([*CLASSES, GONE]))
AGEING_ROLL_RATES_SQL = f"""WITH states(i, name) AS (VALUES {_STATES}),
classes AS (
  SELECT loan_account_id, snapshot_date, max(CASE {_OLDEST_CLASS} ELSE 0 END) AS class FROM loan_ageing_snapshot GROUP BY ALL
), dates AS (SELECT a.snapshot_date, min(b.snapshot_date) AS next_date
  FROM classes a JOIN (SELECT DISTINCT snapshot_date FROM classes) b ON b.snapshot_date > a.snapshot_date GROUP BY a.snapshot_date),
moved AS (
  SELECT a.class AS a, coalesce(b.class, 7) AS b, count(*) AS moves
  FROM classes a JOIN dates d USING (snapshot_date)
  LEFT JOIN classes b ON b.loan_account_id = a.loan_account_id AND b.snapshot_date = d.next_date GROUP BY ALL
), grid AS (
  SELECT f.i AS a, t.i AS b, coalesce(moves, 0) AS moves, sum(coalesce(moves, 0)) OVER (PARTITION BY f.i) AS total
  FROM states f CROSS JOIN states t LEFT JOIN moved ON moved.a = f.i AND moved.b = t.i
), one AS (SELECT a, b, CASE WHEN total > 0 THEN moves / total WHEN a = b THEN 1.0 ELSE 0.0 END AS rate FROM grid),
two AS (SELECT x.a, y.b, sum(x.rate * y.rate) AS rate FROM one x JOIN one y ON x.b = y.a GROUP BY ALL),
four AS (SELECT x.a, y.b, sum(x.rate * y.rate) AS rate FROM two x JOIN two y ON x.b = y.a GROUP BY ALL)
SELECT f.name AS from_class, t.name AS to_class, CAST(moves AS BIGINT) AS moves, CASE WHEN total > 0 THEN moves / total END AS move_rate,
       four.rate AS later_rate
FROM grid JOIN four USING (a, b) JOIN states f ON f.i = a JOIN states t ON t.i = b WHERE a < 7"""

PEAK_EXPOSURE_SQL = """WITH open_loans AS (
  SELECT member_id, disbursed_at AS opened, CASE WHEN lower(status) = 'closed' THEN updated_at END AS closed,
         CAST(coalesce(sanctioned_amount, 0) AS DECIMAL(24, 6)) AS amount
  FROM loan_accounts WHERE disbursed_at IS NOT NULL
), held AS (SELECT * FROM open_loans WHERE closed IS NULL OR closed > opened),
moments AS (SELECT DISTINCT member_id, opened AS moment FROM held UNION SELECT member_id, closed FROM held WHERE closed IS NOT NULL),
totals AS (
  SELECT m.member_id, m.moment, round(sum(h.amount), 2) AS total, count(*) AS n
  FROM moments m JOIN held h ON h.member_id = m.member_id AND h.opened <= m.moment AND (h.closed IS NULL OR h.closed > m.moment) GROUP BY ALL
)
SELECT member_id, CAST(total AS DOUBLE) AS peak_amount, moment AS peak_at, n AS open_loans
FROM totals QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY total DESC, moment) = 1"""
