"""Monotone risk bands against a direct solution of the same least-squares problem."""

import random

import pytest

from grouplend.operators.risk_bands import monotone_risk_bands


def direct_fit(points, rising):
    """Closest monotone function by the min-max formula: for each value, max over starts of min over ends of the mean."""
    values = sorted({v for v, _ in points})
    counts = [(sum(1 for v, _ in points if v == x), sum(y for v, y in points if v == x)) for x in values]
    sign = 1 if rising else -1
    mean = lambda a, b: sign * sum(d for _, d in counts[a : b + 1]) / sum(n for n, _ in counts[a : b + 1])
    fit = {x: sign * max(min(mean(a, b) for b in range(i, len(values))) for a in range(i + 1)) for i, x in enumerate(values)}
    return fit, sum((y - fit[v]) ** 2 for v, y in points)


def test_bands_equal_the_direct_solution(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        x = rng.randrange(30)
        fpd = int(rng.random() < 0.1 + 0.02 * x)
        rows.append((i, fpd, x, None if i % 7 == 0 else -x / 3 + 1e-9 * rng.random(), 5, None, float("nan"), "text"))
    names = ["up", "down", "constant", "missing", "not_a_number"]
    matrix = spark.createDataFrame(rows, "installment_id long, fpd int, up int, down double, constant long, missing double, "
                                         "not_a_number double, words string").repartition(5)
    got = {}
    for r in sorted(monotone_risk_bands(matrix).collect(), key=lambda r: (r["feature"], r["band"])):
        got.setdefault(r["feature"], []).append(r)
    assert set(got) == {"up", "down", "constant"}
    for feature, bands in got.items():
        at = 2 + names.index(feature)
        points = [(round(r[at], 6), r[1]) for r in rows if r[at] is not None]
        (up, up_error), (down, down_error) = direct_fit(points, True), direct_fit(points, False)
        direction, fit = ("falling", down) if up_error - down_error >= 1e-6 else ("rising", up)
        assert {b["direction"] for b in bands} == {direction} and [b["band"] for b in bands] == list(range(1, len(bands) + 1))
        for band in bands:
            inside = [(v, y) for v, y in points if band["min_value"] <= v <= band["max_value"]]
            assert (len(inside), sum(y for _, y in inside)) == (band["rows"], band["defaults"])
            assert all(fit[v] == pytest.approx(band["default_rate"]) for v, _ in inside)
        rates = [b["default_rate"] for b in bands]
        assert len(set(rates)) == len(rates) and sum(b["rows"] for b in bands) == len(points)
    assert got["up"][0]["direction"] == "rising" and got["down"][0]["direction"] == "falling" and len(got["constant"]) == 1


def test_no_rows_give_no_bands(spark):
    assert monotone_risk_bands(spark.createDataFrame([], "installment_id long, fpd int, x double")).count() == 0
    assert monotone_risk_bands(spark.createDataFrame([(1, 0, "a")], "installment_id long, fpd int, x string")).count() == 0
