"""Each query with equivalent SQL returns the same rows as DuckDB over the sf0.01 tables."""

import pytest

import compare
from grouplend import equivalent_sql
from grouplend.plans import from_path

CASES = sorted(equivalent_sql.collect())


@pytest.fixture(scope="module")
def duck(sf01):
    return compare.duckdb_over(sf01)


@pytest.mark.parametrize("name", CASES)
def test_matches_equivalent_sql(spark, sf01, duck, name):
    query = getattr(from_path, name)
    only_spark, only_duck, _ = compare.diff(query(spark, sf01), duck, equivalent_sql.collect()[name])
    assert not only_spark and not only_duck, (only_spark, only_duck)


def test_every_equivalent_sql_has_a_query():
    missing = [n for n in CASES if not hasattr(from_path, n)]
    assert not missing
