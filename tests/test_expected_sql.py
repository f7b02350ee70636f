"""Every query that has expected SQL gives the same rows in Spark and DuckDB."""

from __future__ import annotations

import pytest

from tablefit.plans import queries
from tablefit.expected_sql import expected_sql

from compare import differences, duckdb_rows

SQL = expected_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_expected_sql(spark, sf01, name):
    _check(spark, sf01, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def _check(spark, sf_dir, name):
    df = getattr(queries, name)(spark, sf_dir)
    names, expected = duckdb_rows(sf_dir, SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in names]
    problems = differences(df.collect(), expected)
    assert not problems, "\n".join(problems)
