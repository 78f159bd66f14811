"""Every job with an SQL statement of its result returns exactly what that SQL returns."""

from __future__ import annotations

import pytest

from plaudit import jobs
from plaudit.oracles import oracle_names, oracle_sql
from tests.compare import assert_same, duckdb_for


@pytest.mark.parametrize("name", oracle_names())
def test_job_matches_sql_sf001(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duckdb_for(sf001), oracle_sql(name))


@pytest.mark.parametrize("name", oracle_names())
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, duckdb_for(odd), oracle_sql(name))
