"""Each job equals its reference SQL, run on DuckDB over the same tables."""

import pytest

from foglamp import jobs
from foglamp.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duckdb_over, rows_of, same_rows, spark_rows


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    expected = duck.execute(REFERENCE_SQL[name]).df()
    cols = df.columns
    assert sorted(expected.columns) == sorted(cols)
    got, want = spark_rows(df, cols), rows_of(expected, cols)
    assert same_rows(got, want), diff(got, want)
