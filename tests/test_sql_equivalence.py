"""Test that every job with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from carelake.catalog import load_equivalent_sql, discover_jobs
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_equivalent_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_with_nulls_duplicates_and_skewed_patient_key(
    spark, rough_data, name
):
    assert_matches_sql(spark, JOBS_WITH_SQL[name], rough_data)
