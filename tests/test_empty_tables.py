"""Source tables can be empty. Check that every job handles this without failing or emitting spurious rows."""

import pytest

from carelake.catalog import load_equivalent_sql, discover_jobs
from carelake.sources.schemas import SCHEMAS
from tests.support import SAMPLE_TABLES, assert_matches_sql, write_tables

# Jobs with no SQL equivalent that report on a fixed set of items, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "quality_gate": 5,
    "quality_failures": 32,
    "kpi_target_review": 16,
    "executive_action_brief": 1,
    "staffing_by_weekday": 7,
    "readmission_feature_importance": 8,
    "synthetic_admissions_review": 1,
}


@pytest.mark.parametrize(
    ("name", "job"), discover_jobs().items(), ids=list(discover_jobs())
)
def test_job_runs_on_empty_tables(spark, tmp_path, name, job):
    if load_equivalent_sql(job):
        assert_matches_sql(
            spark, job, write_tables(tmp_path, **dict.fromkeys(SAMPLE_TABLES, []))
        )
    else:
        data_dir = write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []))
        assert len(job(spark, data_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )
