"""Tests that apply to every batch job."""

import inspect
from pathlib import Path

import pytest

from gleanmill.jobs import BATCH_JOBS

# These jobs report on columns, rules or placeholders, so they return rows even for empty input.
FIXED_ROW_COUNTS = {
    "build_star_schema": 2,
    "profile_activity_approx": 7,
    "profile_orders": 6,
    "validate_line_items": 7,
}

JOBS_WITH_SQL = [
    job
    for job in BATCH_JOBS
    if Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql").exists()
]


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_job_handles_empty_tables(spark, empty_dir, job):
    assert len(job(spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(job.__name__, 0)
