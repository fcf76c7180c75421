"""Test that every job with a reference SQL statement returns the same rows as that statement."""

import re

import pytest

from tests.comparing import assert_matches_reference_sql
from tests.plans import get_physical_plan
from tilth.catalogue import find_jobs

JOBS = find_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if job.statement]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert (
        assert_matches_reference_sql(
            JOBS[name].run(spark, data_dir), JOBS[name].statement, data_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_uses_only_equi_joins_and_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name].run(spark, empty_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_physical_plan(result_df)
    )
    if name in JOBS_WITH_SQL:
        assert_matches_reference_sql(result_df, JOBS[name].statement, empty_dir)
    else:
        assert result_df.collect() == []
