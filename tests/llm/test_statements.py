"""Tests that corpus jobs expressible in SQL match their reference queries run in DuckDB."""

import duckdb
import pytest

from tests.comparing import assert_same_rows
from tilth.llm import jobs


@pytest.mark.parametrize("job", [jobs.exact_copies, jobs.best_inner_products])
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(jobs.get_reference_sql(job.__name__)).to_arrow_table()
    result = job(spark, sample_dir).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *([row.values() for row in table.to_pylist()] for table in (result, expected))
    )
