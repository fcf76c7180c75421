"""Tests for spatial jobs on skewed synthetic data: a third of the sites are colocated and a third densely clustered."""

import random
from datetime import date

import pytest

from tests.building import dates, hour, append_tables, make_site
from tests.comparing import assert_matches_reference_sql
from tilth.catalogue import find_jobs
from tilth.operators import neighbours

SPATIAL_JOBS = {name: job for name, job in find_jobs().items() if job.area == "spatial"}


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    rng = random.Random(0)
    calendar = dates(date(1969, 12, 29), 6)
    positions = [(10.0, 20.0)] * 60 + [
        (rng.gauss(10.9, 0.01), rng.gauss(20, 0.01)) for _ in range(60)
    ]
    positions += [(rng.uniform(9, 12), rng.uniform(19, 21)) for _ in range(60)]
    rng.shuffle(positions)
    hourly_rows = [
        hour(
            site_id,
            day,
            temperature_2m=float(rng.randint(25, 40)),
            precipitation=rng.random(),
        )
        for site_id in range(len(positions))
        for day in rng.sample(calendar, 4)
    ]
    growing_period = {"sown_on": calendar[1], "harvested_on": calendar[4]}
    return append_tables(
        tmp_path_factory.mktemp("crowded"),
        hourly_data=hourly_rows,
        sites=[
            make_site(site_id, *position) for site_id, position in enumerate(positions)
        ],
        plantings=[
            {
                "planting_id": planting_id,
                "latitude": latitude + 0.1,
                "longitude": longitude,
                **growing_period,
            }
            for planting_id, (latitude, longitude) in enumerate(positions)
        ],
    )


@pytest.mark.parametrize("name", SPATIAL_JOBS)
def test_spatial_job_matches_reference_sql_on_skewed_data(
    spark, crowded_dir, monkeypatch, settings, name
):
    monkeypatch.setattr(neighbours, "TARGETS_PER_TASK", 8)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    job = SPATIAL_JOBS[name]
    assert (
        assert_matches_reference_sql(
            job.run(spark, crowded_dir), job.statement, crowded_dir
        )
        > 0
    )
