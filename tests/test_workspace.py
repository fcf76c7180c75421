"""Tests for checkpoint directories, materialisation and concurrent actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tilth.workspace import (
    materialise,
    make_unique_path,
    run_concurrently,
    get_checkpoint_dir,
)


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_unique_paths_use_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    assert make_unique_path(spark, "job").startswith("hdfs:///shared/tilth/job-")
    assert make_unique_path(spark, "job") != make_unique_path(spark, "job")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master, None))


def test_local_session_creates_checkpoint_dir():
    spark = session("local[2]", None)
    checkpoint_dir = get_checkpoint_dir(spark)
    assert Path(checkpoint_dir).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_materialise_writes_to_checkpoint_dir_and_truncates_lineage(spark, tmp_path):
    source_path = str(tmp_path / "source")
    spark.range(3).write.parquet(source_path)
    files_before = set(
        Path(get_checkpoint_dir(spark).removeprefix("file:")).rglob("part-*")
    )
    materialised = materialise(spark.read.parquet(source_path))
    spark.range(0).write.mode("overwrite").parquet(source_path)
    assert materialised.count() == 3
    assert (
        set(Path(get_checkpoint_dir(spark).removeprefix("file:")).rglob("part-*"))
        - files_before
    )


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(2).count())
        )
    assert results == [2]
