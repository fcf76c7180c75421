"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tilth.session import using_settings
from tilth.sources.files import hadoop_path

# A table's shuffle files are not read again once it is written, so they can be deleted immediately.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tilth-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tilth/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` eagerly and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Context manager that stores compressed temporary tables in a new directory and deletes it on exit.

    Unlike checkpoints, these tables support column pruning and have size statistics. Any result used
    after the ``with`` block must be materialised inside it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = make_unique_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        file_system, path = hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a temporary Parquet table and return a DataFrame that reads from it."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with using_settings(self._spark, SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently; wait for all, then return the results or raise the first failure."""

    def run_action(action: Callable[[], object]) -> object:
        # A new thread has no active session, which Spark needs to resolve session-registered data sources.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
    return [future.result() for future in futures]
