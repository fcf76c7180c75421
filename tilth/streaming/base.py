"""Base class and shared configuration for streaming tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tilth.session import using_settings
from tilth.sources.tables import STREAM_BATCH_BYTES, stream_table
from tilth.workspace import make_unique_path

# Loads can arrive arbitrarily late, so streaming state never expires and is kept on disk.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingTable(ABC):
    """A table stored under ``folder`` and updated incrementally from the input tables in ``data_dir``.

    The checkpoint, also under ``folder``, records which files each micro-batch read. Spark replays
    an unfinished micro-batch on restart, so ``apply`` must be idempotent.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str | None = None,
        batch_bytes: int = STREAM_BATCH_BYTES,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder or make_unique_path(spark, "stream")
        self.batch_bytes = batch_bytes

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Apply one micro-batch to the target table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the target table."""

    def source(self, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(self.spark, self.data_dir, table, self.batch_bytes)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. It keeps running if given a trigger interval such as ``"1 minute"``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        with using_settings(self.spark, ROCKSDB_STATE_STORE_CONF):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the table."""
        self.start().awaitTermination()
        return self.read()
