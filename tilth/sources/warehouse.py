"""The warehouse sink for published tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro", "delta")


@dataclass(frozen=True)
class Warehouse:
    """Tables that are fully overwritten on each write, in any format with a Spark connector.

    For file formats ``location`` is a directory. For ``jdbc`` it is a database schema, and for
    other connectors, such as ``bigquery``, the dataset. ``options`` are passed to the connector, and
    ``table_names`` overrides the default table names.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite a table; raises if the write fails."""
        df.write.format(self.format).options(**self._options(table)).mode(
            "overwrite"
        ).save()

    def read(self, table: str) -> DataFrame:
        """Read a table from the warehouse."""
        return (
            self.spark.read.format(self.format).options(**self._options(table)).load()
        )

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.overwrite(table, df)
        return self.read(table)

    def _options(self, table: str) -> dict[str, str]:
        separator = "/" if self.format in FILE_FORMATS else "."
        target = f"{self.location}{separator}{self.table_names.get(table, table)}"
        return {**self.options, "dbtable" if self.format == "jdbc" else "path": target}
