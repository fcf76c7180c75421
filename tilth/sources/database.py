"""Staging tables in a relational database, accessed over JDBC."""

import itertools
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tilth.session import get_settings_by_prefix
from tilth.sources.staging import conform
from tilth.workspace import is_local, make_unique_path

SETTINGS_PREFIX = "spark.tilth.jdbc."
MAX_WRITES = 3


@dataclass(frozen=True)
class DatabaseStaging:
    """Append-only tables without primary keys. ``properties`` holds credentials and other connection settings.

    Writes use at most ``connections`` concurrent connections, by default the cluster's core count; set it
    to what the database allows. Reads are split into at least as many partitions by site and ingestion
    time. Single-site tables are instead partitioned by ``years`` on the ``time`` string column.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int | None = None
    years: Sequence[int] = ()

    @classmethod
    def from_session(
        cls, spark: SparkSession, embedded_fallback: bool = False, **options
    ) -> "DatabaseStaging":
        """The database at ``spark.tilth.jdbc.url``, with the other ``spark.tilth.jdbc.*`` settings.

        For trials, a local session that names none may fall back to a new embedded database, which
        only its own process can see.
        """
        settings = get_settings_by_prefix(spark, SETTINGS_PREFIX)
        if "url" in settings:
            return cls(spark, settings.pop("url"), settings, **options)
        if not (embedded_fallback and is_local(spark)):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
            )
        return cls(
            spark,
            f"jdbc:derby:{make_unique_path(spark, 'database').removeprefix('file:')};create=true",
            **options,
        )

    def append(self, table: str, df: DataFrame, batch: str) -> None:
        """Append a named batch atomically and idempotently, creating the table on first write.

        Spark tasks commit independently, and commit again if they are retried. They therefore write to a
        temporary table, and a single transaction then publishes its rows and records the batch name.
        """
        batch_table = f"{table}_batches"
        if not self._exists(batch_table):
            self._execute(
                f'CREATE TABLE {_quote_identifier(batch_table)} ("batch" VARCHAR(200) PRIMARY KEY)'
            )
        if not self._scan(
            f'(SELECT * FROM {_quote_identifier(batch_table)} WHERE "batch" = {_quote_string(batch)}) noted'
        ).isEmpty():
            return
        temp_table = f"incoming_{uuid.uuid4().hex}"
        if self._exists(table):
            df = conform(df, self._scan(_quote_identifier(table)))
            columns = ", ".join(map(_quote_identifier, df.columns))
            publish_sql = f"INSERT INTO {_quote_identifier(table)} ({columns}) SELECT {columns} FROM {_quote_identifier(temp_table)}"
        else:
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self.url.startswith("jdbc:derby:")
                else "ALTER TABLE {} RENAME TO {}"
            )
            publish_sql = rename_sql.format(
                _quote_identifier(temp_table), _quote_identifier(table)
            )
        try:
            self._fill(temp_table, df)
            self._execute(
                f"INSERT INTO {_quote_identifier(batch_table)} VALUES ({_quote_string(batch)})",
                publish_sql,
            )
        finally:
            if self._exists(temp_table):
                self._execute(f"DROP TABLE {_quote_identifier(temp_table)}")

    def read(self, table: str) -> DataFrame:
        """Read a full table in parallel partitions; raises if the table does not exist."""
        predicate_groups = [
            _range_predicates(
                "time",
                [_quote_string(f"{year:04d}") for year in sorted(self.years)[1:]],
            )
        ]
        # Also partition by ingestion time to reduce skew from sites that are fetched repeatedly.
        columns = [
            name
            for name in self._scan(_quote_identifier(table)).columns
            if name in ("site_id", "ingested_at")
        ]
        if columns:
            bounds_sql = ", ".join(
                f'{agg}("{name}") AS "{agg}_{name}"'
                for name in columns
                for agg in ("MIN", "MAX")
            )
            bounds = self._scan(
                f"(SELECT {bounds_sql} FROM {_quote_identifier(table)}) extremes"
            ).first()
            predicate_groups += [
                _range_predicates(
                    name, self._boundaries(bounds[f"MIN_{name}"], bounds[f"MAX_{name}"])
                )
                for name in columns
            ]
        return self._scan(
            _quote_identifier(table),
            [
                " AND ".join(predicates)
                for predicates in itertools.product(*predicate_groups)
            ],
        )

    @property
    def _tasks(self) -> int:
        return self.connections or self.spark.sparkContext.defaultParallelism

    def _boundaries(
        self, low: int | datetime | None, high: int | datetime | None
    ) -> list[str]:
        num_ranges = 1 if low is None else math.ceil(self._tasks**0.5)
        return [
            _sql_literal(low + (high - low) * i // num_ranges)
            for i in range(1, num_ranges)
        ]

    def _fill(self, table: str, df: DataFrame) -> None:
        expected_count = df.count()
        for _ in range(MAX_WRITES):
            self._write(table, df, "overwrite")
            if (
                self._scan(
                    f'(SELECT COUNT(*) AS "stored" FROM {_quote_identifier(table)}) counted'
                ).first()[0]
                == expected_count
            ):
                return
        raise RuntimeError(
            f"{MAX_WRITES} writes in a row left another number of rows than {expected_count}"
        )

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        df.write.option("numPartitions", self._tasks).jdbc(
            self.url, _quote_identifier(table), mode, dict(self.properties)
        )

    def _scan(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        reader = self.spark.read.options(preferTimestampNTZ=True, fetchsize=10_000)
        return reader.jdbc(
            self.url, source, predicates=predicates, properties=dict(self.properties)
        )

    def _exists(self, table: str) -> bool:
        with self._transaction() as connection:
            return (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), table, None)
                .next()
            )

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a raw JDBC connection in a transaction. The JDBC driver jar must be on ``--driver-class-path``."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def _range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """Build range predicates such that every row, including those with nulls, matches exactly one."""
    if not boundaries:
        return ["1 = 1"]
    identifier = _quote_identifier(column)
    inner_ranges = [
        f"{identifier} >= {low} AND {identifier} < {high}"
        for low, high in itertools.pairwise(boundaries)
    ]
    return [
        f"({identifier} IS NULL OR {identifier} < {boundaries[0]})",
        *inner_ranges,
        f"{identifier} >= {boundaries[-1]}",
    ]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _sql_literal(value: int | datetime) -> str:
    return (
        f"{{ts '{value:%Y-%m-%d %H:%M:%S}'}}"
        if isinstance(value, datetime)
        else str(value)
    )


def _quote_string(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"
