"""Parallel bulk loads, appends and partitioned reads over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from remitlake.operators.conform import exceeds_max_length
from remitlake.operators.frames import empty_frame
from remitlake.schemas import TableSpec
from remitlake.session import is_local
from remitlake.sources.scratch import (
    materialize,
    materialize_with_count,
    temporary_folder,
)

SETTINGS_PREFIX = "spark.remitlake.jdbc."
ROW_ID = "row_id"
_ROW_ID_RANGE = (-(2**63), 2**63 - 1)


@dataclass(frozen=True)
class Database:
    """A JDBC URL with Spark's JDBC options, such as ``user`` and ``password``."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Build from the ``spark.remitlake.jdbc.*`` settings, using `embedded` if no URL is set."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        connections = int(options.pop("connections", cls.connections))
        url = options.pop("url") if "url" in options else cls.embedded(spark).url
        return cls(spark, url, options, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database. It opens no port and works only in local mode."""
        if not is_local(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that executors can reach"
            )
        folder = urlparse(temporary_folder(spark, "database").uri).path
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{folder}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{folder}/data;create=true")

    def bulk_load(self, df: DataFrame, spec: TableSpec, table: str) -> DataFrame:
        """Recreate the table, load the valid rows and return those that exceed a length limit.

        Adds an indexed ``row_id`` column that is unique, uniformly distributed and stable across
        task retries. Readers partition on it. It also identifies duplicates from a task that
        committed but was retried before reporting success; those rows are deleted and reloaded.
        """
        flagged_df = df.select(
            *spec.columns,
            xxhash64(monotonically_increasing_id()).alias(ROW_ID),
            exceeds_max_length(spec).alias("_too_wide"),
        )
        flagged_df = materialize(flagged_df)
        valid_df = flagged_df.filter(~col("_too_wide")).drop("_too_wide")
        self._write(valid_df, spec, table, "overwrite")
        self.create_index(table, ROW_ID)
        self.remove_repeats(valid_df, spec, table)
        return flagged_df.filter("_too_wide").select(*spec.columns)

    def create_table(self, spec: TableSpec, table: str) -> None:
        """Create an empty table with only the declared columns and an index on its time column."""
        self._write(empty_frame(self.spark, spec.schema), spec, table, "error")
        self.create_index(table, spec.time_column)

    def create_index(self, table: str, column: str) -> None:
        """Index a column so that range queries avoid a full table scan."""
        index_name = f"ix_{uuid.uuid4().hex[:24]}"
        self._execute(f"CREATE INDEX {index_name} ON {table} ({self._quoted(column)})")

    def append(
        self, df: DataFrame, spec: TableSpec, table: str, columns: Sequence[str]
    ) -> None:
        """Atomically append rows within the length limits to a table, writing only ``columns``.

        Tasks commit independently, so they write to a staging table, and a single INSERT then
        copies the rows into the existing target table.
        """
        staging_spec = replace(
            spec, fields=tuple(f for f in spec.fields if f.name in columns)
        )
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        column_list = ", ".join(map(self._quoted, columns))
        self._write(
            empty_frame(self.spark, staging_spec.schema),
            staging_spec,
            staging_table,
            "error",
        )
        try:
            self.bulk_load(df, staging_spec, staging_table)
            self._execute(
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def time_span(
        self, table: str, time_column: str
    ) -> tuple[datetime | None, datetime | None]:
        """Return the minimum and maximum of ``time_column``, computed in the database."""
        quoted_col = self._quoted(time_column)
        return tuple(
            self.query(
                f"SELECT MIN({quoted_col}) AS a, MAX({quoted_col}) AS b FROM {table}"
            ).first()
        )

    def read_by_time(self, table: str, time_column: str) -> DataFrame:
        """Read a table in parallel, partitioned by time range. For tables without a ``row_id``."""
        min_time, max_time = self.time_span(table, time_column)
        quoted_col = self._quoted(time_column)
        predicates = ["1 = 1"]
        if min_time != max_time and self.connections > 1:
            stride = (max_time - min_time) / self.connections
            split_points = (min_time + stride * i for i in range(1, self.connections))
            bounds = [
                f"{{ts '{point.isoformat(' ', 'seconds')}'}}" for point in split_points
            ]
            predicates = [
                f"{quoted_col} < {bounds[0]} OR {quoted_col} IS NULL",
                f"{quoted_col} >= {bounds[-1]}",
            ]
            predicates += [
                f"{quoted_col} >= {low} AND {quoted_col} < {high}"
                for low, high in pairwise(bounds)
            ]
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": str(self.batch_size),
            **self.options,
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def remove_repeats(self, df: DataFrame, spec: TableSpec, table: str) -> None:
        """Deduplicate the table: delete all rows with a duplicate ID and reload them from ``df``."""
        expected_count = df.count()
        row_id = self._quoted(ROW_ID)
        duplicates_sql = (
            f"SELECT {row_id} FROM {table} GROUP BY {row_id} HAVING COUNT(*) > 1"
        )
        while (
            actual_count := self.query(f"SELECT COUNT(*) AS n FROM {table}").first()[0]
        ) != expected_count:
            duplicate_ids, duplicate_count = materialize_with_count(
                self.query(duplicates_sql)
            )
            if not duplicate_count:
                raise RuntimeError(
                    f"{table} holds {actual_count} rows instead of {expected_count}"
                )
            self._execute(f"DELETE FROM {table} WHERE {row_id} IN ({duplicates_sql})")
            self._write(
                df.join(duplicate_ids, ROW_ID, "left_semi"), spec, table, "append"
            )

    def read(
        self,
        table: str,
        partition_column: str = ROW_ID,
        bounds: tuple[object, object] = _ROW_ID_RANGE,
    ) -> DataFrame:
        """Read a full table in parallel, with one range of ``partition_column`` per connection."""
        partition_options = {
            "partitionColumn": partition_column,
            "lowerBound": bounds[0],
            "upperBound": bounds[1],
        }
        return self._reader(
            dbtable=table, numPartitions=self.connections, **partition_options
        ).drop(ROW_ID)

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database. Intended for small result sets."""
        return self._reader(query=sql)

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def _reader(self, **options: object) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=self.batch_size
        )
        return (
            reader.options(preferTimestampNTZ=True, **self.options)
            .options(**options)
            .load()
        )

    def _write(self, df: DataFrame, spec: TableSpec, table: str, mode: str) -> None:
        options = {"numPartitions": self.connections, "batchsize": self.batch_size}
        # On Derby, Spark binds null strings as CLOB, which VARCHAR columns reject.
        if not self.url.startswith("jdbc:derby:"):
            column_types = [
                f"{f.name} VARCHAR({f.max_length})" for f in spec.fields if f.max_length
            ]
            options["createTableColumnTypes"] = ", ".join(column_types)
        df.write.options(**options).options(**self.options).jdbc(self.url, table, mode)

    def _execute(self, sql: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(sql)
