"""Warehouse tables and their storage layout.

::

    staging/transactions, staging/currencies    accepted rows, partitioned by day and load
    mart/global_metrics                         daily metrics, partitioned by day
    quarantine/<dataset>                        rejected lines and messages, partitioned by load
    load_log/<dataset>                          load results for each delivered file
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from remitlake.schemas import (
    COUNT,
    DATASETS,
    DATE,
    GLOBAL_METRICS,
    LINES,
    TEXT,
    TIME,
    TableSpec,
    build_schema,
)
from remitlake.sources.filesystem import Location
from remitlake.sources.scratch import scratch_folder
from remitlake.sources.tables import (
    COPIES_COLUMN,
    LOAD_ID_COLUMN,
    DayPartitionedTable,
    LoadPartitionedTable,
)

REJECTED_LINES = build_schema(
    dataset=TEXT,
    delivery_date=DATE,
    object_key=TEXT,
    line_no=COUNT,
    reason=TEXT,
    line_text=TEXT,
)
REJECTED_MESSAGES = build_schema(
    msg_partition=COUNT, msg_offset=COUNT, received_at=TIME, reason=TEXT, msg_value=TEXT
)
LOAD_LOG = build_schema(
    delivery_date=DATE,
    dataset=TEXT,
    object_key=TEXT,
    mark=TIME,
    lines_read=COUNT,
    rejected=COUNT,
    skipped=COUNT,
    appended=COUNT,
    file_version=TEXT,
)

INITIAL_LOAD_ID = "opening"
_RESERVED_COLUMNS = {
    "day",
    LOAD_ID_COLUMN,
    COPIES_COLUMN,
    "file_version",
    "reason",
    *LINES.names,
}


@dataclass(frozen=True)
class LoadTarget:
    """A dataset's load destination: target table, columns to load, quarantine and load log."""

    dataset: str
    spec: TableSpec
    columns: list[str]
    table: LoadPartitionedTable
    quarantine: LoadPartitionedTable
    load_log: LoadPartitionedTable


class Warehouse:
    """Provides access to the tables under a root directory. Each is created on first write."""

    def __init__(self, root: Location) -> None:
        self.spark = root.spark
        self.root = root
        self.targets = {
            dataset: self.target(dataset, spec) for dataset, spec in DATASETS.items()
        }
        self.staging = {
            dataset: target.table for dataset, target in self.targets.items()
        }
        self.transactions = self.staging["transactions"]
        self.rates = self.staging["rates"]
        self.mart = DayPartitionedTable(
            root / "mart" / GLOBAL_METRICS.name,
            GLOBAL_METRICS.schema,
            GLOBAL_METRICS.time_column,
            GLOBAL_METRICS.cluster_by,
        )
        self.quarantine = {
            dataset: target.quarantine for dataset, target in self.targets.items()
        }
        self.rejected_messages = LoadPartitionedTable(
            root / "quarantine" / "messages", REJECTED_MESSAGES
        )
        self.load_log = {
            dataset: target.load_log for dataset, target in self.targets.items()
        }

    def target(
        self,
        dataset: str,
        spec: TableSpec,
        columns: Sequence[str] | None = None,
        namespace: str = "staging",
    ) -> LoadTarget:
        """Build a dataset's load target for any table spec, stored at ``<namespace>/<name>``."""
        if reserved := _RESERVED_COLUMNS.intersection(map(str.lower, spec.columns)):
            raise ValueError(
                f"the loaders keep the column names {sorted(reserved)} for themselves"
            )
        is_standard = namespace == "staging" and DATASETS.get(dataset) == spec
        audit_table_name = dataset if is_standard else f"{namespace}.{spec.name}"
        location = self.root / namespace / spec.name
        return LoadTarget(
            dataset,
            spec,
            spec.column_list(columns),
            LoadPartitionedTable(
                location, spec.schema, spec.time_column, spec.cluster_by
            ),
            LoadPartitionedTable(
                self.root / "quarantine" / audit_table_name, REJECTED_LINES
            ),
            LoadPartitionedTable(self.root / "load_log" / audit_table_name, LOAD_LOG),
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space for running a job against a snapshot."""
        return cls(scratch_folder(spark, "warehouse"))

    def catalog_tables(
        self, prefix: str
    ) -> dict[str, LoadPartitionedTable | DayPartitionedTable]:
        """Return staging and mart tables by qualified name, such as ``<prefix>_mart.<table>``."""
        tables = [self.transactions, self.rates, self.mart]
        return {
            f"{prefix}_{t.location.parent.name}.{t.location.name}": t for t in tables
        }

    def recreate(self, prefix: str) -> None:
        """Drop the staging and mart tables if they exist and recreate them in the catalog.

        The load logs are also truncated so that every delivery can be reloaded.
        """
        tables = self.catalog_tables(prefix)
        for name in tables:
            self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
        for table in (*self.load_log.values(), *tables.values()):
            table.truncate()
        self.update_catalog(prefix)

    def update_catalog(self, prefix: str) -> None:
        """Register staging and mart tables in the catalog if missing, and sync their partitions."""
        for name, table in self.catalog_tables(prefix).items():
            table.location.make_folder()
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
                {
                    "name": name.partition(".")[0],
                    "folder": table.location.parent.absolute_uri(),
                },
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.stored_schema.toDDL()}) "
                f"USING parquet PARTITIONED BY ({', '.join(table.partition_by)}) LOCATION :folder",
                {"name": name, "folder": table.location.absolute_uri()},
            )
            self.spark.sql(
                "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name}
            )
