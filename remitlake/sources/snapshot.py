"""A read-only snapshot of the company's data: a folder with one Parquet dataset per table.

A warehouse root can also be read as a snapshot of its staging tables and mart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from remitlake.schemas import CURRENCIES, GLOBAL_METRICS, LINES, MESSAGES, TRANSACTIONS
from remitlake.sources.filesystem import Location
from remitlake.sources.streams import replay
from remitlake.sources.warehouse import Warehouse

_LINE_TABLES = {"rates": "rate_lines", "transactions": "transaction_lines"}


@dataclass(frozen=True)
class Snapshot:
    """Reads each table with an explicit schema, so no file is scanned until it is needed."""

    spark: SparkSession
    folder: str

    def _location(self, table: str) -> Location:
        return Location(self.spark, str(self.folder)) / f"{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(table).uri)

    @property
    def warehouse(self) -> Warehouse | None:
        """The warehouse rooted at this folder, or None if the folder is not a warehouse root."""
        root = Location(self.spark, str(self.folder))
        return Warehouse(root) if (root / "staging").exists() else None

    @property
    def transactions(self) -> DataFrame:
        """Staged transaction status records."""
        if warehouse := self.warehouse:
            return warehouse.transactions.read()
        return self._read("stg_transactions", TRANSACTIONS.schema)

    @property
    def rates(self) -> DataFrame:
        """Staged exchange rates for directed currency pairs."""
        if warehouse := self.warehouse:
            return warehouse.rates.read()
        return self._read("stg_currencies", CURRENCIES.schema)

    @property
    def mart(self) -> DataFrame:
        """The data mart as of the snapshot."""
        if warehouse := self.warehouse:
            return warehouse.mart.read()
        return self._read("mart_prior", GLOBAL_METRICS.schema)

    @property
    def messages(self) -> DataFrame:
        """Archived messages from the streaming topic."""
        return self._read("topic_messages", MESSAGES)

    def lines(self, dataset: str) -> DataFrame:
        """Read the archived ``rates`` or ``transactions`` landing files, one row per line."""
        return self._read(_LINE_TABLES[dataset], LINES)

    def stream_transactions(self) -> DataFrame:
        """Replay `transactions` as a stream of micro-batches."""
        return replay(self._location("stg_transactions"), TRANSACTIONS.schema)

    def stream_messages(self) -> DataFrame:
        """Replay `messages` as a stream of micro-batches."""
        return replay(self._location("topic_messages"), MESSAGES)
