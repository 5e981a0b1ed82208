"""Warehouse table schemas: columns, data types, maximum lengths and required fields."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
COUNT = LongType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


@dataclass(frozen=True)
class Field:
    """A column definition with constraints that the loaders enforce because Parquet cannot.

    The loaders support `TEXT`, `NUMBER`, `COUNT` and `TIME`. Numbers must be ``finite`` by default.
    """

    name: str
    dtype: DataType
    max_length: int | None = None
    required: bool = False
    finite: bool = True

    def to_struct_field(self, ordinal: int) -> StructField:
        """Return a `StructField` whose comment holds the ordinal and constraints as JSON."""
        properties = {
            "ordinal": ordinal,
            "max_length": self.max_length,
            "required": self.required,
        }
        return StructField(
            self.name, self.dtype, metadata={"comment": json.dumps(properties)}
        )


@dataclass(frozen=True)
class TableSpec:
    """A table definition: fields in file order, time column, and sort and distribution keys."""

    name: str
    fields: tuple[Field, ...]
    time_column: str
    cluster_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [field.to_struct_field(n) for n, field in enumerate(self.fields, 1)]
        )

    def schema_for(self, columns: Sequence[str]) -> StructType:
        """Return the schema for ``columns``, in the given order."""
        return StructType([self.schema[name] for name in columns])

    def requiring_time(self) -> TableSpec:
        """Return a copy with the time column required, since incremental loads depend on it."""
        time_column = self.time_column
        fields = (
            replace(f, required=True) if f.name == time_column else f
            for f in self.fields
        )
        return replace(self, fields=tuple(fields))

    def column_list(self, columns: Sequence[str] | None) -> list[str]:
        """Validate and return the columns that a file's fields map to (default: all)."""
        selected_columns = list(self.columns if columns is None else columns)
        if unknown := [name for name in selected_columns if name not in self.columns]:
            raise ValueError(f"{self.name} has no columns {unknown}")
        if missing := [
            f.name for f in self.fields if f.required and f.name not in selected_columns
        ]:
            raise ValueError(f"{self.name} requires the columns {missing}")
        if len(set(selected_columns)) < len(selected_columns):
            raise ValueError(f"a column is listed twice in {selected_columns}")
        return selected_columns


TRANSACTIONS = TableSpec(
    name="transactions",
    fields=(
        Field("operation_id", TEXT, max_length=100, required=True),
        Field("account_number_from", TEXT, max_length=20),
        Field("account_number_to", TEXT, max_length=20),
        Field("currency_code", TEXT, max_length=3),
        Field("country", TEXT, max_length=40),
        Field("status", TEXT, max_length=12),
        Field("transaction_type", TEXT, max_length=20),
        Field("amount", NUMBER),
        Field("transaction_dt", TIME),
    ),
    time_column="transaction_dt",
    cluster_by=("transaction_dt", "operation_id"),
)

CURRENCIES = TableSpec(
    name="currencies",
    fields=(
        Field("currency_code", TEXT, max_length=3),
        Field("currency_code_with", TEXT, max_length=3),
        Field("date_update", TIME, required=True),
        Field("currency_code_div", NUMBER),
    ),
    time_column="date_update",
    cluster_by=("date_update",),
)

# Example of a user-defined table: payments with numeric account IDs and a custom column order.
PAYMENTS = TableSpec(
    name="payments",
    fields=(
        Field("booked_at", TIME, required=True),
        Field("payment_id", TEXT, max_length=36, required=True),
        Field("state", TEXT),
        Field("kind", TEXT),
        Field("amount", NUMBER),
        Field("currency", TEXT, max_length=3),
        Field("payer", COUNT, required=True),
        Field("payee", COUNT),
        Field("service", TEXT),
        Field("memo", TEXT),
    ),
    time_column="booked_at",
    cluster_by=("booked_at", "payment_id"),
)
PAYMENT_FILE_COLUMNS = (
    "payment_id",
    "payer",
    "payee",
    "currency",
    "service",
    "state",
    "kind",
    "amount",
    "booked_at",
)

MART_KEYS = ("date_update", "currency_from")

GLOBAL_METRICS = TableSpec(
    name="global_metrics",
    fields=(
        Field("date_update", DATE, required=True),
        Field("currency_from", TEXT, max_length=3),
        Field("amount_total", NUMBER),
        Field("cnt_transactions", COUNT),
        Field("avg_transactions_per_account", NUMBER),
        Field("cnt_accounts_make_transactions", COUNT),
    ),
    time_column="date_update",
    cluster_by=MART_KEYS,
)

# Maps each landing dataset to its target table, in load order.
DATASETS = {"rates": CURRENCIES, "transactions": TRANSACTIONS}

FILE_KEYS = ("delivery_date", "object_key")
LINES = build_schema(delivery_date=DATE, object_key=TEXT, line_no=COUNT, line_text=TEXT)
MESSAGES = build_schema(
    msg_offset=COUNT,
    msg_partition=COUNT,
    received_at=TIME,
    msg_key=TEXT,
    msg_value=TEXT,
)
