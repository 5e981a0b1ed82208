"""Table maintenance jobs: reset, late-arriving row recovery, compaction and storage layout."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import StructField

from remitlake.functions.money import coalesce_zero
from remitlake.jobs import job
from remitlake.operators.conform import validate_lines, is_accepted_line
from remitlake.operators.frames import repeat_rows, union_all
from remitlake.plans.ingest import RUN_PREFIX, load_checked_lines, restore_staging
from remitlake.schemas import COUNT, CURRENCIES, TRANSACTIONS
from remitlake.sources.filesystem import Location
from remitlake.sources.layout import (
    read_clustered,
    read_bucketed,
    write_clustered,
    write_bucketed,
)
from remitlake.sources.scratch import materialize, scratch_folder
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import (
    COPIES_COLUMN,
    Day,
    LoadPartitionedTable,
    collect_distinct_days,
)
from remitlake.sources.warehouse import INITIAL_LOAD_ID, LoadTarget, Warehouse
from remitlake.streaming.runner import STREAM_PREFIX

log = logging.getLogger(__name__)

_DELIVERY_LOAD_ID_PATTERN = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}")


@dataclass(frozen=True)
class RecoveryResult:
    """The recovered rows and the mart days that now need a refresh."""

    rows: DataFrame
    days: set[Day]


def recover_late_rows(
    staging: LoadPartitionedTable, validated_lines: DataFrame
) -> RecoveryResult:
    """Append late-arriving rows that loads skipped for being at or before the watermark.

    Deliveries overlap, so a row's expected count is its maximum count in any single delivery.
    Only copies missing from staging are appended, so rerunning or resuming is idempotent.
    """
    staging.finish_interrupted()
    columns = staging.schema.names
    delivered = validated_lines.filter(is_accepted_line()).select(
        *columns, "delivery_date"
    )
    staged = staging.read(collect_distinct_days(delivered, staging.time_column))

    is_staged = col("delivery_date").isNull()
    copies = col("count")
    missing_copies = F.max(when(~is_staged, copies)) - coalesce_zero(
        F.max(when(is_staged, copies))
    )
    missing_rows = materialize(
        union_all([delivered, staged])
        .groupBy(*columns, "delivery_date")
        .count()
        .groupBy(*columns)
        .agg(
            missing_copies.alias("missing_copies"),
            F.min("delivery_date").alias("first_delivery"),
        )
        .filter(col("missing_copies") > 0)
    )
    days = collect_distinct_days(missing_rows, staging.time_column)
    if days:
        staging.append(
            repeat_rows(missing_rows, "missing_copies"), f"recovery-{uuid.uuid4().hex}"
        )
        log.warning(
            "recovered late rows; refresh the mart for %s", sorted(map(str, days))
        )
    return RecoveryResult(missing_rows, days)


def compact(
    target: LoadTarget, days: Collection[Day] | None = None, drop_repeats: bool = False
) -> None:
    """Compact a table's loads in place into a few files per day, for the given days or all days.

    ``drop_repeats`` deduplicates identical rows, which the next refresh propagates to the mart.
    Loads that a restart may rewrite are excluded: those not yet in the load log, and the last
    batch of each stream.
    """
    target.table.finish_interrupted()
    logged_loads = target.load_log.loads()
    logged_loads |= {
        day.isoformat()
        for day in collect_distinct_days(target.load_log.read(), "delivery_date")
    }
    unlogged_loads, last_batches = set(), {}
    for load_id in sorted(target.table.loads() - logged_loads):
        if load_id.startswith(STREAM_PREFIX):
            last_batches[load_id.rpartition("-")[0]] = load_id
        elif load_id.startswith(RUN_PREFIX) or _DELIVERY_LOAD_ID_PATTERN.fullmatch(
            load_id
        ):
            unlogged_loads.add(load_id)
    target.table.compact(
        days, unlogged_loads.union(last_batches.values()), drop_repeats
    )


def describe_columns(spark: SparkSession, table: str) -> DataFrame:
    """List a catalog table's declared columns with their constraints and the table's row count."""
    df = spark.table(table)
    column_structs = [
        _column_metadata_struct(field)
        for field in df.schema
        if "comment" in field.metadata
    ]
    table_name = lit(table.rpartition(".")[2]).alias("table_name")
    return df.agg(F.count("*").alias("rows")).select(
        table_name, inline(array(*column_structs)), "rows"
    )


def _column_metadata_struct(field: StructField) -> Column:
    constraints = json.loads(field.metadata["comment"])
    return struct(
        lit(constraints["ordinal"]).alias("ordinal"),
        lit(field.name).alias("column_name"),
        lit(field.dataType.simpleString()).alias("data_type"),
        lit(constraints["max_length"]).cast("int").alias("max_length"),
        lit(constraints["required"]).alias("required"),
    )


def make_catalog_name(folder: Location) -> str:
    """Derive a catalog identifier from a scratch folder's unique name."""
    return folder.name.replace("-", "_")


@job
def recreate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset staging and mart to empty tables and list their columns and constraints."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = restore_staging(snapshot)
    warehouse.mart.fill(snapshot.mart)
    prefix = make_catalog_name(warehouse.root)
    counts_before = {
        name: table.read().count()
        for name, table in warehouse.catalog_tables(prefix).items()
    }
    warehouse.recreate(prefix)
    return union_all(
        describe_columns(spark, name)
        .withColumns({"rows_before": lit(count).cast(COUNT), "rows_after": col("rows")})
        .drop("rows")
        for name, count in counts_before.items()
    )


@job
def late_row_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries incrementally, then recover and return the skipped late-arriving rows."""
    warehouse = Warehouse.in_scratch(spark)
    lines = Snapshot(spark, data_dir).lines("transactions")
    validated_lines = materialize(validate_lines(lines, TRANSACTIONS))
    load_checked_lines(warehouse.targets["transactions"], validated_lines)
    return recover_late_rows(warehouse.transactions, validated_lines).rows


@job
def compact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and deduplicate a copy of the staging table, keeping each row's occurrence count."""
    target = Warehouse.in_scratch(spark).targets["transactions"]
    target.table.append(
        Snapshot(spark, data_dir).transactions, INITIAL_LOAD_ID, day_sizes={}
    )
    compact(target, drop_repeats=True)
    return target.table.read_counted().select(*TRANSACTIONS.columns, COPIES_COLUMN)


@job
def segmented_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both staging tables bucketed by their keys and report each key's bucket."""
    snapshot = Snapshot(spark, data_dir)
    folder = scratch_folder(spark, "segmented")
    bucketed_dfs = []
    for spec, df in (
        (TRANSACTIONS, snapshot.transactions),
        (CURRENCIES, snapshot.rates),
    ):
        table = f"{make_catalog_name(folder)}_{spec.name}"
        write_bucketed(df, table, folder / spec.name, spec.cluster_by)
        labels = {"table_name": lit(spec.name), "key_time": col(spec.time_column)}
        bucketed_dfs.append(read_bucketed(spark, table).withColumns(labels))
    keys = ["table_name", "key_time", "operation_id"]
    key_buckets = (
        union_all(bucketed_dfs)
        .groupBy(*keys, "segment")
        .agg(F.count("*").alias("row_count"))
    )
    return key_buckets.select(*keys, "row_count", "segment")


@job
def clustered_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sorted, segmented copies of both staging tables and return the transactions copy."""
    snapshot = Snapshot(spark, data_dir)
    folder = scratch_folder(spark, "clustered")
    for spec, df in (
        (TRANSACTIONS, snapshot.transactions),
        (CURRENCIES, snapshot.rates),
    ):
        write_clustered(
            df,
            folder / spec.name,
            columns=spec.columns,
            order_by=spec.cluster_by,
            distribute_by=spec.cluster_by,
            time_column=spec.time_column if spec is TRANSACTIONS else None,
        )
    return read_clustered(folder / TRANSACTIONS.name, TRANSACTIONS.schema)
