"""Full refreshes, incremental refreshes and backfills of the mart from staging."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from remitlake.functions.money import coalesce_zero, sum_money
from remitlake.functions.times import day_literal, day_of
from remitlake.jobs import job
from remitlake.operators.frames import union_all
from remitlake.operators.merge import sql_merge_rows
from remitlake.plans.conversion import (
    BaseCodes,
    get_base_codes_from_summary,
    find_base_codes,
    aggregate_daily_with_rates,
)
from remitlake.plans.metrics import (
    compute_daily_activity,
    mart_keys,
    convert_activity,
    convert_activity_per_quote,
)
from remitlake.schemas import MART_KEYS
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import Day, DayPartitionedTable, TableVersion
from remitlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The days written by a refresh and the number of valid rows skipped for a null timestamp."""

    days: set[Day]
    undated_rows: int


def _build_refresh_result(days: set[Day], activity: DataFrame) -> RefreshResult:
    undated_rows = (
        activity.filter(col("day").isNull())
        .agg(coalesce_zero(F.sum("row_count")))
        .first()[0]
    )
    log.info("refreshed %d days of the mart", len(days))
    if undated_rows:
        log.warning(
            "%d valid rows have no time and are left out of the mart", undated_rows
        )
    return RefreshResult(days, undated_rows)


def _compute_metrics_for_range(
    transactions: DataFrame,
    rates: DataFrame,
    first_day: date,
    last_day: date,
    base_codes: BaseCodes | None,
) -> DataFrame:
    """Compute the mart rows for a date range in a single pass.

    If ``base_codes`` is given and the input has the ``day`` partition column, partitions outside
    the range are pruned. Without ``base_codes``, the same pass derives them from the full history.
    """
    day = col("day") if "day" in transactions.columns else day_of("transaction_dt")
    if base_codes is not None:
        transactions = transactions.filter(
            day.between(*map(day_literal, (first_day, last_day)))
        )
    activity = compute_daily_activity(transactions, days=(first_day, last_day))
    return convert_activity(activity, rates, base_codes)


def refresh_all(
    mart: DayPartitionedTable, transactions: DataFrame, rates: DataFrame
) -> RefreshResult:
    """Recompute and upsert every day. Mart rows with no matching source row are retained."""
    activity = compute_daily_activity(transactions)
    return _build_refresh_result(
        mart.upsert(convert_activity(activity, rates), MART_KEYS), activity
    )


def refresh_all_per_quote(
    mart: DayPartitionedTable, transactions: DataFrame, rates: DataFrame
) -> RefreshResult:
    """Refresh with plain SQL join and ``MERGE`` semantics, for parallel runs with a SQL system.

    See `convert_activity_per_quote` and `sql_merge_rows` for how this differs from `refresh_all`.
    """
    activity = compute_daily_activity(transactions)
    metrics = convert_activity_per_quote(activity, rates)
    return _build_refresh_result(
        mart.upsert(metrics, MART_KEYS, sql_merge_rows), activity
    )


def refresh_from_last_day(
    mart: DayPartitionedTable,
    transactions: DataFrame,
    rates: DataFrame,
    base_codes: BaseCodes | None = None,
) -> set[Day]:
    """Recompute the mart's last day, which may have been incomplete, and all later days."""
    mart.finish_interrupted()
    last_day = mart.read().agg(F.max("date_update")).first()[0] or date.min
    metrics = _compute_metrics_for_range(
        transactions, rates, last_day, date.max, base_codes
    )
    return mart.upsert(metrics, MART_KEYS)


def rebuild_range(
    mart: DayPartitionedTable,
    transactions: DataFrame,
    rates: DataFrame,
    first_day: date,
    last_day: date,
    base_codes: BaseCodes | None = None,
) -> None:
    """Overwrite an inclusive date range from staging, deleting mart rows with no source rows."""
    mart.finish_interrupted()
    existing_days = [day for day in mart.days() if first_day <= day <= last_day]
    metrics = _compute_metrics_for_range(
        transactions, rates, first_day, last_day, base_codes
    )
    mart.replace_days(metrics, existing_days)


class StagingChanges:
    """Changes to staging since the last successful `refresh_changed_days`.

    ``days`` holds the days with new transactions or rates, and ``base_codes`` covers the full
    history; only new loads are listed and read to find them. Both are None when a full refresh is
    required: on the first run, or when a new base code affects the conversion of every day.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._note = warehouse.mart.location / "_refreshed.json"
        self.days: set[Day] | None = None
        self.base_codes: list[str] | None = None

        checkpoint = self._note.read_json() or {}
        last_versions = {
            dataset: TableVersion(*pair)
            for dataset, pair in checkpoint.get("versions", {}).items()
        }
        self._versions, new_partitions = {}, {}
        for dataset, table in warehouse.staging.items():
            self._versions[dataset], new_partitions[dataset] = table.changes_since(
                last_versions.get(dataset)
            )
        if None in new_partitions.values() or checkpoint["base_codes"] is None:
            return
        codes = find_base_codes(
            warehouse.transactions.read_partitions(new_partitions["transactions"])
        )
        if isinstance(codes, list) and set(codes) <= set(checkpoint["base_codes"]):
            self.days = {
                partition.day
                for partitions in new_partitions.values()
                for partition in partitions
            }
            self.base_codes = checkpoint["base_codes"]

    def mark_refreshed(self, base_codes: BaseCodes) -> None:
        code_list = base_codes if isinstance(base_codes, list) else None
        self._note.write_json({"versions": self._versions, "base_codes": code_list})


def refresh_changed_days(warehouse: Warehouse) -> RefreshResult:
    """Read and upsert only the days with new transactions or rates since the last call.

    Distinct counts are not additive, so each changed day is recomputed in full. The checkpoint is
    written last, so a restart after an interruption reprocesses the same days.
    """
    for table in warehouse.staging.values():
        table.finish_interrupted()
    changes = StagingChanges(warehouse)
    if changes.days == set():
        return RefreshResult(set(), 0)
    activity = compute_daily_activity(warehouse.transactions.read(changes.days))
    base_codes = (
        get_base_codes_from_summary(activity)
        if changes.base_codes is None
        else changes.base_codes
    )
    metrics = convert_activity(activity, warehouse.rates.read(changes.days), base_codes)
    days = warehouse.mart.upsert(metrics, MART_KEYS)
    changes.mark_refreshed(base_codes)
    return _build_refresh_result(days, activity)


def preview_refresh(
    mart_rows: DataFrame, transactions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Dry-run `refresh_all`: report update, insert or keep per key, with old and new metrics."""
    new_metrics = aggregate_daily_with_rates(
        transactions, rates, amount=sum_money(col("amount")), new_count=count("*")
    ).select(
        *mart_keys(), (col("amount") * col("rate")).alias("new_total"), "new_count"
    )
    aggregates = {
        "old_rows": count_if(col("new_count").isNull()),
        "old_total": F.sum("amount_total"),
        "old_count": F.sum("cnt_transactions"),
        "new_total": F.sum("new_total"),
        "new_count": F.sum("new_count"),
    }
    action = (
        when(aggregates["new_count"].isNull(), "keep")
        .when(aggregates["old_rows"] > 0, "update")
        .otherwise("insert")
    )
    by_key = union_all([mart_rows, new_metrics]).groupBy(*MART_KEYS)
    return by_key.agg(
        action.alias("action"), *[expr.alias(name) for name, expr in aggregates.items()]
    )


def restore_mart(snapshot: Snapshot) -> DayPartitionedTable:
    """Create a writable copy of a snapshot's mart in scratch storage."""
    mart = Warehouse.in_scratch(snapshot.spark).mart
    mart.fill(snapshot.mart)
    return mart


def _read_prunable_transactions(
    snapshot: Snapshot,
) -> tuple[DataFrame, BaseCodes | None]:
    """Read transactions, plus the ``day`` column and stored base codes for a warehouse snapshot."""
    if (warehouse := snapshot.warehouse) is None:
        return snapshot.transactions, None
    return warehouse.transactions.read_stored(), StagingChanges(warehouse).base_codes


@job
def refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the metrics over all history, upsert them and return the whole mart."""
    snapshot = Snapshot(spark, data_dir)
    mart = restore_mart(snapshot)
    refresh_all(mart, snapshot.transactions, snapshot.rates)
    return mart.read()


@job
def refresh_mart_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart with plain SQL join and MERGE semantics, and return it."""
    snapshot = Snapshot(spark, data_dir)
    mart = restore_mart(snapshot)
    refresh_all_per_quote(mart, snapshot.transactions, snapshot.rates)
    return mart.read()


@job
def refresh_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute only the mart's last day and later ones, and return the whole mart."""
    snapshot = Snapshot(spark, data_dir)
    mart, (transactions, base_codes) = restore_mart(
        snapshot
    ), _read_prunable_transactions(snapshot)
    refresh_from_last_day(mart, transactions, snapshot.rates, base_codes)
    return mart.read()


@job
def rebuild_mart_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 1, 31),
) -> DataFrame:
    """Backfill a date range of the mart from staging and return the whole mart."""
    snapshot = Snapshot(spark, data_dir)
    mart, (transactions, base_codes) = restore_mart(
        snapshot
    ), _read_prunable_transactions(snapshot)
    rebuild_range(mart, transactions, snapshot.rates, first_day, last_day, base_codes)
    return mart.read()


@job
def merge_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keys a refresh would update, insert or leave unchanged."""
    snapshot = Snapshot(spark, data_dir)
    return preview_refresh(snapshot.mart, snapshot.transactions, snapshot.rates)
