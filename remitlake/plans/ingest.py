"""Incremental ingestion of delivered files into staging.

Deliveries reuse file names and repeat earlier content, so each one appends only the rows strictly
after its *watermark*, the latest timestamp staged before it.

A delivery's accepted and rejected rows are written to partitions named after it. It is committed
only once it appears in the load log, which is written last. Retries are idempotent: wherever a run
fails, the rerun computes the same watermarks and overwrites the same partitions.

The log also records each file's size and modification time. If a loaded delivery has a new or
modified file, it is reprocessed with its original watermark and any missing rows are staged.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit, when

from remitlake.functions.money import coalesce_zero
from remitlake.functions.times import day_of, time_literal
from remitlake.jobs import job
from remitlake.operators.conform import (
    validate_lines,
    is_accepted_line,
    is_data_line,
    is_rejected_line,
)
from remitlake.operators.frames import repeat_rows, union_all
from remitlake.plans.mart import refresh_changed_days
from remitlake.schemas import (
    DATASETS,
    FILE_KEYS,
    PAYMENT_FILE_COLUMNS,
    PAYMENTS,
    TEXT,
    TableSpec,
)
from remitlake.sources.landing import Bucket, Landing
from remitlake.sources.scratch import materialize
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import collect_distinct_days
from remitlake.sources.warehouse import INITIAL_LOAD_ID, LoadTarget, Warehouse

log = logging.getLogger(__name__)

RUN_PREFIX = "run-"
_VERSION_KEYS = [*FILE_KEYS, "file_version"]


def quarantine_lines(
    target: LoadTarget, validated: DataFrame, load_id: str | Column
) -> None:
    """Write rejected lines to quarantine with their file, line number and rejection reason."""
    rejected = validated.filter(is_rejected_line()).withColumn(
        "dataset", lit(target.dataset)
    )
    target.quarantine.append(rejected, load_id)


def load_deliveries(target: LoadTarget, landing: Landing) -> list[date]:
    """Load the deliveries that are new or have new or modified files, and return their dates."""

    def read_deliveries(*deliveries: date) -> DataFrame:
        return landing.read_checked(
            target.dataset, deliveries, target.spec, target.columns
        )

    load_log = target.load_log.read()
    available = landing.deliveries(target.dataset)
    watermarks = dict(load_log.groupBy("delivery_date").agg(F.min("mark")).collect())
    new = [delivery for delivery in available if delivery not in watermarks]
    amended = []
    if new:
        load_checked_lines(target, read_deliveries(*new))
    if loaded := [delivery for delivery in available if delivery in watermarks]:
        versions = landing.versions(target.dataset, loaded)
        changed = materialize(versions.join(load_log, _VERSION_KEYS, "left_anti"))
        amended = sorted(collect_distinct_days(changed, "delivery_date"))
        for delivery in amended:
            _amend_delivery(
                target,
                read_deliveries(delivery),
                changed,
                delivery,
                watermarks[delivery],
            )
    return sorted(new + amended)


def load_bucket(target: LoadTarget, bucket: Bucket, delivery_date: date) -> str | None:
    """Load new or modified files as one delivery and return its load ID, if any.

    Unchanged files have no rows after the watermark, so they are not read. ``delivery_date`` is
    only a label, and multiple runs may share it.
    """
    pending_files = bucket.versions(target.dataset).join(
        target.load_log.read(), ["object_key", "file_version"], "left_anti"
    )
    if not (keys := [file.object_key for file in pending_files.collect()]):
        return None
    load_id = _next_run_id(target)
    load_checked_lines(
        target, bucket.read_checked(target.dataset, keys, delivery_date), load_id
    )
    return load_id


def load_checked_lines(
    target: LoadTarget, validated: DataFrame, load_id: str | None = None
) -> None:
    """Load the materialized, validated lines of new deliveries.

    ``load_id`` defaults to each delivery's date. A backlog takes the same number of passes as a
    single delivery and produces the same tables as loading its deliveries sequentially.
    """
    delivery = col("delivery_date")
    time_column = target.spec.time_column
    max_timestamps, day_sizes = _collect_load_stats(validated, time_column)
    if not max_timestamps:
        return
    load_ids = (
        [load_id] if load_id else [day.isoformat() for day in sorted(max_timestamps)]
    )
    watermarks = _compute_delivery_watermarks(
        target.table.latest_time(ignoring=load_ids), max_timestamps
    )
    watermark = coalesce(
        *[when(delivery == day, time_literal(ts)) for day, ts in watermarks.items()]
    )
    is_new = is_accepted_line() & is_after_watermark(time_column, watermark)

    quarantine_lines(target, validated, load_id or delivery)
    target.table.append(
        validated.filter(is_new), load_id or delivery, day_sizes, load_ids
    )
    # Log the whole run to one partition so that its deliveries are committed atomically.
    target.load_log.append(
        _build_load_log(target, validated, watermark, is_new), load_ids[0]
    )


def is_after_watermark(time_column: str, watermark: Column) -> Column:
    """Match rows strictly after the watermark (to the microsecond), or all rows if it is null."""
    return watermark.isNull() | (col(time_column) > watermark)


def _compute_delivery_watermarks(
    watermark: datetime | None, max_timestamps: Mapping[date, datetime | None]
) -> dict[date, datetime | None]:
    """Map each delivery to the max of the initial watermark and earlier deliveries' timestamps."""
    watermarks = {}
    for delivery in sorted(max_timestamps):
        watermarks[delivery] = watermark
        watermark = _max_timestamp(watermark, max_timestamps[delivery])
    return watermarks


def _max_timestamp(first: datetime | None, second: datetime | None) -> datetime | None:
    return max(filter(None, (first, second)), default=None)


def _collect_load_stats(validated: DataFrame, time_column: str) -> tuple[dict, Counter]:
    """Collect the max timestamp per delivery and row count per day of accepted rows in one pass.

    If a day appears in several deliveries, its largest count is used.
    """
    timestamp = when(is_accepted_line(), col(time_column))
    stats = validated.groupBy("delivery_date", day_of(timestamp)).agg(
        F.max(timestamp), count("*")
    )
    max_timestamps, day_sizes = {}, Counter()
    for delivery, day, max_ts, row_count in stats.collect():
        max_timestamps[delivery] = _max_timestamp(max_timestamps.get(delivery), max_ts)
        if day is not None:
            day_sizes[day] = max(day_sizes[day], row_count)
    return max_timestamps, day_sizes


def _build_load_log(
    target: LoadTarget, validated: DataFrame, watermark: Column, is_new: Column
) -> DataFrame:
    if "file_version" not in validated.columns:
        validated = validated.withColumn("file_version", lit(None).cast(TEXT))
    line_counts = validated.groupBy(*_VERSION_KEYS).agg(
        count_if(is_data_line()).alias("lines_read"),
        count_if(is_rejected_line()).alias("rejected"),
        count_if(is_accepted_line() & ~is_new).alias("skipped"),
        count_if(is_new).alias("appended"),
    )
    return line_counts.withColumns({"dataset": lit(target.dataset), "mark": watermark})


def _next_run_id(target: LoadTarget) -> str:
    """Return the next load ID, which stays the same until a load is logged under it."""
    return f"{RUN_PREFIX}{len(target.load_log.loads()) + 1:06d}"


def _amend_delivery(
    target: LoadTarget,
    validated: DataFrame,
    changed: DataFrame,
    delivery: date,
    watermark: datetime | None,
) -> None:
    """Append a delivery's post-watermark rows missing from staging, preserving duplicate counts.

    Staged rows are matched against the unchanged files first, so the ``changed`` files are logged
    with only the rows they added.
    """
    table = target.table
    columns = target.spec.columns
    load_id = _next_run_id(target)
    table.finish_interrupted()
    changed = changed.filter(col("delivery_date") == delivery).select("object_key")
    eligible = validated.filter(
        is_accepted_line()
        & is_after_watermark(table.time_column, time_literal(watermark))
    )
    partitions = table.partitions(collect_distinct_days(eligible, table.time_column))
    staged = table.read_partitions(
        [partition for partition in partitions if partition.load != load_id]
    )

    incoming = eligible.join(
        changed.withColumn("_is_changed", lit(True)), "object_key", "left"
    )
    row_counts = (
        union_all([incoming.select(*columns, "_is_changed", "object_key"), staged])
        .groupBy(*columns, "_is_changed", "object_key")
        .agg(count("*").alias("_copies"))
    )
    signed_count = when(col("object_key").isNull(), -1).otherwise(1) * col("_copies")
    net_count = F.sum(signed_count).over(
        Window.partitionBy(*columns).orderBy("_is_changed", "object_key")
    )
    missing = row_counts.withColumn("_copies", least(net_count, signed_count))
    missing = materialize(missing.filter("_is_changed AND _copies > 0"))

    quarantine_lines(target, validated, delivery.isoformat())
    table.append(repeat_rows(missing, "_copies"), load_id)
    added_counts = missing.groupBy("object_key").agg(F.sum("_copies").alias("added"))
    log_entries = (
        _build_load_log(target, validated, time_literal(watermark), lit(False))
        .join(changed, "object_key", "left_semi")
        .join(added_counts, "object_key", "left")
        .withColumns(
            {
                "appended": coalesce_zero("added"),
                "skipped": col("skipped") - coalesce_zero("added"),
            }
        )
    )
    target.load_log.append(log_entries, load_id)


def _read_load_log(warehouse: Warehouse) -> DataFrame:
    return union_all(table.read() for table in warehouse.load_log.values()).drop(
        "file_version"
    )


def import_landing(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Load new rates, then new transactions, and return the load log (one row per file version)."""
    if not landing.root.exists():
        log.warning("the landing folder %s does not exist", landing.root.uri)
    for dataset, target in warehouse.targets.items():
        log.info(
            "loaded %d deliveries of %s", len(load_deliveries(target, landing)), dataset
        )
    return _read_load_log(warehouse)


def run_daily(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Run the daily pipeline: `import_landing` and, if that succeeds, `refresh_changed_days`."""
    load_log = import_landing(warehouse, landing)
    refresh_changed_days(warehouse)
    return load_log


def run_daily_on_bucket(warehouse: Warehouse, bucket: Bucket) -> DataFrame:
    """Run the daily pipeline on a flat bucket: load rates, then transactions, then the mart."""
    for target in warehouse.targets.values():
        load_bucket(target, bucket, date.today())
    refresh_changed_days(warehouse)
    return _read_load_log(warehouse)


def restore_landing(snapshot: Snapshot, *datasets: str) -> Landing:
    """Create a scratch landing folder with the snapshot's files for the given datasets."""
    return Landing.in_scratch(
        snapshot.spark, **{name: snapshot.lines(name) for name in datasets}
    )


def restore_staging(snapshot: Snapshot) -> Warehouse:
    """Create a scratch warehouse with staging tables initialized from the snapshot."""
    warehouse = Warehouse.in_scratch(snapshot.spark)
    warehouse.rates.append(snapshot.rates, INITIAL_LOAD_ID, day_sizes={})
    warehouse.transactions.append(snapshot.transactions, INITIAL_LOAD_ID, day_sizes={})
    return warehouse


def _load_from_empty(snapshot: Snapshot, dataset: str) -> DataFrame:
    warehouse = Warehouse.in_scratch(snapshot.spark)
    load_deliveries(warehouse.targets[dataset], restore_landing(snapshot, dataset))
    return warehouse.staging[dataset].read()


@job
def load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rate deliveries into an empty staging table and return the staged rows."""
    return _load_from_empty(Snapshot(spark, data_dir), "rates")


@job
def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all transaction deliveries into an empty staging table and return the staged rows."""
    return _load_from_empty(Snapshot(spark, data_dir), "transactions")


@job
def load_declared_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec = PAYMENTS,
    columns: Sequence[str] = PAYMENT_FILE_COLUMNS,
    namespace: str = "finance",
) -> DataFrame:
    """Incrementally load the transaction files into a caller-defined table and return its rows."""
    target = Warehouse.in_scratch(spark).target(
        "transactions", spec, columns, namespace
    )
    load_deliveries(target, restore_landing(Snapshot(spark, data_dir), "transactions"))
    return target.table.read()


@job
def daily_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all deliveries into the existing staging tables and return the per-file load log."""
    snapshot = Snapshot(spark, data_dir)
    return import_landing(
        restore_staging(snapshot), restore_landing(snapshot, *DATASETS)
    )


@job
def files_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline end to end, from delivered files to the mart, and return the mart."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = restore_staging(snapshot)
    warehouse.mart.fill(snapshot.mart)
    run_daily(warehouse, restore_landing(snapshot, *DATASETS))
    return warehouse.mart.read()


@job
def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all delivered lines, stage the accepted ones, and quarantine and return rejects."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    delivery = col("delivery_date")
    for dataset, spec in DATASETS.items():
        validated = materialize(validate_lines(snapshot.lines(dataset), spec))
        quarantine_lines(warehouse.targets[dataset], validated, delivery)
        warehouse.staging[dataset].append(
            validated.filter(is_accepted_line()), delivery
        )
    return union_all(table.read() for table in warehouse.quarantine.values())
