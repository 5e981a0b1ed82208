"""Streaming jobs that update the mart for new transactions and rate corrections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from remitlake.functions.times import day_of
from remitlake.jobs import job
from remitlake.operators.conform import is_accepted_line
from remitlake.operators.merge import get_changed_rows
from remitlake.plans.conversion import BaseCodes, get_base_codes_from_summary
from remitlake.plans.ingest import quarantine_lines, restore_landing
from remitlake.plans.mart import refresh_changed_days
from remitlake.plans.metrics import compute_daily_activity, convert_activity
from remitlake.schemas import CURRENCIES, MART_KEYS
from remitlake.sources.filesystem import Location
from remitlake.sources.landing import Landing
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import Day, DayPartitionedTable, collect_distinct_days
from remitlake.sources.warehouse import INITIAL_LOAD_ID, Warehouse
from remitlake.streaming.runner import StreamJob


def with_mart_refresh(staging_job: StreamJob, warehouse: Warehouse) -> StreamJob:
    """Refresh the affected days after each staged batch, or all days if it adds a base code."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        staging_job.store_batch(batch_df, batch_id)
        refresh_changed_days(warehouse)

    return StreamJob(staging_job.rows, write_batch)


def stage_and_refresh(transactions_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Stage a stream of typed transactions and refresh the mart after each batch."""
    return with_mart_refresh(
        StreamJob(transactions_df, warehouse.transactions.append), warehouse
    )


def open_current_rates_table(folder: Location) -> DayPartitionedTable:
    """Open the current rates table. Unlike staging, it allows overwriting a day's quotes."""
    return DayPartitionedTable(
        folder, CURRENCIES.schema, CURRENCIES.time_column, CURRENCIES.cluster_by
    )


def restate(
    delivered_rates_df: DataFrame,
    rates_table: DayPartitionedTable,
    mart_table: DayPartitionedTable,
    activity_df: DataFrame,
    base_codes: BaseCodes,
) -> set[Day]:
    """Overwrite the rates and recompute the mart for the days that a delivery changes.

    The mart is written before the rates so that retries are safe. After a failure between the two
    writes, the same days still differ and are reprocessed. Once both succeed, a retry is a no-op.
    """
    rates_table.finish_interrupted()
    existing_rates_df = rates_table.read(
        collect_distinct_days(delivered_rates_df, "date_update")
    )
    changed_days = collect_distinct_days(
        get_changed_rows(existing_rates_df, delivered_rates_df), "date_update"
    )
    if changed_days:
        corrected_rates_df = delivered_rates_df.filter(
            day_of("date_update").isin(changed_days)
        )
        affected_activity_df = activity_df.filter(col("day").isin(changed_days))
        mart_table.upsert(
            convert_activity(affected_activity_df, corrected_rates_df, base_codes),
            MART_KEYS,
        )
        rates_table.replace_days(corrected_rates_df)
    return changed_days


def restate_on_delivery(
    landing: Landing,
    rates_table: DayPartitionedTable,
    warehouse: Warehouse,
    activity_df: DataFrame,
) -> StreamJob:
    """Run `restate` on the warehouse's mart for each new rate file delivery, oldest first.

    Rates do not affect counts, so the output of `compute_daily_activity` is repriced without
    rereading transactions. Deliveries dated on or before the last applied one are skipped as stale.
    """
    base_codes = get_base_codes_from_summary(activity_df)
    last_delivery_file = rates_table.location / "_last_delivery.json"

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        delivery_date = col("delivery_date")
        validated_df = landing.check_batch("rates", batch_df)
        quarantine_lines(warehouse.targets["rates"], validated_df, delivery_date)
        accepted_df = validated_df.filter(is_accepted_line())
        if last_delivery := last_delivery_file.read_json():
            accepted_df = accepted_df.filter(
                delivery_date > date.fromisoformat(last_delivery["delivery_date"])
            )
        for day in sorted(collect_distinct_days(accepted_df, delivery_date)):
            delivered_rates_df = accepted_df.filter(delivery_date == day).select(
                *CURRENCIES.columns
            )
            restate(
                delivered_rates_df, rates_table, warehouse.mart, activity_df, base_codes
            )
            last_delivery_file.write_json({"delivery_date": day.isoformat()})

    return StreamJob(landing.stream("rates"), write_batch)


@job
def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart incrementally as transactions arrive, and return it."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    warehouse.rates.append(snapshot.rates, INITIAL_LOAD_ID)
    stream_job = stage_and_refresh(snapshot.stream_transactions(), warehouse)
    stream_job.catch_up(warehouse.root / "checkpoint")
    return warehouse.mart.read()


@job
def stream_rate_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the mart whenever the rate file corrects days already reported, and return it."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    rates_table = open_current_rates_table(warehouse.root / "current_rates")
    rates_table.fill(snapshot.rates)
    activity_df = compute_daily_activity(snapshot.transactions)
    warehouse.mart.fill(convert_activity(activity_df, snapshot.rates))

    archive = restore_landing(snapshot, "rates")
    landing = Landing.in_scratch(spark)
    stream_job = restate_on_delivery(landing, rates_table, warehouse, activity_df)
    for delivery in archive.deliveries("rates"):
        (archive.root / "rates" / delivery).move_to(landing.root / "rates" / delivery)
        stream_job.catch_up(warehouse.root / "checkpoint")
    return warehouse.mart.read()
