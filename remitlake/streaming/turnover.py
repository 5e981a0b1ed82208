"""Streaming turnover metrics: sliding-window totals and a daily close with late adjustments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, when, window

from remitlake.functions.money import coalesce_zero, sum_money
from remitlake.functions.times import interval
from remitlake.jobs import job
from remitlake.operators.frames import union_all
from remitlake.plans.conversion import (
    DAY_AND_CURRENCY,
    BaseCodes,
    convert_to_dollars,
    filter_dated_transactions,
    find_base_codes,
    filter_valid_transactions,
)
from remitlake.schemas import COUNT, DATE, NUMBER, TEXT, TIME, build_schema
from remitlake.sources.filesystem import Location
from remitlake.sources.scratch import materialize, scratch_folder
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import (
    DayPartitionedTable,
    LoadPartitionedTable,
    collect_distinct_days,
)
from remitlake.streaming.ingest import (
    MESSAGE_STAGING_SCHEMA,
    decode_accepted_messages,
    open_transactions_table,
)
from remitlake.streaming.runner import StreamJob


def open_windows_table(folder: Location) -> DayPartitionedTable:
    """Open the table of window totals written by `track_sliding_turnover`."""
    schema = build_schema(
        window_start=TIME, currency_code=TEXT, row_count=COUNT, gross=NUMBER
    )
    return DayPartitionedTable(folder, schema, "window_start", ["window_start"])


def track_sliding_turnover(
    transactions_df: DataFrame,
    rates_df: DataFrame,
    base_codes: BaseCodes,
    windows_table: DayPartitionedTable,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> StreamJob:
    """Upsert row counts and gross turnover per currency and sliding window, including late rows."""
    totals_df = (
        filter_dated_transactions(
            convert_to_dollars(transactions_df, rates_df, base_codes)
        )
        .groupBy(
            window("transaction_dt", window_duration, slide_duration), "currency_code"
        )
        .agg(count("*").alias("row_count"), F.sum("size").alias("gross"))
        .withColumn("window_start", col("window.start"))
    )

    def write_batch(updates_df: DataFrame, batch_id: str) -> None:
        windows_table.upsert(updates_df, ["window_start", "currency_code"])

    return StreamJob(totals_df, write_batch)


def open_daily_close_table(folder: Location) -> DayPartitionedTable:
    """Open the table of daily totals written by `close_days`."""
    schema = build_schema(
        day=DATE,
        currency_code=TEXT,
        closed_rows=COUNT,
        closed_amount=NUMBER,
        late_rows=COUNT,
        late_amount=NUMBER,
    )
    return DayPartitionedTable(folder, schema, "day", ["currency_code"])


def close_days(
    messages_df: DataFrame,
    daily_close_table: DayPartitionedTable,
    adjustments_table: LoadPartitionedTable,
    grace_period: str = "2 hours",
) -> StreamJob:
    """Aggregate valid messages by day, recording those received after the close as adjustments.

    A day closes ``grace_period`` after it ends. Lateness is based on the broker timestamp rather
    than processing time, so a replay produces the same results.
    """
    closes_at = date_add("day", 1).cast(TIME) + interval(grace_period)
    is_late = col("received_at") >= closes_at

    def build_entry_columns(prefix: str, condition: Column) -> list[Column]:
        amount = when(condition, col("amount"))
        return [
            condition.cast(COUNT).alias(f"{prefix}_rows"),
            amount.alias(f"{prefix}_amount"),
        ]

    def build_aggregates(prefix: str) -> list[Column]:
        count_column = f"{prefix}_rows"
        amount_column = f"{prefix}_amount"
        return [
            F.sum(count_column).alias(count_column),
            coalesce_zero(sum_money(col(amount_column))).alias(amount_column),
        ]

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if daily_close_table.has_applied(batch_id):
            return
        transactions_df = materialize(batch_df)
        adjustments_table.append(transactions_df.filter(is_late), batch_id)
        entries_df = transactions_df.select(
            *DAY_AND_CURRENCY,
            *build_entry_columns("closed", ~is_late),
            *build_entry_columns("late", is_late),
        )
        combined_df = union_all(
            [
                daily_close_table.read(collect_distinct_days(transactions_df, "day")),
                entries_df,
            ]
        )
        totals_df = combined_df.groupBy(*DAY_AND_CURRENCY).agg(
            *build_aggregates("closed"), *build_aggregates("late")
        )
        daily_close_table.replace_days(totals_df, change=batch_id)

    return StreamJob(
        filter_valid_transactions(decode_accepted_messages(messages_df)), write_batch
    )


@job
def stream_sliding_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dollar turnover per currency over a one-hour window that slides every 15 minutes."""
    snapshot = Snapshot(spark, data_dir)
    folder = scratch_folder(spark, "sliding_turnover")
    windows_table = open_windows_table(folder / "windows")
    base_codes = find_base_codes(snapshot.transactions)
    transactions_df = snapshot.stream_transactions()
    stream_job = track_sliding_turnover(
        transactions_df, snapshot.rates, base_codes, windows_table
    )
    stream_job.catch_up(folder / "checkpoint")
    return windows_table.read()


@job
def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each day's totals two hours after midnight and record late arrivals separately."""
    folder = scratch_folder(spark, "daily_close")
    daily_close_table = open_daily_close_table(folder / "figures")
    adjustments_table = open_transactions_table(
        folder / "adjustments", MESSAGE_STAGING_SCHEMA
    )
    stream_job = close_days(
        Snapshot(spark, data_dir).stream_messages(),
        daily_close_table,
        adjustments_table,
    )
    stream_job.catch_up(folder / "checkpoint")
    return daily_close_table.read()
