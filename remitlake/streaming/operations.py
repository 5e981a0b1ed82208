"""Streaming jobs that track operation state from status reports that may arrive out of order."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from remitlake.functions.payments import OUTCOMES, QUEUED, is_done, status_rank
from remitlake.functions.times import day_of, time_literal
from remitlake.jobs import job
from remitlake.operators.asof import look_ahead
from remitlake.operators.frames import MAX_BROADCAST_ROWS, union_all
from remitlake.operators.skew import (
    KEY_HASH,
    get_hot_key_counts,
    filter_by_batch_keys,
    frequent_keys_sketch,
)
from remitlake.plans.conversion import filter_dated_transactions
from remitlake.schemas import COUNT, TEXT, TIME, TRANSACTIONS, build_schema
from remitlake.sources.filesystem import Location
from remitlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import Day, DayPartitionedTable, collect_distinct_days
from remitlake.streaming.ingest import open_transactions_table
from remitlake.streaming.runner import StreamJob

_PENDING_KEYS = ["operation_id", "queued_dt"]


def open_operations_table(folder: Location) -> DayPartitionedTable:
    """Open the `track_operations` table, partitioned by each operation's first report date."""
    schema = build_schema(
        operation_id=TEXT,
        status=TEXT,
        first_dt=TIME,
        last_dt=TIME,
        done_dt=TIME,
        reports=COUNT,
    )
    return DayPartitionedTable(folder, schema, "first_dt", ["operation_id"])


def track_operations(
    transactions_df: DataFrame, operations_table: DayPartitionedTable
) -> StreamJob:
    """Maintain one current record per operation. A late report never overwrites a newer status.

    The table is the only state. Each batch is merged with its operations' existing records, and
    rewrites the partitions for its own days and for those operations' previous start days.
    """
    event_time = col("transaction_dt")
    updates_df = filter_dated_transactions(transactions_df).select(
        "operation_id",
        "status",
        event_time.alias("first_dt"),
        event_time.alias("last_dt"),
        when(is_done(), event_time).alias("done_dt"),
        lit(1).alias("reports"),
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if operations_table.has_applied(batch_id):
            return
        operations_table.replace_days(
            *_merge_batch_into_days(operations_table, batch_df), batch_id
        )

    return StreamJob(updates_df, write_batch)


def _merge_batch_into_days(
    operations_table: DayPartitionedTable, batch_df: DataFrame
) -> tuple[DataFrame, set[Day]]:
    """Merge a batch into the affected partitions, and return all their records and their days.

    Existing records are matched on the hash of their ID, which is much shorter than the ID. Hash
    collisions are harmless: a record with no updates passes through the merge unchanged. For the
    same reason, a large batch is merged with entire partitions in one shuffle; splitting out the
    unaffected records would need more shuffles.
    """
    report_counts_by_day = dict(batch_df.groupBy(day_of("first_dt")).count().collect())
    can_broadcast = sum(report_counts_by_day.values()) <= MAX_BROADCAST_ROWS
    id_hash = xxhash64("operation_id")
    batch_keys_df = batch_df.select(id_hash.alias(KEY_HASH))
    join_condition = id_hash == col(KEY_HASH)
    batch_keys_df = (
        broadcast(batch_keys_df) if can_broadcast else batch_keys_df.distinct()
    )

    start_days_df = operations_table.read().select(
        id_hash.alias(KEY_HASH), day_of("first_dt").alias("day")
    )
    affected_days = collect_distinct_days(
        start_days_df.join(batch_keys_df, KEY_HASH, "left_semi"), "day"
    ).union(report_counts_by_day)
    existing_df = operations_table.read(affected_days)
    if not can_broadcast:
        return _merge_records(existing_df.unionByName(batch_df)), affected_days
    merged_df = _merge_records(
        existing_df.join(batch_keys_df, join_condition, "left_semi").unionByName(
            batch_df
        )
    )
    return (
        existing_df.join(batch_keys_df, join_condition, "left_anti").unionByName(
            merged_df
        ),
        affected_days,
    )


def _merge_records(records_df: DataFrame) -> DataFrame:
    return records_df.groupBy("operation_id").agg(
        F.max(struct("last_dt", status_rank(), "status"))["status"].alias("status"),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        F.min("done_dt").alias("done_dt"),
        F.sum("reports").alias("reports"),
    )


def _is_outcome() -> Column:
    return col("status").isin(*OUTCOMES)


def _get_queued_operations(reports_df: DataFrame) -> DataFrame:
    queued_df = reports_df.filter(col("status") == QUEUED)
    return queued_df.select("operation_id", col("transaction_dt").alias("queued_dt"))


def _get_queued_operations_and_stats(batch_df: DataFrame) -> tuple[DataFrame, dict]:
    """Return queued operations and stats (``latest``, ``last_outcome``, ``days``) in one pass."""
    event_time = col("transaction_dt")
    observation = Observation()
    observed_df = batch_df.observe(
        observation,
        F.max(event_time).alias("latest"),
        F.max(when(_is_outcome(), event_time)).alias("last_outcome"),
        frequent_keys_sketch(day_of(event_time), event_time.isNotNull()).alias("days"),
    )
    return materialize(_get_queued_operations(observed_df)), observation.get


class StuckOperationMonitor:
    """Alerts on queued operations that reach no outcome within a timeout.

    Time is measured by the maximum event time seen so far. An alert is raised once that passes a
    queued operation's deadline, and is retracted if an outcome dated within the deadline arrives
    late. Only reports that later batches may need are stored: outcomes, and reports within
    ``timeout`` of the maximum event time. The latter preserve that maximum and the queued
    operations that have not yet timed out.
    """

    def __init__(
        self, folder: Location, timeout: timedelta = timedelta(hours=1)
    ) -> None:
        report_schema = TRANSACTIONS.schema_for(
            ["operation_id", "status", "transaction_dt"]
        )
        alert_schema = build_schema(operation_id=TEXT, queued_dt=TIME, resolved_dt=TIME)
        self._patience = timeout
        self._reports = open_transactions_table(folder / "reports", report_schema)
        self.alerts = DayPartitionedTable(
            folder / "alerts", alert_schema, "queued_dt", ["queued_dt"]
        )

    def watch(self, transactions_df: DataFrame) -> StreamJob:
        """Return a job that updates `alerts` from a stream of status reports."""
        return StreamJob(
            filter_dated_transactions(transactions_df).select(
                *self._reports.schema.names
            ),
            self._store,
        )

    def _store(self, batch_df: DataFrame, batch_id: str) -> None:
        self.alerts.finish_interrupted()
        queued_df, stats = _get_queued_operations_and_stats(batch_df)
        if stats["latest"] is None:
            return
        prev_max_event_time = self._reports.latest_time(ignoring=[batch_id])
        max_event_time = max(stats["latest"], prev_max_event_time or stats["latest"])
        retained_df = batch_df.filter(
            _is_outcome() | ~self._is_overdue("transaction_dt", max_event_time)
        )
        self._reports.append(
            retained_df,
            batch_id,
            get_hot_key_counts(batch_df.sparkSession, stats["days"]),
        )

        # Evaluate a queued operation when it gets an outcome, is first seen, or times out.
        candidate_dfs = [
            self._answered_alerts(batch_id, stats["last_outcome"]),
            queued_df,
        ]
        if prev_max_event_time is not None and prev_max_event_time < max_event_time:
            candidate_dfs.append(
                _get_queued_operations(
                    self._reports_since(prev_max_event_time - self._patience)
                )
            )
        overdue_df = (
            union_all(candidate_dfs)
            .filter(self._is_overdue("queued_dt", max_event_time))
            .distinct()
        )
        pending_df, affected_days = materialize_with_metrics(
            overdue_df, collect_set(day_of("queued_dt"))
        )
        if affected_days:
            stuck_df = self._judge(
                pending_df,
                since=datetime.combine(min(affected_days), datetime.min.time()),
            )
            unchanged_df = self.alerts.read(affected_days).join(
                pending_df, _PENDING_KEYS, "left_anti"
            )
            self.alerts.replace_days(unchanged_df.unionByName(stuck_df), affected_days)

    def _is_overdue(self, time_column: str, max_event_time: datetime) -> Column:
        return col(time_column) + self._patience < time_literal(max_event_time)

    def _answered_alerts(
        self, batch_id: str, last_outcome_time: datetime | None
    ) -> DataFrame:
        """Return the keys of alerts whose operation has an outcome in the given stored batch."""
        batch_df = self._reports.read_partitions(
            self._reports.partitions(load=batch_id)
        )
        candidate_days = [
            day
            for day in self.alerts.days()
            if last_outcome_time and day <= last_outcome_time.date()
        ]
        alerts_df = self.alerts.read(candidate_days)
        return filter_by_batch_keys(
            alerts_df, batch_df.filter(_is_outcome()), "operation_id"
        ).select(*_PENDING_KEYS)

    def _judge(self, pending_df: DataFrame, since: datetime) -> DataFrame:
        """Return the queued operations whose next outcome is missing or past the deadline."""
        outcomes_df = (
            self._reports_since(since)
            .filter(_is_outcome())
            .select("operation_id", col("transaction_dt").alias("queued_dt"))
        )
        matched_outcomes_df = filter_by_batch_keys(
            outcomes_df, pending_df, "operation_id"
        )
        joined_df = look_ahead(
            pending_df,
            matched_outcomes_df.withColumn("resolved_dt", col("queued_dt")),
            ["operation_id"],
            "queued_dt",
            inclusive=True,
            skewed_like=pending_df.unionByName(outcomes_df),
            probes_are_distinct=True,
        )
        deadline = col("queued_dt") + self._patience
        return joined_df.filter(isnull("resolved_dt") | (col("resolved_dt") > deadline))

    def _reports_since(self, since: datetime) -> DataFrame:
        days = [day for day in self._reports.days() if day >= since.date()]
        return self._reports.read(days).filter(
            col("transaction_dt") >= time_literal(since)
        )


@job
def stream_operation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current record per operation as its status reports arrive, even out of order."""
    folder = scratch_folder(spark, "operation_state")
    operations_table = open_operations_table(folder / "operations")
    stream_job = track_operations(
        Snapshot(spark, data_dir).stream_transactions(), operations_table
    )
    stream_job.catch_up(folder / "checkpoint")
    return operations_table.read()


@job
def stream_stuck_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on operations that were queued but reached no outcome within an hour."""
    folder = scratch_folder(spark, "stuck_operations")
    monitor = StuckOperationMonitor(folder)
    monitor.watch(Snapshot(spark, data_dir).stream_transactions()).catch_up(
        folder / "checkpoint"
    )
    return monitor.alerts.read()
