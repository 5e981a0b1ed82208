"""Tests for streaming jobs with out-of-order input and mid-batch failures."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from remitlake.jobs import load_equivalent_sql
from remitlake.plans.conversion import find_base_codes
from remitlake.plans.metrics import compute_daily_metrics
from remitlake.schemas import MESSAGES, TRANSACTIONS
from remitlake.sources.filesystem import Location
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import DayPartitionedTable, LoadPartitionedTable
from remitlake.streaming import ingest, mart, operations, sessions, turnover
from remitlake.streaming.runner import StreamJob
from tests.builders import make_arrow_table, at, make_df, quote, make_rates_df, tx
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.faults import stopped_at


class ManualStream:
    """A file stream that tests feed one batch at a time, restarting the job for each batch."""

    def __init__(self, folder: Location, schema=TRANSACTIONS.schema) -> None:
        self._inbox = Path(folder.uri) / "inbox"
        self._checkpoint = folder / "checkpoint"
        self._inbox.mkdir()
        self.stream = folder.spark.readStream.schema(schema).parquet(str(self._inbox))

    def send(self, job: StreamJob, rows: Sequence) -> None:
        file_name = f"{len(list(self._inbox.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(rows, self.stream.schema), self._inbox / file_name
        )
        job.catch_up(self._checkpoint)

    def send_shuffled(
        self, job: StreamJob, rows: list, table_cls: type, method_name: str
    ) -> None:
        """Send rows in two random batches, failing after a write in the second, then restart."""
        random.Random(5).shuffle(rows)
        self.send(job, rows[::2])
        with stopped_at(table_cls, method_name, after=True):
            self.send(job, rows[1::2])
        job.catch_up(self._checkpoint)


@pytest.fixture
def tangled(spark, tangled_dir) -> Snapshot:
    return Snapshot(spark, tangled_dir)


def test_every_message_is_staged_or_quarantined_once(warehouse, folder, tangled):
    source = ManualStream(folder, MESSAGES)
    messages = tangled.messages.collect()
    staging = ingest.open_transactions_table(
        folder / "staging", ingest.MESSAGE_STAGING_SCHEMA
    )
    job = ingest.stage_messages(source.stream, staging, warehouse.rejected_messages)
    source.send_shuffled(job, messages, LoadPartitionedTable, "append")
    assert_matches_sql(
        staging.read(), load_equivalent_sql(ingest.stream_topic_ingest), tangled.folder
    )
    assert staging.read().count() + warehouse.rejected_messages.read().count() == len(
        messages
    )


def test_retries_are_deduplicated_across_batches_and_restarts(folder, tangled):
    source = ManualStream(folder, MESSAGES)
    reports = ingest.open_transactions_table(folder / "reports")
    job = ingest.deduplicate_reports(source.stream, reports)
    source.send_shuffled(
        job, tangled.messages.collect(), LoadPartitionedTable, "append"
    )
    assert_matches_sql(
        reports.read(), load_equivalent_sql(ingest.stream_dedup), tangled.folder
    )


def test_replayed_batch_is_applied_exactly_once(folder, tangled):
    source = ManualStream(folder, MESSAGES)
    daily_close = turnover.open_daily_close_table(folder / "figures")
    adjustments = ingest.open_transactions_table(
        folder / "adjustments", ingest.MESSAGE_STAGING_SCHEMA
    )
    job = turnover.close_days(source.stream, daily_close, adjustments)
    source.send_shuffled(
        job, tangled.messages.collect(), DayPartitionedTable, "_overwrite_partitions"
    )
    assert_matches_sql(
        daily_close.read(),
        load_equivalent_sql(turnover.stream_daily_close),
        tangled.folder,
    )
    assert (
        adjustments.read().count()
        == sum(row.late_rows for row in daily_close.read().collect())
        > 0
    )


def test_late_rows_update_their_windows(folder, tangled):
    source = ManualStream(folder)
    windows = turnover.open_windows_table(folder / "windows")
    base_codes = find_base_codes(tangled.transactions)
    job = turnover.track_sliding_turnover(
        source.stream, tangled.rates, base_codes, windows
    )
    source.send_shuffled(
        job, tangled.transactions.collect(), DayPartitionedTable, "replace_days"
    )
    sql = load_equivalent_sql(turnover.stream_sliding_turnover)
    assert_matches_sql(windows.read(), sql, tangled.folder)


def test_operation_records_do_not_depend_on_arrival_order(folder, tangled):
    source = ManualStream(folder)
    table = operations.open_operations_table(folder / "operations")
    job = operations.track_operations(source.stream, table)
    source.send_shuffled(
        job, tangled.transactions.collect(), DayPartitionedTable, "replace_days"
    )
    assert_matches_sql(
        table.read(),
        load_equivalent_sql(operations.stream_operation_state),
        tangled.folder,
    )


def test_alerts_do_not_depend_on_arrival_order(folder, tangled):
    source = ManualStream(folder)
    monitor = operations.StuckOperationMonitor(folder)
    job = monitor.watch(source.stream)
    source.send_shuffled(
        job, tangled.transactions.collect(), DayPartitionedTable, "replace_days"
    )
    sql = load_equivalent_sql(operations.stream_stuck_operations)
    assert_matches_sql(monitor.alerts.read(), sql, tangled.folder)


def test_alert_is_raised_on_event_time_timeout_then_resolved_then_retracted(folder):
    source = ManualStream(folder)
    monitor = operations.StuckOperationMonitor(folder)
    job = monitor.watch(source.stream)
    queued_at = at("2024-01-01 23:30")
    steps = [
        ([tx(queued_at, status="queued"), tx("2024-01-02 00:30", op="other")], []),
        ([tx("2024-01-02 00:30:00.000001", op="other")], [("op", queued_at, None)]),
        ([tx("2024-01-05", status="blocked")], [("op", queued_at, at("2024-01-05"))]),
        ([tx("2024-01-02 00:30", status="cancelled")], []),
    ]
    for batch, expected_alerts in steps:
        source.send(job, batch)
        assert_same_rows(monitor.alerts.read(), expected_alerts)


def test_sessions_do_not_depend_on_arrival_order(folder, tangled):
    source = ManualStream(folder)
    table = sessions.open_sessions_table(folder / "sessions")
    job = sessions.track_sessions(source.stream, table)
    source.send_shuffled(
        job, tangled.transactions.collect(), DayPartitionedTable, "replace_days"
    )
    assert_matches_sql(
        table.read(),
        load_equivalent_sql(sessions.stream_sender_sessions),
        tangled.folder,
    )


def test_late_row_merges_two_sessions_across_midnight(folder):
    source = ManualStream(folder)
    table = sessions.open_sessions_table(folder / "sessions")
    job = sessions.track_sessions(source.stream, table)
    session_start = at("2024-01-01 23:20")
    session_end = at("2024-01-02 00:20")
    next_session_start = at("2024-01-02 00:50:00.000001")
    source.send(job, [tx(session_start), tx(session_end), tx(next_session_start)])
    assert table.read().count() == 3
    source.send(job, [tx("2024-01-01 23:50")])
    assert_same_rows(
        table.read(),
        [
            ("1", session_start, session_end, 3),
            ("1", next_session_start, next_session_start, 1),
        ],
    )


def test_late_base_code_recomputes_earlier_days(spark, warehouse, folder):
    source = ManualStream(folder)
    rates_df = make_rates_df(spark, [quote("978", "840", "2024-01-01", 2.0)])
    warehouse.rates.append(rates_df, "all")
    job = mart.stage_and_refresh(source.stream, warehouse)
    eur_tx = tx("2024-01-01", currency="978", country="spain")
    usd_tx = tx("2024-01-05")
    source.send(job, [eur_tx])
    assert warehouse.mart.read().first().amount_total is None
    with stopped_at(LoadPartitionedTable, "_overwrite_partitions", after=True):
        source.send(job, [usd_tx])
    job.catch_up(folder / "checkpoint")
    assert_same_rows(
        warehouse.mart.read(),
        compute_daily_metrics(make_df(spark, [eur_tx, usd_tx]), rates_df),
    )
