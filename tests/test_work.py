"""Tests that small changes need little I/O and shuffling, regardless of history size."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from remitlake.operators.graph import find_earliest_arrivals
from remitlake.plans import mart
from remitlake.schemas import MESSAGES, TRANSACTIONS
from remitlake.sources import layout
from remitlake.sources.filesystem import Location
from remitlake.sources.scratch import materialize, scratch_folder
from remitlake.streaming import ingest, operations, sessions
from tests.builders import at, make_df, json_message, tx, write_snapshot
from tests.comparison import assert_same_rows
from tests.test_streaming import ManualStream
from tests.work import counted_work

DAYS, PER_DAY = 20, 100
START = at("2024-01-01 12:00")
LAST_DAY = date(2024, 1, DAYS)
HISTORY = [
    tx(START + timedelta(days=day), op=f"{day}-{n}", sender=str(n + 1))
    for day in range(DAYS)
    for n in range(PER_DAY)
]
LATE = tx(START + timedelta(minutes=1), op="0-0")


def measure_last_batch_work(source: ManualStream, job, *batches: list) -> Counter:
    for batch in batches:
        with counted_work(source.stream.sparkSession) as metrics:
            source.send(job, batch)
    return metrics


def test_late_row_shuffles_only_its_sender_sessions_and_day(folder):
    source = ManualStream(folder)
    table = sessions.open_sessions_table(folder / "sessions")
    metrics = measure_last_batch_work(
        source, sessions.track_sessions(source.stream, table), HISTORY, [LATE]
    )
    assert metrics["shuffled"] < PER_DAY + 2 * DAYS
    assert table.read().filter("row_count = 2").count() == 1


def test_late_report_shuffles_only_its_operation_and_day(folder):
    source = ManualStream(folder)
    table = operations.open_operations_table(folder / "operations")
    metrics = measure_last_batch_work(
        source, operations.track_operations(source.stream, table), HISTORY, [LATE]
    )
    assert (
        metrics["shuffled"] < PER_DAY + 20
        and not (folder / "checkpoint/state").exists()
    )
    assert table.read().filter("reports = 2").count() == 1


def test_late_outcome_shuffles_only_its_alert_and_day(folder):
    source = ManualStream(folder)
    monitor = operations.StuckOperationMonitor(folder)
    queued_rows = [row._replace(status="queued") for row in HISTORY]
    outcome_rows = [row._replace(time=row.time + timedelta(hours=2)) for row in HISTORY]
    metrics = measure_last_batch_work(
        source, monitor.watch(source.stream), queued_rows + outcome_rows, [LATE]
    )
    assert metrics["shuffled"] < PER_DAY + 20
    assert monitor.alerts.read().count() == len(HISTORY) - 1


def test_late_duplicate_does_not_shuffle_history(folder):
    source = ManualStream(folder, MESSAGES)
    reports = ingest.open_transactions_table(folder / "reports")
    messages = [(n, 0, START, None, json_message(row)) for n, row in enumerate(HISTORY)]
    job = ingest.deduplicate_reports(source.stream, reports)
    assert measure_last_batch_work(source, job, messages, messages[:1])["shuffled"] < 10
    assert reports.read().count() == len(HISTORY)


@pytest.mark.parametrize("is_warehouse", [False, True])
def test_partial_refresh_scans_snapshot_once_and_prunes_warehouse_partitions(
    spark, warehouse, tmp_path, is_warehouse
):
    stale_rows = [(LAST_DAY, "840", 1.0, 1, 1.0, 1)]
    data_dir = write_snapshot(
        tmp_path / "flat", stg_transactions=HISTORY, mart_prior=stale_rows
    )
    if is_warehouse:
        warehouse.transactions.append(make_df(spark, HISTORY), "a")
        mart.refresh_changed_days(warehouse)
        data_dir = warehouse.root.uri
    for refresh_fn, num_date_args in (
        (mart.refresh_mart_incremental, 0),
        (mart.rebuild_mart_range, 2),
    ):
        with counted_work(spark) as metrics:
            refreshed_df = refresh_fn(spark, data_dir, *[LAST_DAY] * num_date_args)
        assert (
            0 <= metrics["read"] - (PER_DAY if is_warehouse else len(HISTORY)) < PER_DAY
        )
        assert max(refreshed_df.collect()) == (LAST_DAY, "840", 1000.0, 100, 1.0, 100)


def test_refresh_lists_only_new_loads(spark, warehouse, monkeypatch):
    for load_id in ("a", "b"):
        warehouse.transactions.append(make_df(spark, HISTORY[:200]), load_id)
    mart.refresh_changed_days(warehouse)
    warehouse.transactions.append(make_df(spark, [LATE]), "c")

    original_glob, listed_paths = Location.glob, []

    def recording_glob(self, pattern):
        listed_paths.extend(matches := original_glob(self, pattern))
        return matches

    monkeypatch.setattr(Location, "glob", recording_glob)
    assert mart.refresh_changed_days(warehouse).days == {START.date()}
    assert {path.name for path in listed_paths if "load_id" in path.name} == {
        "load_id=c"
    }


def test_time_range_read_scans_only_matching_days_of_clustered_table(spark, folder):
    cluster_keys = TRANSACTIONS.cluster_by
    time_column = TRANSACTIONS.time_column
    location = folder / "copy"
    layout.write_clustered(
        make_df(spark, [*HISTORY[:500], tx(None)]),
        location,
        columns=TRANSACTIONS.columns,
        order_by=cluster_keys,
        distribute_by=cluster_keys,
        time_column=time_column,
        segments=2,
    )
    time_range = at("2024-01-02"), at("2024-01-03")
    with counted_work(spark) as metrics:
        actual_rows = layout.read_time_range(
            location, TRANSACTIONS.schema, time_column, *time_range
        ).collect()
    assert_same_rows(actual_rows, HISTORY[100:200])
    assert metrics["read"] == PER_DAY


def test_bucketed_table_file_count_is_independent_of_input_partitions(spark, folder):
    df = make_df(spark, HISTORY).repartition(20)
    layout.write_bucketed(df, "few_files", folder / "table", TRANSACTIONS.cluster_by)
    assert len(folder.glob("table/part-*")) == layout.NUM_BUCKETS


def test_long_path_traversal_writes_few_rows_and_leaves_one_scratch_table(spark):
    edges = [(n, n + 1, START + timedelta(hours=n)) for n in range(20)]
    edges_df = materialize(
        make_df(spark, edges, "src long, dst long, time timestamp_ntz")
    )
    scratch_root = Path(scratch_folder(spark, "test").parent.uri.removeprefix("file:"))
    existing_markers = set(scratch_root.rglob("_SUCCESS"))
    with counted_work(spark) as metrics:
        arrivals_df = find_earliest_arrivals(
            edges_df, make_df(spark, [(0,)], "node long")
        )
    assert_same_rows(arrivals_df, [(0, None), *(edge[1:] for edge in edges)])
    assert metrics["written"] < 4 * len(edges)
    assert len(set(scratch_root.rglob("_SUCCESS")) - existing_markers) == 1
