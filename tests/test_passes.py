"""Verify that jobs avoid redundant scans and shuffles. Malformed records are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from remitlake.jobs import load_equivalent_sql
from remitlake.operators.asof import look_ahead
from remitlake.operators.skew import HOT_KEY_ROWS_SETTING, TASK_BYTES_SETTING
from remitlake.schemas import TRANSACTIONS
from remitlake.session import session_defaults
from remitlake.sources.filesystem import Location
from remitlake.sources.tables import (
    COPIES_COLUMN,
    LOAD_ID_COLUMN,
    DayPartitionedTable,
    LoadPartitionedTable,
)
from remitlake.streaming.operations import (
    StuckOperationMonitor,
    stream_stuck_operations,
)
from tests.builders import at, make_df, tx, write_snapshot
from tests.comparison import assert_matches_sql, assert_same_rows, list_data_files
from tests.faults import stopped_at
from tests.test_growth import NO_BROADCAST
from tests.test_streaming import ManualStream
from tests.test_work import DAYS, HISTORY, measure_last_batch_work
from tests.work import counted_work

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SMALL_TASKS = {TASK_BYTES_SETTING: 8_000}


def assert_deduplicated_with_counts(table: LoadPartitionedTable, rows: list) -> None:
    counts_df = table.read_counted().select(*TRANSACTIONS.columns, COPIES_COLUMN)
    assert_same_rows(
        counts_df, [(*row, copies) for row, copies in Counter(rows).items()]
    )


def test_compaction_scans_table_and_journal_once_in_few_jobs(spark, warehouse):
    edge_cases = [
        tx(None),
        tx(None, None, op=None),
        tx(country=""),
        tx(country=None),
        tx("0001-01-01"),
    ]
    staging = warehouse.transactions
    rows = [*HISTORY, *HISTORY[::7], *edge_cases, *edge_cases]
    for load_id, load_rows in (("a", rows[::2]), ("b", rows[1::2])):
        staging.append(make_df(spark, load_rows), load_id)
    file_count = len(list_data_files(staging.location))
    with session_defaults(spark, SMALL_TASKS), counted_work(spark) as metrics:
        staging.compact(drop_repeats=True)
    assert_deduplicated_with_counts(staging, rows)
    assert (
        len(list_data_files(staging.location)) == len(staging.partitions()) == DAYS + 2
    )
    assert metrics["read"] == file_count + len(rows) + len(set(rows))
    assert metrics["jobs"] < DAYS / 2


@pytest.mark.parametrize("day", ["2024-01-01", None])
def test_compaction_limits_hot_key_detection_to_skewed_day(spark, warehouse, day):
    staging, copies = warehouse.transactions, 1_000
    rows = [*HISTORY, *[tx(day)] * copies]
    staging.append(make_df(spark, rows), "a")
    settings = SMALL_TASKS | {HOT_KEY_ROWS_SETTING: 100}
    with session_defaults(spark, settings), counted_work(spark) as metrics:
        staging.compact(drop_repeats=True)
    assert_deduplicated_with_counts(staging, rows)
    assert metrics["shuffled"] < 2 * len(HISTORY) + copies / 2
    assert metrics["read"] < 3 * len(rows)


@pytest.mark.parametrize(
    "stop", [(Location, "move_to", 2), (LoadPartitionedTable, "_write")]
)
def test_compaction_interrupted_during_publish_preserves_all_loads(
    spark, warehouse, stop
):
    staging = warehouse.transactions
    compacted_rows = [tx(), tx("2024-01-02"), tx(None)]
    uncompacted_rows = [tx(), tx(), tx("2024-01-03")]
    for load_id, rows in (
        ("a", compacted_rows),
        ("b", compacted_rows),
        ("kept", uncompacted_rows),
    ):
        staging.append(make_df(spark, rows), load_id)
    with stopped_at(*stop):
        staging.compact(keep=["kept"], drop_repeats=True)
    staging.finish_interrupted()
    assert_same_rows(
        staging.read_counted().select(
            *TRANSACTIONS.columns, COPIES_COLUMN, col(LOAD_ID_COLUMN) == "kept"
        ),
        [
            *((*row, 2, False) for row in compacted_rows),
            *((*row, 1, True) for row in uncompacted_rows),
        ],
    )
    assert len(list_data_files(staging.location)) == len(staging.partitions()) == 5


def test_large_batch_is_joined_to_outcomes_once(spark, folder):
    source = ManualStream(folder)
    monitor = StuckOperationMonitor(folder)
    queued_rows = [row._replace(status="queued") for row in HISTORY]
    batch = [
        *queued_rows,
        *(row._replace(status="processing") for row in HISTORY),
        *HISTORY[1:],
    ]
    with session_defaults(spark, NO_BROADCAST):
        metrics = measure_last_batch_work(source, monitor.watch(source.stream), batch)
    assert_same_rows(
        monitor.alerts.read(),
        [(queued_rows[0].operation_id, queued_rows[0].time, None)],
    )
    assert metrics["read"] < 5 * len(batch) and metrics["shuffled"] < 2.2 * len(batch)


@pytest.mark.parametrize(
    "stop", [(LoadPartitionedTable, "append"), (DayPartitionedTable, "replace_days")]
)
def test_edge_case_events_raise_same_alerts_after_restart(
    folder, tmp_path, as_if_huge, stop
):
    source = ManualStream(folder)
    monitor = StuckOperationMonitor(folder)
    job = monitor.watch(source.stream)
    hours = [at("2024-03-09") + timedelta(hours=n) for n in range(30)]
    first_batch = [
        *[tx(time, op="hot", status="queued") for time in hours] * 2,
        *[tx(time, op="never queued") for time in hours],
        tx("2024-03-10 02:30", op=None, status="queued"),
        tx("2024-03-10 02:30", op=None),
        tx("2024-03-10 04:00", op="", status="queued"),
    ]
    time_advance_batch = [
        tx("2024-03-10 06:00", op="", status=None),
        tx(hours[0], status="Done"),
    ]
    last_batch = [
        *(tx(time, op="hot") for time in hours[::7]),
        tx("2024-03-10 04:59", status="queued"),
    ]
    for batch in ([tx(None, status="queued")], first_batch, time_advance_batch):
        source.send(job, batch)
    with stopped_at(*stop, after=True):
        source.send(job, last_batch)
    job.catch_up(folder / "checkpoint")
    data_dir = write_snapshot(
        tmp_path / "all", stg_transactions=first_batch + time_advance_batch + last_batch
    )
    assert_matches_sql(
        monitor.alerts.read(), load_equivalent_sql(stream_stuck_operations), data_dir
    )


def test_batch_with_only_overdue_queued_events_raises_alerts(folder):
    source = ManualStream(folder)
    monitor = StuckOperationMonitor(folder)
    late_event = tx("0001-01-02", status="queued")
    for batch in ([tx(status="processing")], [late_event, late_event], [late_event]):
        source.send(monitor.watch(source.stream), batch)
    assert_same_rows(monitor.alerts.read(), [("op", late_event.time, None)])


@pytest.mark.parametrize("hot_rows", [4, 50])
def test_distinct_probes_are_reaggregated_only_for_hot_keys(spark, hot_rows):
    first_ts = at("2024-01-01")
    second_ts = at("2024-01-02")
    probes_df = make_df(
        spark,
        [("a", first_ts), ("a", second_ts), ("b", first_ts)],
        "k string, t timestamp_ntz",
    )
    events = [("a", first_ts, 1), ("a", second_ts, 2)] * 3
    events = make_df(spark, events, "k string, t timestamp_ntz, m long")
    with session_defaults(spark, {HOT_KEY_ROWS_SETTING: hot_rows}):
        result_df = look_ahead(
            probes_df, events, ["k"], "t", inclusive=True, probes_are_distinct=True
        )
    assert_same_rows(
        result_df, [("a", first_ts, 1), ("a", second_ts, 2), ("b", first_ts, None)]
    )
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert ("Aggregate" in plan) == (hot_rows == 4)
