"""Tests for partitioned tables: upserts, partition isolation and failure recovery."""

from __future__ import annotations

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_repeat, explode, lit

from remitlake.operators.merge import sql_merge_rows
from remitlake.plans.upkeep import compact
from remitlake.schemas import DATE, NUMBER, TEXT, TRANSACTIONS, build_schema
from remitlake.session import session_defaults
from remitlake.sources import tables
from remitlake.sources.filesystem import Location
from remitlake.sources.scratch import materialize
from remitlake.sources.tables import (
    DayPartitionedTable,
    LoadPartitionedTable,
    DuplicateKeyError,
)
from tests.builders import at, make_df, tx
from tests.comparison import assert_same_rows, list_data_files
from tests.faults import stopped_at

SCHEMA = build_schema(day=DATE, code=TEXT, total=NUMBER)
KEYS = ["day", "code"]
EVE = date(2023, 12, 31)
FIRST = date(2024, 1, 1)
SECOND = date(2024, 1, 2)
BEFORE = [
    (EVE, "840", 5.0),
    (FIRST, "840", 1.0),
    (FIRST, "840", 1.5),
    (FIRST, "826", 9.0),
    (SECOND, "978", 3.0),
    (SECOND, None, 2.0),
]
SOURCE = [
    (FIRST, "840", 70.0),
    (FIRST, "978", 250.0),
    (SECOND, "978", None),
    (SECOND, None, 4.0),
]
AFTER = [(EVE, "840", 5.0), (FIRST, "826", 9.0), *SOURCE]


@pytest.fixture
def table(spark, folder) -> DayPartitionedTable:
    seeded_table = DayPartitionedTable(folder / "table", SCHEMA, "day")
    seeded_table.fill(make_df(spark, BEFORE, SCHEMA))
    return seeded_table


def test_upsert_replaces_matched_rows_and_preserves_other_rows_and_files(spark, table):
    original_files = list_data_files(table.location, f"day={EVE}")
    for _ in range(2):
        assert table.upsert(make_df(spark, SOURCE, SCHEMA), KEYS) == {FIRST, SECOND}
        assert_same_rows(table.read(), AFTER)
    assert (
        original_files
        and list_data_files(table.location, f"day={EVE}") == original_files
    )
    assert not table.location.glob("_journal/*")


def test_sql_merge_updates_all_duplicates_and_never_matches_null_keys(spark, table):
    table.upsert(make_df(spark, SOURCE, SCHEMA), KEYS, sql_merge_rows)
    assert_same_rows(table.read(), [*AFTER, (FIRST, "840", 70.0), (SECOND, None, 2.0)])


def test_upsert_rejects_duplicate_source_keys(spark, table):
    with pytest.raises(DuplicateKeyError, match="2024-01-02"):
        table.upsert(make_df(spark, [*SOURCE, (SECOND, None, 5.0)], SCHEMA), KEYS)
    assert_same_rows(table.read(), BEFORE)


def test_fill_rejects_populated_table(spark, table):
    with pytest.raises(FileExistsError):
        table.fill(make_df(spark, SOURCE, SCHEMA))


def test_replace_days_can_clear_a_partition(spark, table):
    table.replace_days(make_df(spark, SOURCE[:1], SCHEMA), [FIRST, SECOND], change="c1")
    assert_same_rows(table.read(), [BEFORE[0], SOURCE[0]])
    assert table.has_applied("c1") and not table.has_applied("c2")


def test_partition_deleted_by_interrupted_overwrite_is_recovered(spark, table):
    with stopped_at(DayPartitionedTable, "_publish"):
        table.upsert(make_df(spark, SOURCE, SCHEMA), KEYS)
    shutil.rmtree((table.location / f"day={FIRST}").uri)

    table.upsert(make_df(spark, [(SECOND, None, 8.0)], SCHEMA), KEYS)
    table.finish_interrupted()
    assert_same_rows(table.read(), [*AFTER[:-1], (SECOND, None, 8.0)])


def test_uncommitted_change_is_ignored(spark, table):
    with stopped_at(Location, "write_json"):
        table.replace_days(make_df(spark, SOURCE, SCHEMA), change="c1")
    assert not table.has_applied("c1")
    assert_same_rows(table.read(), BEFORE)


def test_append_is_idempotent_per_load_id(spark, warehouse):
    staging = warehouse.transactions
    first_rows = [tx(), tx(None)]
    second_rows = [tx("2024-01-02 08:00")]
    assert staging.read().isEmpty() and staging.latest_time() is None
    for rows, load_id in (
        (first_rows, "001"),
        (second_rows, "002"),
        (first_rows, "001"),
        ([], "003"),
    ):
        staging.append(make_df(spark, rows), load_id)
    assert_same_rows(staging.read(), first_rows + second_rows)
    assert_same_rows(staging.read([None, SECOND]), [tx(None), *second_rows])
    assert staging.partitions() == {(FIRST, "001"), (None, "001"), (SECOND, "002")}
    assert staging.latest_time() == at("2024-01-02 08:00")
    assert staging.latest_time(ignoring=["002"]) == at("2024-01-01 12:00")


def test_append_rejects_load_id_that_needs_path_escaping(spark, warehouse):
    with pytest.raises(ValueError, match="load id"):
        warehouse.transactions.append(make_df(spark, [tx()]), "10:30")


@pytest.mark.parametrize("day_sizes", [None, {FIRST: 400_000}])
def test_skewed_day_of_identical_rows_is_written_by_multiple_tasks(
    spark, warehouse, day_sizes
):
    small_day_df = make_df(spark, [tx("2024-01-02", op=str(n)) for n in range(100)])
    duplicates_df = make_df(spark, [tx()] * 16).withColumn(
        "n", explode(array_repeat(lit(0), 25_000))
    )
    skewed_df = materialize(duplicates_df.drop("n").repartition(16)).unionByName(
        small_day_df
    )
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        warehouse.transactions.append(skewed_df, "a", day_sizes)

    def get_file_row_counts(day: date) -> list[int]:
        files = list_data_files(warehouse.transactions.location, f"day={day}")
        return [pq.read_metadata(file).num_rows for file in files]

    assert (
        sum(get_file_row_counts(FIRST)) == 400_000
        and len(get_file_row_counts(FIRST)) > 1
    )
    assert get_file_row_counts(SECOND) == [100]


def test_compaction_limits_file_size_recovers_from_failure_and_is_idempotent(
    spark, folder
):
    distinct_rows = [tx(op=f"op{n}") for n in range(5)] + [
        tx(None),
        tx(country="USA"),
        tx(amount=None),
    ]
    table = LoadPartitionedTable(
        folder / "staging", TRANSACTIONS.schema, "transaction_dt", (), 3
    )
    for load_id in "abc":
        table.append(make_df(spark, distinct_rows), load_id)
    with stopped_at(LoadPartitionedTable, "_publish"):
        table.compact(drop_repeats=True)
    shutil.rmtree((table.location / f"day={FIRST}").uri)

    table.compact(drop_repeats=True)
    assert_same_rows(table.read(), distinct_rows)
    assert {row.copies for row in table.read_counted().collect()} == {3}
    assert sorted(
        pq.read_metadata(f).num_rows for f in list_data_files(table.location)
    ) == [1, 1, 3, 3]


def test_compaction_merges_only_non_replayable_stream_batches(spark, warehouse):
    staging = warehouse.transactions
    load_ids = [f"stream-id-{batch_id:08d}" for batch_id in range(4)]
    for load_id in load_ids:
        staging.append(make_df(spark, [tx(), tx("2024-01-02")]), load_id)
    other_day_files = list_data_files(staging.location, f"day={SECOND}")
    compact(warehouse.targets["transactions"], [FIRST])
    assert list_data_files(staging.location, f"day={SECOND}") == other_day_files
    staging.append(make_df(spark, [tx(), tx("2024-01-02")]), load_ids[-1])
    assert_same_rows(staging.read(), [tx(), tx("2024-01-02")] * 4)
    assert (
        len(staging.partitions([FIRST]))
        == len(list_data_files(staging.location, f"*={FIRST}"))
        == 2
    )


def test_changes_are_unknown_once_load_history_limit_is_exceeded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "_REMEMBERED_LOADS", 2)
    staging = warehouse.transactions
    staging.append(make_df(spark, [tx()]), "a")
    cursor, _ = staging.changes_since(None)
    assert staging.changes_since(cursor) == (cursor, set())
    for load_id, expected_changes in (("b", {(FIRST, "b")}), ("c", None)):
        staging.append(make_df(spark, [tx()]), load_id)
        assert staging.changes_since(cursor)[1] == expected_changes
