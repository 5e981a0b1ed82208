"""Tests for file I/O, JDBC and table layouts. Synthetic edge-case strings stress the formats."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, to_timestamp

from remitlake.plans import upkeep
from remitlake.schemas import GLOBAL_METRICS, LINES, TRANSACTIONS
from remitlake.session import session_defaults
from remitlake.sources import layout, scratch
from remitlake.sources.delimited import CSV, Dialect, read_delimited, write_delimited
from remitlake.sources.filesystem import Location
from remitlake.sources.inference import read_inferred
from remitlake.sources.jdbc import SETTINGS_PREFIX, Database
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.streams import as_messages
from remitlake.sources.warehouse import Warehouse
from remitlake.steps.loading import segment_sizes
from tests.builders import at, make_df, make_edge_case_transactions, tx
from tests.comparison import assert_same_rows

DELIVERY_DATE = date(2024, 4, 1)
EDGE_CASE_STRINGS = [
    "",
    " a ",
    "007",
    "a,b",
    '"',
    '""',
    "'",
    "''",
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#",
    "送金",
]
texts = st.none() | st.text(
    st.sampled_from(" \t,;\"'\\\n\r#\0\ufeffa0é\U0001f30d"), max_size=5
)
transactions = st.tuples(
    *[texts] * 7,
    st.none() | st.floats(),
    st.none() | st.datetimes(datetime(1900, 1, 1)),
)


@pytest.mark.parametrize("dialect", [CSV, Dialect(";", "'")])
@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(rows=st.lists(transactions, min_size=20, max_size=40))
@example(
    rows=[
        tx("2024-03-10 02:30:00.000001", op=text, kind=text)
        for text in EDGE_CASE_STRINGS
    ]
)
@example(rows=[tx(op="\ufeffmarked"), (None,) * 9])
def test_delimited_files_round_trip_and_overwrite_previous_export(
    spark, folder, dialect, rows
):
    write_delimited(make_df(spark, rows), folder / "export", dialect)
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    assert_same_rows(
        read_delimited(folder / "export", TRANSACTIONS, dialect=dialect), expected
    )


def test_export_does_not_overwrite_directory_with_unrelated_files(
    spark, folder, tmp_path
):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_delimited(make_df(spark, [tx()]), folder)
    assert (tmp_path / "notes.txt").exists()


def test_inference_reports_malformed_lines_and_string_override_keeps_leading_zeros(
    spark,
):
    content = [
        "\ufeffcode,count,rate,note,",
        "036,1,1.5,x,",
        "840,-2,2,,",
        "",
        "cut,line",
    ]
    lines_df = make_df(
        spark,
        [(DELIVERY_DATE, "f", n, text) for n, text in enumerate(content, 1)],
        LINES,
    )
    inferred_df = read_inferred(lines_df, 5).drop("delivery_date", "object_key")
    assert inferred_df.dtypes[1:-2] == [
        ("code", "bigint"),
        ("count", "bigint"),
        ("rate", "double"),
        ("note", "string"),
        ("column_5", "string"),
    ]
    assert_same_rows(
        inferred_df,
        [
            (2, 36, 1, 1.5, "x", None, None, None),
            (3, 840, -2, 2.0, None, None, None, None),
            (5, *[None] * 5, "field_count", "cut,line"),
        ],
    )
    string_override_df = read_inferred(lines_df, 5, {1: "string"}).filter(
        "reason IS NULL"
    )
    assert_same_rows(string_override_df.select("code"), [("036",), ("840",)])


def test_value_incompatible_with_type_override_is_reported(spark):
    content = ["id,amount", "a,1", "b,", "c,ten", "d,NaN"]
    lines_df = make_df(
        spark,
        [(DELIVERY_DATE, "f", n, text) for n, text in enumerate(content, 1)],
        LINES,
    )
    assert_same_rows(
        read_inferred(lines_df, 2, {2: "double"}).select(
            "amount", "reason", "line_text"
        ),
        [
            (1.0, None, None),
            (None,) * 3,
            *((None, "bad_value", line) for line in content[3:]),
        ],
    )


@pytest.mark.parametrize("connections", [1, 5])
def test_bulk_load_round_trips_valid_rows_and_rejects_oversized_values(
    spark, connections
):
    valid_rows = [
        tx("2024-03-10 02:30:00.000001", 0.1, kind=text)
        for text in [*EDGE_CASE_STRINGS, None]
    ]
    valid_rows += [tx(None, None, currency="\U0001f4b6" * 3)] * 2
    database = Database(spark, Database.embedded(spark).url, connections=connections)
    rejected_df = database.bulk_load(
        make_df(spark, [*valid_rows, tx(currency="8400")]), TRANSACTIONS, "t"
    )
    assert_same_rows(rejected_df, [tx(currency="8400")])
    assert_same_rows(database.read("t"), valid_rows)
    index_query = "SELECT conglomerateid FROM sys.sysconglomerates WHERE conglomeratename LIKE 'IX%'"
    assert database.query(index_query).count() == 1


def test_bulk_load_does_not_duplicate_rows_on_task_retry(spark, monkeypatch):
    original_write = Database._write

    def write_with_retry(self, df, spec, table, mode):
        original_write(self, df, spec, table, mode)
        if mode == "overwrite":
            original_write(self, df.filter("amount = 1"), spec, table, "append")

    monkeypatch.setattr(Database, "_write", write_with_retry)
    rows = [tx(amount=1), tx(amount=1), tx(amount=2)]
    database = Database.embedded(spark)
    database.bulk_load(make_df(spark, rows), TRANSACTIONS, "t")
    assert_same_rows(database.read("t"), rows)


def test_connection_settings_are_read_from_session_config(spark):
    # Dummy URL and password; no connection is opened.
    jdbc_settings = {"url": "jdbc:example://host/db", "password": "not-a-real-password"}
    session_conf = {
        SETTINGS_PREFIX + k: v for k, v in {**jdbc_settings, "connections": 3}.items()
    }
    with session_defaults(spark, session_conf):
        database = Database.from_session(spark)
    assert database.connections == 3
    assert {"url": database.url, **database.options} == jdbc_settings
    assert "password" not in repr(database)


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    scratch_uri = scratch.scratch_folder(spark, "test").uri
    assert scratch_uri.startswith(
        configured_dir or spark.sparkContext.getCheckpointDir()
    )


def test_temporary_scope_removes_only_its_own_temporary_folders(spark):
    outer_dir = scratch.temporary_folder(spark, "earlier")
    with scratch.temporary_scope():
        scoped_dir = scratch.temporary_folder(spark, "a")
        output_dir = scratch.scratch_folder(spark, "b")
    assert (outer_dir.exists(), scoped_dir.exists(), output_dir.exists()) == (
        True,
        False,
        True,
    )


def test_segments_depend_only_on_key_and_are_balanced(spark, medium_dir):
    stored_df = upkeep.segmented_write(spark, medium_dir).filter(
        "table_name = 'transactions'"
    )
    keys = TRANSACTIONS.cluster_by
    key_counts_df = Snapshot(spark, medium_dir).transactions.groupBy(*keys).count()
    assert_same_rows(
        stored_df.drop("table_name"), key_counts_df.select("*", layout.bucket_id(keys))
    )
    sizes = dict(segment_sizes(spark, medium_dir).collect())
    assert (
        set(sizes) == set(range(16)) and max(sizes.values()) < sum(sizes.values()) / 12
    )


@pytest.mark.parametrize("time_column", [None, "transaction_dt"])
def test_clustered_copy_is_sorted_across_files_and_overwritten_on_refresh(
    spark, folder, monkeypatch, time_column
):
    monkeypatch.setattr(layout, "MAX_ROWS_PER_FILE", 40)
    rows = make_edge_case_transactions(400, seed=1) + [tx()] * 300
    keys = TRANSACTIONS.cluster_by
    for batch in ([tx(op="old")], rows):
        layout.write_clustered(
            make_df(spark, batch),
            folder / "copy",
            columns=TRANSACTIONS.columns,
            order_by=keys,
            distribute_by=keys,
            time_column=time_column,
            segments=3,
        )
    clustered_rows = (
        layout.read_clustered(folder / "copy", TRANSACTIONS.schema)
        .orderBy("ordinal")
        .collect()
    )
    assert Counter(row[:9] for row in clustered_rows) == Counter(rows)

    sort_keys_by_segment = defaultdict(list)
    for row in clustered_rows:
        sort_keys_by_segment[row.segment].append(
            (row.transaction_dt or datetime.min, row.operation_id)
        )
        assert row.ordinal == len(sort_keys_by_segment[row.segment])
    for segment, sort_keys in sort_keys_by_segment.items():
        segment_files = Path(folder.uri).glob(f"copy/**/segment={segment}/*.parquet")
        sorted_files = sorted(
            segment_files, key=lambda file: ("day=_" not in str(file), file)
        )
        id_columns = (
            pq.ParquetFile(file).read()["operation_id"] for file in sorted_files
        )
        ids_on_disk = [id_ for column in id_columns for id_ in column.to_pylist()]
        assert sort_keys == sorted(sort_keys) and ids_on_disk == [
            id_ for _, id_ in sort_keys
        ]


def test_recreated_tables_declare_their_constraints(spark, tangled_dir):
    columns = {
        (r.table_name, r.ordinal): r[2:]
        for r in upkeep.recreate_tables(spark, tangled_dir).collect()
    }
    staged_count = Snapshot(spark, tangled_dir).transactions.count()
    assert len(columns) == 19
    assert columns["transactions", 1] == (
        "operation_id",
        "string",
        100,
        True,
        staged_count,
        0,
    )
    assert columns["transactions", 9] == (
        "transaction_dt",
        "timestamp_ntz",
        None,
        False,
        staged_count,
        0,
    )
    assert columns["currencies", 3] == (
        "date_update",
        "timestamp_ntz",
        None,
        True,
        140,
        0,
    )
    assert columns["global_metrics", 1] == ("date_update", "date", None, True, 20, 0)
    assert columns["global_metrics", 4] == (
        "cnt_transactions",
        "bigint",
        None,
        False,
        20,
        0,
    )


def test_recreated_tables_can_be_loaded_and_queried(spark, warehouse):
    mart_row = (DELIVERY_DATE, "840", 1.0, 1, 1.0, 1)
    for _ in range(2):
        warehouse.recreate("reset")
        assert all(
            spark.table(name).isEmpty() for name in warehouse.catalog_tables("reset")
        )
        warehouse.transactions.append(make_df(spark, [tx()]), "a")
        warehouse.mart.fill(make_df(spark, [mart_row], GLOBAL_METRICS.schema))
        warehouse.update_catalog("reset")
        assert_same_rows(
            spark.table("reset_staging.transactions").select(TRANSACTIONS.columns),
            [tx()],
        )
        assert_same_rows(
            spark.table("reset_mart.global_metrics").select(GLOBAL_METRICS.columns),
            [mart_row],
        )


def test_warehouse_with_relative_path_is_queryable_after_catalog_registration(
    spark, tmp_path
):
    warehouse = Warehouse(Location(spark, os.path.relpath(tmp_path / "with space")))
    warehouse.transactions.append(make_df(spark, [tx()]), "a")
    warehouse.update_catalog("joined")
    assert spark.table("joined_staging.transactions").count() == 1


def test_kafka_records_are_converted_to_messages(spark):
    records_df = spark.range(1).select(
        lit(b"k").alias("key"),
        lit("é".encode()).alias("value"),
        lit(3).alias("partition"),
        col("id").alias("offset"),
        to_timestamp(lit("2024-03-10 02:30:00Z")).alias("timestamp"),
    )
    assert_same_rows(
        as_messages(records_df), [(0, 3, at("2024-03-10 02:30"), "k", "é")]
    )
