"""Tests for incremental loads and the daily job, using synthetic files with malformed lines."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date

import pytest

from remitlake.jobs import load_equivalent_sql
from remitlake.plans import ingest, mart
from remitlake.plans.metrics import compute_daily_metrics
from remitlake.plans.upkeep import compact
from remitlake.schemas import PAYMENTS, TEXT, TRANSACTIONS, Field
from tests.builders import at, make_df, quote, make_rates_df, tx
from tests.comparison import assert_same_rows, connect

DAYS = [date(2024, 4, day) for day in (1, 2, 3)]
WATERMARK = at("2024-03-31 10:00:00.250")
EARLY = tx("2024-03-30 09:00", op="early")
AT_MARK = tx(WATERMARK, op="mark", currency="036")
LATE = tx("2024-03-31 10:00:00.100", op="late")
JUST_AFTER_WATERMARK = tx(
    "2024-03-31 10:00:00.251", op="after", currency="978", country="spain"
)
NEXT_DAY = tx("2024-04-01 08:00", op="next")
QUOTES = [
    quote("978", "840", "2024-03-30", 1.25),
    quote("978", "840", "2024-03-31", 1.5),
]
FILES = {
    DAYS[0]: {"a.csv": [EARLY, AT_MARK, "", "cut,line"], "b.csv": []},
    DAYS[1]: {
        "a.csv": [AT_MARK, LATE, LATE, NEXT_DAY],
        "b.csv": [JUST_AFTER_WATERMARK, JUST_AFTER_WATERMARK],
    },
    DAYS[2]: {"a.csv": [LATE, NEXT_DAY]},
}
EXPECTED_STAGED = [EARLY, AT_MARK, NEXT_DAY, JUST_AFTER_WATERMARK, JUST_AFTER_WATERMARK]
TRANSACTION_LOG = [
    (DAYS[0], "transactions", "a.csv", None, 3, 1, 0, 2),
    (DAYS[0], "transactions", "b.csv", None, 0, 0, 0, 0),
    (DAYS[1], "transactions", "a.csv", WATERMARK, 4, 0, 3, 1),
    (DAYS[1], "transactions", "b.csv", WATERMARK, 2, 0, 0, 2),
    (DAYS[2], "transactions", "a.csv", NEXT_DAY.time, 2, 0, 2, 0),
]


def read_transaction_log(warehouse):
    return warehouse.load_log["transactions"].read().drop("file_version")


def assert_fully_loaded(spark, warehouse, expected_log=TRANSACTION_LOG):
    assert_same_rows(warehouse.transactions.read(), EXPECTED_STAGED)
    assert_same_rows(warehouse.rates.read(), QUOTES)
    assert_same_rows(read_transaction_log(warehouse), expected_log)
    assert_same_rows(
        warehouse.quarantine["transactions"].read(),
        [("transactions", DAYS[0], "a.csv", 5, "field_count", "cut,line")],
    )
    expected = compute_daily_metrics(
        make_df(spark, EXPECTED_STAGED), make_rates_df(spark, QUOTES)
    )
    assert_same_rows(warehouse.mart.read(), expected)


@pytest.mark.parametrize(
    "columns, complaint",
    [
        (["operation_id", "memo"], "no columns"),
        (["amount"], "requires"),
        (["operation_id"] * 2, "twice"),
    ],
)
def test_target_rejects_invalid_column_list(warehouse, columns, complaint):
    with pytest.raises(ValueError, match=complaint):
        warehouse.target("transactions", TRANSACTIONS, columns)


def test_target_rejects_reserved_column_name(warehouse):
    spec = replace(PAYMENTS, fields=(*PAYMENTS.fields, Field("Day", TEXT)))
    with pytest.raises(ValueError, match="day"):
        warehouse.target("transactions", spec)


@pytest.mark.parametrize("snapshot", ["small_dir", "tangled_dir"])
def test_files_to_mart_matches_full_refresh(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    with connect(data_dir) as conn:
        for table, load_job, time_col in (
            ("stg_transactions", ingest.load_transactions, "transaction_dt"),
            ("stg_currencies", ingest.load_rates, "date_update"),
        ):
            watermark_sql = f"(SELECT max({time_col}) FROM {table})"
            new_rows_sql = f"FROM ({load_equivalent_sql(load_job)}) WHERE {time_col} > {watermark_sql}"
            conn.sql(
                f"CREATE TABLE final_{table} AS FROM {table} UNION ALL {new_rows_sql}"
            )
            conn.sql(f"CREATE OR REPLACE VIEW {table} AS FROM final_{table}")
        expected = conn.sql(load_equivalent_sql(mart.refresh_mart)).fetchall()
    assert_same_rows(ingest.files_to_mart(spark, data_dir), expected)
