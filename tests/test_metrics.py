"""Tests for daily metrics against hand-computed results, and for the mart refresh jobs."""

from __future__ import annotations

from datetime import date

import pytest

from remitlake.plans import mart
from remitlake.plans.metrics import (
    compute_daily_activity,
    compute_daily_metrics,
    compute_gross_and_net,
    convert_activity_per_quote,
)
from remitlake.schemas import GLOBAL_METRICS
from remitlake.sources.filesystem import Location
from tests.builders import make_df, quote, make_rates_df, tx
from tests.comparison import assert_same_rows, list_data_files
from tests.faults import stopped_at

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
EURO = {"currency": "978", "country": "germany"}
TRANSACTIONS = [
    tx("2024-01-01 09:00", 100),
    tx("2024-01-01 10:00", -40),
    tx("2024-01-01 23:59:59.999999", 10, sender="2", country="canada"),
    tx("2024-01-01 10:59", 200, sender="3", status="queued", **EURO),
    tx("2024-01-01 11:00", 200, sender="3", **EURO),
    tx("2024-01-01 12:00", 999, sender="-1", currency="978"),
    tx("2024-01-01 12:30", 999, receiver="0", **EURO),
    tx("2024-01-01 13:00", 999, sender=None, **EURO),
    tx("2024-01-01 13:30", 999, sender="abc", **EURO),
    tx("2024-01-01 14:00", 999, status="Done", **EURO),
    *[tx("2024-01-01 15:00", 80, sender="9" * 20, currency="036", country="australia")]
    * 2,
    tx("2024-01-02 00:00", 50, sender="3", **EURO),
    tx("2024-01-02 08:00", 7),
    tx("2024-01-02 09:00", None),
]
RATES = [
    quote("840", "978", "2024-01-01", 0.8),
    quote("840", "036", "2024-01-01", 2.0),
    quote("978", "840", "2024-01-01", 1.25),
    quote("036", "840", "2024-01-01 06:00", 0.5),
    quote("978", "036", "2024-01-01", 2.5),
    quote("978", "036", "2024-01-02", 2.4),
]
EXPECTED_METRICS = [
    (FIRST, "036", 80.0, 2, 2.0, 1),
    (FIRST, "840", 70.0, 3, 1.5, 2),
    (FIRST, "978", 250.0, 1, 1.0, 1),
    (SECOND, "840", 7.0, 2, 2.0, 1),
    (SECOND, "978", None, 1, 1.0, 1),
]
STALE_METRICS = [
    (day, code, 1.0, 1, 1.0, 1) for day in (FIRST, SECOND) for code in ("840", "555")
]


def totals(metrics) -> dict:
    return {(row[0].day, row[1]): tuple(row[2:4]) for row in metrics.collect()}


@pytest.fixture
def staged(spark):
    return make_df(spark, TRANSACTIONS), make_rates_df(spark, RATES)


@pytest.fixture
def stale_mart(spark, warehouse):
    warehouse.mart.fill(make_df(spark, STALE_METRICS, GLOBAL_METRICS.schema))
    return warehouse.mart


def test_daily_metrics(staged):
    assert_same_rows(compute_daily_metrics(*staged), EXPECTED_METRICS)


def test_daily_metrics_accepts_base_codes_as_dataframe(spark, staged):
    codes_df = make_df(spark, [("840",), ("unused",)], "currency_code string")
    assert_same_rows(
        compute_daily_metrics(*staged, base_codes=codes_df), EXPECTED_METRICS
    )


def test_refunds_decrease_net_and_increase_gross(staged):
    usd_df = compute_gross_and_net(*staged).filter("currency_from = '840'")
    assert_same_rows(
        usd_df,
        [
            (FIRST, "840", 70.0, 150.0, -40.0, 3, 1),
            (SECOND, "840", 7.0, 7.0, 0.0, 2, 0),
        ],
    )


def test_latest_quote_is_used_unless_converting_per_quote(spark, staged):
    rates = make_rates_df(spark, [*RATES, quote("978", "840", "2024-01-01 18:00", 1.5)])
    assert totals(compute_daily_metrics(staged[0], rates))[1, "978"] == (300.0, 1)
    per_quote = totals(
        convert_activity_per_quote(compute_daily_activity(staged[0]), rates)
    )
    assert (per_quote[1, "978"], per_quote[1, "840"]) == ((550.0, 2), (140.0, 6))


def test_missing_base_country_gives_null_totals_and_preserves_counts(staged):
    expected = [
        (day, code, None, *counts) for day, code, _, *counts in EXPECTED_METRICS
    ]
    assert_same_rows(compute_daily_metrics(*staged, base_country="nowhere"), expected)


def test_null_timestamp_row_contributes_base_code(spark, staged):
    actual = totals(
        compute_daily_metrics(
            make_df(spark, [*TRANSACTIONS, tx(None, currency="978")]), staged[1]
        )
    )
    assert (actual[1, "978"], actual[2, "978"]) == ((200.0, 1), (50.0, 1))


def test_full_refresh_reports_null_timestamps_and_deletes_no_rows(
    spark, staged, stale_mart
):
    transactions = make_df(
        spark, [*TRANSACTIONS, tx(None), tx(None), tx(None, status="queued")]
    )
    assert mart.refresh_all(stale_mart, transactions, staged[1]) == mart.RefreshResult(
        {FIRST, SECOND}, 2
    )
    assert_same_rows(
        stale_mart.read(), [*EXPECTED_METRICS, STALE_METRICS[1], STALE_METRICS[3]]
    )


def test_incremental_refresh_does_not_rewrite_earlier_partitions(staged, stale_mart):
    earlier_files = list_data_files(stale_mart.location, f"*={FIRST}")
    assert mart.refresh_from_last_day(stale_mart, *staged) == {SECOND}
    assert_same_rows(
        stale_mart.read(), [*STALE_METRICS[:2], STALE_METRICS[3], *EXPECTED_METRICS[3:]]
    )
    assert list_data_files(stale_mart.location, f"*={FIRST}") == earlier_files


def test_rebuild_deletes_orphaned_rows_only_within_date_range(staged, stale_mart):
    later_files = list_data_files(stale_mart.location, f"*={SECOND}")
    mart.rebuild_range(stale_mart, *staged, date(2023, 12, 1), FIRST)
    assert_same_rows(stale_mart.read(), [*EXPECTED_METRICS[:3], *STALE_METRICS[2:]])
    assert list_data_files(stale_mart.location, f"*={SECOND}") == later_files


def test_refreshes_only_changed_days_unless_base_codes_change(spark, staged, warehouse):
    def refresh_and_verify():
        refreshed_days = mart.refresh_changed_days(warehouse).days
        expected = compute_daily_metrics(
            warehouse.transactions.read(), warehouse.rates.read()
        )
        assert_same_rows(warehouse.mart.read(), expected)
        return refreshed_days

    warehouse.transactions.append(staged[0], "a")
    warehouse.rates.append(staged[1], "a")
    assert refresh_and_verify() == {FIRST, SECOND}
    assert refresh_and_verify() == set()

    warehouse.rates.append(
        make_rates_df(spark, [quote("978", "840", "2024-01-02", 2.0)]), "b"
    )
    assert refresh_and_verify() == {SECOND}

    warehouse.transactions.append(make_df(spark, [tx("2024-01-01 05:00", **EURO)]), "b")
    with stopped_at(Location, "write_json"):
        mart.refresh_changed_days(warehouse)
    assert refresh_and_verify() == {FIRST}

    warehouse.transactions.append(make_df(spark, [tx(None, currency="978")]), "c")
    assert refresh_and_verify() == {FIRST, SECOND}
