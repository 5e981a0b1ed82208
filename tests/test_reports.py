"""Test reports and audits against hand-computed results, covering ties, boundaries and nulls."""

from __future__ import annotations

from datetime import date

import pytest

from remitlake.jobs import get_all_jobs
from tests.builders import (
    RATE_HEADER,
    TRANSACTION_HEADER,
    at,
    csv_line,
    json_message,
    quote,
    tx,
    write_snapshot,
)
from tests.comparison import assert_same_rows

EURO = {"currency": "978", "country": "spain"}
# Identifies 840 as the dollar currency code without affecting any daily totals.
UNDATED_DOLLARS = tx(None)
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
NOON = at("2024-01-01 12:00")


def january(day: int) -> date:
    return date(2024, 1, day)


def make_delivery_lines(
    day: int, header: str, rows: list, file_name: str = "f.csv"
) -> list[tuple]:
    lines = [header, *(row if isinstance(row, str) else csv_line(row) for row in rows)]
    return [
        (date(2024, 4, day), file_name, line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job_name: str, transactions=(), rates=(), **tables):
        tables |= {"stg_transactions": transactions, "stg_currencies": rates}
        return get_all_jobs()[job_name](spark, write_snapshot(tmp_path, **tables))

    return run_report


def test_asof_join_uses_latest_positive_rate_and_breaks_ties_by_target_currency(report):
    times = ["01-01 11:59:59.999999", "01-01 12:00", "01-03 09:00", "01-04 00:00"]
    rows = [
        UNDATED_DOLLARS,
        tx(None, currency="997"),
        *(tx(f"2024-{t}", **EURO) for t in times),
    ]
    rows += [
        tx("2024-01-03", None, **EURO),
        tx("2024-01-03", -5),
        tx("2024-01-03", currency=None),
    ]
    rates = [
        quote("978", "840", "2024-01-01 12:00", 2.0),
        *(
            quote("978", "840", "2024-01-02", invalid_rate)
            for invalid_rate in (0.0, -1.0, None)
        ),
        quote("978", "036", "2024-01-03", 7.0),
        quote("978", "840", "2024-01-04", 9.0),
        *(quote("978", "997", "2024-01-04", rate) for rate in (3.0, 4.0)),
    ]
    assert_same_rows(
        report("turnover_asof_rate", rows, rates),
        [
            (january(1), "978", 20.0, 2, 0, 1),
            (january(3), "978", 20.0, 2, 2, 0),
            (january(3), "840", -5.0, 1, 0, 0),
            (january(3), None, None, 1, 0, 1),
            (january(4), "978", 40.0, 1, 0, 0),
        ],
    )


def test_rate_routes_prefer_fewest_hops_then_best_rate_and_allow_inverse_pairs(report):
    codes = ["AAA", "BBB", "CCC", "DDD", None]
    rows = [tx(), *(tx(currency=code, country="uk") for code in codes)]
    rates = [
        quote("AAA", "840", "2024-01-01 08:00", 9.0),
        *(quote("AAA", "840", "2024-01-01 09:00", rate) for rate in (1.0, 2.0)),
        quote("AAA", "840", "2024-01-01 10:00", 0.0),
        quote("840", "AAA", "2024-01-01 11:00", 0.01),
        quote("840", "BBB", "2024-01-01", 4.0),
        quote("BBB", "AAA", "2024-01-01", 100.0),
        quote("CCC", "AAA", "2024-01-01", 3.0),
        quote("CCC", "BBB", "2024-01-01", 32.0),
        quote("DDD", "840", "2024-01-02", 1.0),
    ]
    assert_same_rows(
        report("turnover_by_rate_routes", rows, rates).drop(
            "date_update", "cnt_transactions"
        ),
        [
            ("840", 0, 1.0, 10.0),
            ("AAA", 1, 2.0, 20.0),
            ("BBB", 1, 0.25, 2.5),
            ("CCC", 2, 8.0, 80.0),
            ("DDD", None, None, None),
            (None, None, None, None),
        ],
    )


def test_refund_matches_latest_payment_asof_refund_time_and_breaks_ties_by_smallest_id(
    report,
):
    rows = [
        tx("2024-01-01 23:59", op="old"),
        tx("2024-01-05", op="b"),
        tx("2024-01-05", op="B"),
    ]
    rows += [tx("2024-01-02 00:01", -10, op="r1")] * 2
    rows += [tx("2024-01-05", -10, op="r2"), tx("2024-01-01", -10, op="early")]
    rows += [
        tx("2024-01-06", -10, op="spelling", sender="01"),
        tx(None, -10, op="undated"),
    ]
    rows += [tx(currency=None), tx("2024-01-06", -10, op="no code", currency=None)]
    columns = ["operation_id", "payment_id", "payment_dt", "days_after"]
    assert_same_rows(
        report("refund_matching", rows).select(columns),
        [
            *[("r1", "old", at("2024-01-01 23:59"), 1)] * 2,
            ("r2", "B", at("2024-01-05"), 0),
            *[
                (operation_id, None, None, None)
                for operation_id in ("early", "spelling", "no code")
            ],
        ],
    )


def test_double_payment_is_within_sixty_seconds_of_previous_payment(report):
    times = {
        "a": "00:00",
        "B": "00:00",
        "c": "01:00",
        "d": "02:00.000001",
        "e": "02:00.500001",
    }
    rows = [tx(f"2024-01-01 12:{time}", op=op) for op, time in times.items()]
    rows += [tx("2024-01-01 12:01:30", op="a"), tx(op="other amount", amount=11)]
    rows += [
        tx(op=op, **overrides)
        for op in "xy"
        for overrides in ({"amount": -10}, {"currency": None})
    ]
    assert_same_rows(
        report("double_payments", rows).select(
            "operation_id", "previous_id", "gap_seconds"
        ),
        [("a", "B", 0.0), ("c", "a", 60.0), ("e", "d", 0.5)],
    )


def test_rolling_turnover_respects_7_day_28_day_and_month_to_date_boundaries(report):
    rows = [
        tx("2024-01-05", -10),
        tx("2024-01-06", 1, sender="01"),
        tx("2024-01-06", None),
    ]
    rows += [tx("2024-02-02", 100, country=None)]
    actual = {
        (row.day, row.country): row[2:]
        for row in report("rolling_turnover", rows).collect()
    }
    assert len(actual) == 2 * 29
    assert actual[january(6), "usa"] == (11, 11, 11, 2, 2, 2)
    assert actual[january(11), "usa"] == (11, 11, 11, 0, 2, 2)
    assert actual[january(12), "usa"] == (1, 11, 11, 0, 2, 2)
    assert actual[january(13), "usa"] == (0, 11, 11, 0, 0, 2)
    assert actual[date(2024, 2, 1), "usa"] == (0, 11, 0, 0, 0, 2)
    assert actual[date(2024, 2, 2), "usa"] == (0, 1, 0, 0, 0, 2)
    assert actual[january(5), None] == (0, 0, 0, 0, 0, 0)
    assert actual[date(2024, 2, 2), None] == (100, 100, 100, 1, 1, 1)


def test_rate_revisions_compare_max_rates_with_last_delivery_containing_rates(report):
    def make_usd_quote(code, rate, time="2024-03-02"):
        return quote(code, "840", time, rate)

    before = [
        make_usd_quote("A", 1.0),
        make_usd_quote("A", 2.0),
        make_usd_quote("B", None),
        make_usd_quote(None, 1.0),
        make_usd_quote("C", 1.0),
    ]
    after = [
        make_usd_quote("A", 2.0),
        make_usd_quote("A", None),
        make_usd_quote("B", 0.0),
        make_usd_quote(None, 3.0),
        make_usd_quote("D", 5.0),
    ]
    after.append(make_usd_quote("E", 5.0, "2024-03-02 00:00:00.000001"))
    # The truncated line is synthetic.
    lines = [
        *make_delivery_lines(1, RATE_HEADER, before),
        *make_delivery_lines(2, RATE_HEADER, ["cut,line"]),
    ]
    result_df = report(
        "rate_revisions",
        rate_lines=[*lines, *make_delivery_lines(3, RATE_HEADER, after)],
    )
    assert {row.delivery_date for row in result_df.collect()} == {date(2024, 4, 3)}
    assert_same_rows(
        result_df.select("currency_code", "change", "old_rate", "new_rate"),
        [
            ("B", "revised", None, 0.0),
            (None, "revised", 1.0, 3.0),
            ("C", "withdrawn", 1.0, None),
            ("D", "backdated", None, 5.0),
        ],
    )


def test_missing_rate_spans_include_inactive_days_and_treat_zero_as_missing(report):
    rows = [
        tx("2024-01-01", -3, **EURO),
        tx("2024-01-01", 4, **EURO),
        tx("2024-01-06", **EURO),
    ]
    rate_by_day = {2: 1.0, 3: 0.0, 4: None, 6: 1.0}
    rates = [
        quote("978", "840", f"2024-01-0{day}", rate)
        for day, rate in rate_by_day.items()
    ]
    rates.append(quote("840", "978", "2024-01-05", 1.0))
    assert_same_rows(
        report("missing_rate_spans", [UNDATED_DOLLARS, *rows], rates),
        [
            ("978", january(1), january(1), 1, 2, 7.0),
            ("978", january(3), january(5), 3, 0, 0.0),
        ],
    )


def test_delivery_diff_compares_files_as_multisets_of_lines(report):
    versions = {1: ["a", "a", "b"], 3: ["b", "  ", "a", "a"], 4: ["a", "B", "b", "b"]}
    lines = [
        line
        for day, rows in versions.items()
        for line in make_delivery_lines(day, f"h{day}", rows)
    ]
    lines += make_delivery_lines(2, "header", [], "empty.csv")
    assert_same_rows(
        report("delivery_diff", transaction_lines=lines).drop("delivery_date"),
        [
            ("f.csv", None, 0, 3, 0, False),
            ("empty.csv", None, 0, 0, 0, False),
            ("f.csv", date(2024, 4, 1), 3, 0, 0, True),
            ("f.csv", date(2024, 4, 3), 2, 2, 1, False),
        ],
    )


def test_high_water_marks_keep_fractional_seconds_in_lag_and_truncate_them_in_text(
    report,
):
    latest_ts = at("2024-03-10 02:30:00.75")
    lagging_ts = at("2024-03-10 01:30:00.5")
    rows = [
        tx(latest_ts, status="queued"),
        tx(None),
        tx(lagging_ts, country=None),
        tx(None, country="uk"),
    ]
    assert_same_rows(
        report("high_water_marks", rows).drop("table_name"),
        [
            ("usa", 2, latest_ts, latest_ts, "2024-03-10 02:30:00", 0.0),
            (None, 1, lagging_ts, latest_ts, "2024-03-10 01:30:00", 3600.25),
            ("uk", 1, None, latest_ts, None, None),
        ],
    )


def test_top_senders_rank_at_cent_precision_and_break_ties_lexicographically(report):
    rows = [tx(amount=5, sender=str(sender_id)) for sender_id in range(20, 30)]
    rows += [
        tx(amount=-7.004, sender="9"),
        tx(amount=7, sender="10"),
        tx(amount=None, sender="10"),
    ]
    assert_same_rows(
        report("top_senders", rows).select("place", "sender", "gross", "row_count"),
        [
            (1, "10", 7.0, 1),
            (2, "9", 7.004, 1),
            *[(3 + n, f"2{n}", 5.0, 1) for n in range(8)],
        ],
    )


def test_funnel_applies_outcome_precedence_and_excludes_instant_completions_from_latency(
    report,
):
    rows = [tx(op=op, status="queued") for op in "abcde"] + [tx(op="instant")]
    rows += [
        tx("2024-01-01 12:00:01.5", op="a"),
        tx("2024-01-08 12:00", op="b", country="zambia"),
    ]
    rows += [tx(op=op, status="blocked") for op in "ac"] + [tx(None, op="e")]
    rows += [tx(op=op, status="cancelled", country=None) for op in "cd"]
    assert_same_rows(
        report("completion_funnel", rows),
        [(january(1), "usa", 6, 3, 1, 1, 1, 1.5, 604_800.0)],
    )


def test_exclusion_report_assigns_first_matching_outcome_to_each_row(report):
    rows = [
        tx(None, 1, status=None, sender="0"),
        tx(amount=-2, sender="", receiver=None),
    ]
    rows += [
        tx(None, 3, receiver="-1"),
        tx(None, None),
        tx(amount=None, **EURO),
        tx(**EURO),
        tx(),
    ]
    assert_same_rows(
        report("exclusion_report", rows).drop("row_count"),
        [
            (None, "840", "not_done", 1.0),
            (january(1), "840", "bad_sender", 2.0),
            (None, "840", "bad_receiver", 3.0),
            (None, "840", "undated", None),
            (january(1), "978", "no_amount", None),
            (january(1), "978", "no_rate", 10.0),
            (january(1), "840", "converted", 10.0),
        ],
    )


def test_status_history_orders_ties_deterministically_and_merges_consecutive_duplicates(
    report,
):
    later_ts = at("2024-01-03")
    rows = [
        tx(status=status)
        for status in ("done", "blocked", None, "processing", "queued")
    ]
    rows += [
        tx("2024-01-02"),
        tx(later_ts, status="queued"),
        tx(None, status="cancelled"),
    ]
    tied_statuses = enumerate(["queued", "processing", None, "blocked"], 1)
    assert_same_rows(
        report("operation_status_history", rows * 2).drop("operation_id"),
        [
            *[
                (version, status, NOON, NOON, False)
                for version, status in tied_statuses
            ],
            (5, "done", NOON, later_ts, False),
            (6, "queued", later_ts, None, True),
        ],
    )


def test_source_precedence_is_staging_then_files_then_topic(report):
    staged_rows = [
        tx(op="all", amount=1),
        tx(op="all", amount=2),
        tx(op="euro", **EURO),
    ]
    file_rows = [
        tx(op="all", amount=50),
        tx(op="late", amount=4, sender="2"),
        "cut,line",
    ]
    topic_rows = [
        tx(op="all", amount=60),
        tx(op="late", amount=70),
        *[tx(op="lost", amount=-8)] * 2,
    ]
    result_df = report(
        "all_sources_to_mart",
        staged_rows,
        [quote("978", "840", "2024-01-01 18:00", 9.0)],
        # The truncated line is synthetic.
        transaction_lines=make_delivery_lines(1, TRANSACTION_HEADER, file_rows),
        rate_lines=[
            line
            for day in (1, 2)
            for line in make_delivery_lines(
                day, RATE_HEADER, [quote("978", "840", "2024-01-01", 4.0 - day)]
            )
        ],
        topic_messages=[
            (offset, 0, row.time, None, json_message(row))
            for offset, row in enumerate(topic_rows)
        ],
    )
    assert_same_rows(
        result_df.drop("date_update"),
        [
            ("840", -2.0, 3, 1.5, 2, 1, 2, 3, -4.0),
            ("978", 20.0, 1, 1.0, 1, 1, 0, 0, None),
        ],
    )


def test_self_transfer_counts_as_sent_and_received_but_adds_no_counterparty(report):
    rows = [
        tx(amount=-3, receiver="1"),
        tx("2024-01-02", 5),
        tx(None, 7, sender="2", receiver="1"),
    ]
    rows.append(tx(None, None, sender="01"))
    later_ts = at("2024-01-02")
    assert_same_rows(
        report("account_summary", rows),
        [
            ("1", 2, 2, 8.0, 10.0, 1, NOON, later_ts),
            ("2", 1, 2, 7.0, 5.0, 2, later_ts, later_ts),
            ("01", 1, 0, 0.0, 0.0, 1, None, None),
        ],
    )


def test_flows_are_rounded_away_from_zero_after_summing(report):
    rows = [tx(amount=0.125), tx(receiver="1"), tx("2024-01-02", 0.125)]
    rows += [tx(amount=None), tx(currency=None), tx(None)]
    assert_same_rows(
        report("account_running_flow", rows).drop("currency_code", "transaction_dt"),
        [
            ("1", 3, -0.13, -0.13),
            ("1", 1, -0.13, -0.25),
            ("2", 1, 0.13, 0.13),
            ("2", 1, 0.13, 0.25),
        ],
    )


def test_home_country_is_most_frequent_non_null_country_and_smallest_on_ties(report):
    countries = ["uk", "Uk", None, None, None]
    rows = [
        *(tx(None, sender="2", country=country) for country in countries),
        tx(amount=-4),
        tx(),
    ]
    rows.append(tx(amount=None, receiver="3", country=None))
    assert_same_rows(
        report("country_corridors", rows),
        [(JANUARY, "usa", "Uk", 2, 1, 14.0), (JANUARY, None, None, 1, 1, None)],
    )


def test_turnover_is_zero_on_inactive_days_and_null_when_unconverted(report):
    rows = [tx(amount=-10), tx("2024-01-03", 30), tx("2024-01-02", 15, **EURO)]
    rows.append(tx("2024-01-03", **EURO))
    assert_same_rows(
        report("turnover_dynamics", rows, [quote("978", "840", "2024-01-02", 2.0)]),
        [
            (january(1), "840", -10.0, None, None, None),
            (january(2), "840", 0.0, 10.0, 1.0, 0.25),
            (january(3), "840", 30.0, 30.0, None, 1.0),
            (january(1), "978", 0.0, None, None, None),
            (january(2), "978", 30.0, 30.0, None, 0.75),
            (january(3), "978", None, None, None, None),
        ],
    )


def test_weekly_change_decomposes_into_count_size_and_rate_effects(report):
    amounts = [("07", 10), ("08", 20), ("08", -40), ("22", 1)]
    rows = [
        UNDATED_DOLLARS,
        *(tx(f"2024-01-{day}", amount, **EURO) for day, amount in amounts),
    ]
    rate_by_day = {"07": 2.0, "08": 3.0, "22": 1.0}
    rates = [
        quote("978", "840", f"2024-01-{day}", rate) for day, rate in rate_by_day.items()
    ]
    assert_same_rows(
        report("turnover_change_drivers", [*rows, tx("2024-01-09", **EURO)], rates),
        [(january(8), "978", 180.0, 160.0, 20.0, 80.0, 60.0)],
    )


def test_slices_are_ranked_by_deviation_from_trend_with_rolled_up_dimensions_first(
    report,
):
    rows = [
        tx(kind=None),
        tx(country="uk", kind=None),
        tx("2024-02-01", -60, kind=None),
    ]
    assert_same_rows(
        report("turnover_change_slices", rows).drop("month", "transaction_type"),
        [
            (1, "uk", None, 0.0, 30.0),
            (2, "uk", "840", 0.0, 30.0),
            (3, "usa", None, 60.0, 30.0),
            (4, "usa", "840", 60.0, 30.0),
            (5, None, "840", 60.0, 60.0),
        ],
    )


def test_top_change_accounts_ignores_changes_below_half_a_cent(report):
    rows = [tx(sender=sender) for sender in ("1", "9", "10")]
    rows += [tx("2024-02-01", 10.004), tx("2024-02-29", -1, sender="5")]
    assert_same_rows(
        report("top_change_accounts", rows),
        [
            (FEBRUARY, "up", 1, "5", 1.0, 0.0),
            (FEBRUARY, "down", 1, "10", 0.0, 10.0),
            (FEBRUARY, "down", 2, "9", 0.0, 10.0),
        ],
    )


def test_growth_accounting_classifies_senders_as_new_retained_lost_or_returned(report):
    rows = [tx(amount=1), tx("2024-03-01", 2), tx(amount=-4, sender="2")]
    assert_same_rows(
        report(
            "turnover_growth_accounting", [*rows, tx("2024-02-01", None, sender="2")]
        ),
        [
            (JANUARY, "new", 2, 5.0, 0.0),
            (FEBRUARY, "retained", 1, 0.0, 4.0),
            (FEBRUARY, "lost", 1, 0.0, 1.0),
            (MARCH, "returned", 1, 2.0, 0.0),
            (MARCH, "lost", 1, 0.0, 0.0),
        ],
    )


def test_cube_distinguishes_null_values_from_rolled_up_dimensions(report):
    rows = [tx(), tx(amount=-4, country=None), tx("2024-02-01", sender="2", **EURO)]
    cube = {row[:5]: row[5:] for row in report("dashboard_cube", rows).collect()}
    assert cube[15, None, None, None, None] == (6, 14, 3, 2)
    assert cube[11, None, None, None, None] == (-4, 4, 1, 1)
    assert cube[7, JANUARY, None, None, None] == (6, 14, 2, 1)
    assert cube[0, FEBRUARY, "spain", "978", "transfer"] == (None, None, 1, 1)
    assert len(cube) == 8 * 3 + 6 * 2 + 2


@pytest.mark.parametrize(
    "gross, is_anomaly", [(16, False), (16.25, True), (5.75, True)]
)
def test_anomalies_exceed_five_median_absolute_deviations(report, gross, is_anomaly):
    rows = [tx(f"2024-01-{day:02}", 10 + day % 2 * 2) for day in range(1, 29)]
    rows += [
        tx("2024-01-29", gross),
        *(tx("2024-01-29", country=country) for country in ("uk", None)),
    ]
    assert_same_rows(
        report("turnover_anomalies", rows).drop("day"),
        [("usa", float(gross), 11.0, 1.0, is_anomaly), ("uk", 10.0, 0.0, 0.0, False)],
    )


def test_hourly_activity_uses_stored_time_without_timezone_conversion(report):
    rows = [
        tx("2024-03-10 02:00"),
        tx("2024-03-10 02:59:59.999999", -5),
        tx("2024-03-17 02:30"),
    ]
    assert_same_rows(
        report("hourly_activity", [*rows, tx("2024-03-11 00:00", None), tx(None)]),
        [("usa", 7, 2, 3, 25.0, 2, 0.75), ("usa", 1, 0, 1, None, 1, 0.25)],
    )


def test_top_one_percent_sender_count_is_rounded_up(report):
    rows = [tx(amount=1, sender=str(sender_id)) for sender_id in range(1, 101)]
    rows += [tx(amount=-100, sender="500"), tx(amount=0, sender="501")]
    assert_same_rows(
        report("turnover_concentration", rows),
        [(JANUARY, "840", 101, 200.0, 0.5, 0.505, (100 * 100 - 100) / (101 * 200))],
    )


def test_percentiles_use_nearest_rank_without_interpolation(report):
    rows = [tx(amount=amount) for amount in (1, 2, 2, -4, 5, 6, 7, 8, 9, 100, None)]
    assert_same_rows(
        report("amount_percentiles", rows),
        [(JANUARY, "840", 10, 2.0, 5.0, 8.0, 9.0, 100.0, 100.0)],
    )


def test_cohort_retention_starts_weeks_on_monday_and_includes_inactive_weeks(report):
    rows = [tx(), tx("2024-01-07 23:59", sender="2"), tx("2024-01-15", -3)]
    assert_same_rows(
        report("cohort_retention", [*rows, tx("2024-01-08", None, sender="3")]),
        [
            (january(1), 0, 2, 2, 1.0, 20.0),
            (january(1), 1, 2, 0, 0.0, 0.0),
            (january(1), 2, 2, 1, 0.5, 3.0),
            (january(8), 0, 1, 1, 1.0, 0.0),
            (january(8), 1, 1, 0, 0.0, 0.0),
        ],
    )


def test_rate_audit_flags_deviations_only_above_ten_percent(report):
    timed_rates = [
        ("01 08:00", 5.0),
        ("01 09:00", 1.0),
        ("01 09:00", None),
        ("03", 1.1),
        ("04", 0.0),
    ]
    rates = [
        quote("840", "978", f"2024-01-{time}", rate)
        for time, rate in [*timed_rates, ("05", 2.0)]
    ]
    rates += [
        quote("978", "840", "2024-01-01", 0.9),
        quote("978", "840", "2024-01-05", 1.0),
    ]
    rates.append(quote(None, "840", "2024-01-01", 1.0))
    assert_same_rows(
        report("rate_quality_audit", [tx(), tx()], rates).drop("currency_code_with"),
        [
            (january(1), "840", 3, 1.0, None, 0.9, False, 2),
            (january(1), "978", 1, 0.9, None, 0.9, False, 0),
            (january(3), "840", 1, 1.1, 1.1, None, False, 0),
            (january(4), "840", 1, 0.0, 0.0, None, True, 0),
            (january(5), "840", 1, 2.0, None, 2.0, True, 0),
            (january(5), "978", 1, 1.0, 1 / 0.9, 2.0, True, 0),
        ],
    )


def test_profile_measures_length_in_code_points_and_treats_signed_zeros_as_equal(
    report,
):
    transaction_types = ["", " a", " a", "\U0001f30d" * 3, None]
    rows = [
        tx(amount=a, kind=t)
        for a, t in zip([0.0, -0.0, None, None, None], transaction_types, strict=True)
    ]
    profile = {row[:2]: row[2:] for row in report("staging_profile", rows).collect()}
    assert len(profile) == 13
    assert profile["transactions", "transaction_type"] == (5, 1, 3, 2, 1, 2, 3)
    assert profile["transactions", "amount"] == (5, 3, 1, 2, None, None, None)
    assert profile["currencies", "currency_code"] == (0, 0, 0, 0, 0, 0, None)


def test_topic_and_staging_are_reconciled_within_overlapping_time_range(report):
    first = tx("2024-01-02", op="first", status=None)
    last = tx("2024-01-04", op="last")
    staged_rows = [tx(op="before"), first, first, tx("2024-01-03", op="both"), last]
    topic_rows = [
        first,
        staged_rows[3],
        last._replace(operation_id="lost"),
        tx("2024-01-05", op="after"),
    ]
    messages = [
        (offset, 0, row.time, None, json_message(row))
        for offset, row in enumerate(topic_rows)
    ]
    result_df = report(
        "topic_staging_reconciliation", staged_rows, topic_messages=messages
    )
    assert_same_rows(
        result_df.drop("status", "transaction_dt"),
        [
            ("first", 1, 2, "count_differs"),
            ("last", 0, 1, "not_in_topic"),
            ("lost", 1, 0, "not_staged"),
        ],
    )
