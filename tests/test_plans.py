"""Tests for physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re
from datetime import date

from remitlake.analytics.dashboard import build_turnover_cube
from remitlake.analytics.operations import build_status_history
from remitlake.analytics.payments import double_payments
from remitlake.analytics.senders import top_senders
from remitlake.operators.conform import (
    validate_lines,
    validate_messages,
    is_accepted_line,
)
from remitlake.operators.frames import join_null_safe
from remitlake.plans.conversion import read_converted
from remitlake.schemas import TRANSACTIONS
from remitlake.sources.snapshot import Snapshot
from tests.builders import make_df, tx


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\((.*)", plan)


def test_conversion_prunes_columns_and_does_not_shuffle_transactions(
    spark, small_dir, capsys
):
    plan = get_query_plan(read_converted(spark, small_dir).select("dollars"), capsys)
    assert "EqualTo(status,done)" in plan and "operation_id" not in plan
    assert "BroadcastHashJoin" in plan and len(find_shuffles(plan)) == 1


def test_rates_are_not_broadcast_above_threshold(spark, small_dir, as_if_huge, capsys):
    assert "Broadcast" not in get_query_plan(read_converted(spark, small_dir), capsys)


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        top_senders(spark, small_dir), capsys
    )


def test_ordered_scans_without_hot_keys_shuffle_once(spark, small_dir, capsys):
    for df in (
        build_status_history(Snapshot(spark, small_dir).transactions),
        double_payments(spark, small_dir),
    ):
        assert len(find_shuffles(get_query_plan(df, capsys))) == 1


def test_cube_does_not_shuffle_senders_per_grouping_set(spark, small_dir, capsys):
    shuffle_keys = find_shuffles(
        get_query_plan(build_turnover_cube(read_converted(spark, small_dir)), capsys)
    )
    assert not any("sender" in key and "rolled_up" in key for key in shuffle_keys)


def test_filters_do_not_duplicate_parsing_expressions(spark, small_dir, capsys):
    snapshot = Snapshot(spark, small_dir)
    lines_df = validate_lines(snapshot.lines("transactions"), TRANSACTIONS).filter(
        is_accepted_line()
    )
    assert get_query_plan(lines_df, capsys).count("regexp_extract_all") == 1
    messages_df = validate_messages(snapshot.messages, TRANSACTIONS).filter(
        "reason IS NULL"
    )
    assert get_query_plan(messages_df, capsys).count("parseJson") == 1


def test_join_with_unwritten_table_is_optimized_away(spark, warehouse, capsys):
    existing_df = warehouse.transactions.read()
    new_df = join_null_safe(
        make_df(spark, [tx()]), existing_df, TRANSACTIONS.columns, "left_anti"
    )
    assert "Join" not in get_query_plan(new_df, capsys)


def test_reading_selected_days_prunes_partitions(spark, warehouse):
    warehouse.transactions.append(
        make_df(spark, [tx("2024-01-01"), tx("2024-01-02")]), "a"
    )
    (input_file,) = warehouse.transactions.read(
        [date(2024, 1, 2), date(2024, 1, 3)]
    ).inputFiles()
    assert "day=2024-01-02" in input_file
