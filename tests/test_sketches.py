"""Compare sketch estimates with exact results, using enough senders to force estimation mode."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exp,
    explode,
    get,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from remitlake.analytics import sketches
from remitlake.functions.times import month_of, week_of
from remitlake.plans.conversion import (
    convert_to_dollars,
    filter_dated_transactions,
    filter_valid_transactions,
)
from remitlake.plans.metrics import compute_daily_activity
from remitlake.sources.scratch import materialize
from tests.builders import make_df, make_rates_df, make_edge_case_transactions, tx
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def transactions(spark) -> DataFrame:
    def hash_bucket(seed: int, num_buckets: int):
        return pmod(xxhash64("n", lit(seed)), lit(num_buckets))

    sender = (
        when(hash_bucket(0, 3) == 0, 1)
        .when(hash_bucket(1, 250) == 0, 2)
        .otherwise(hash_bucket(2, 90_000) + 10)
    )
    df = make_df(spark, [tx()]).withColumn("n", explode(sequence(lit(1), lit(300_000))))
    df = df.repartition(8).withColumns(
        {
            "account_number_from": sender.cast("string"),
            "account_number_to": (hash_bucket(3, 2_000) + 10).cast("string"),
            "country": get(lit(["usa", "uk", "japan"]), hash_bucket(4, 3).cast("int")),
            "amount": exp(hash_bucket(5, 100_000) / 10_000),
            "transaction_dt": col("transaction_dt")
            + make_dt_interval(hash_bucket(6, 3) * 5),
        }
    )
    return materialize(
        df.drop("n").unionByName(
            make_df(spark, make_edge_case_transactions(200, seed=2))
        )
    )


def test_approximate_daily_sender_counts_are_within_tolerance(transactions):
    exact = {row[:2]: row for row in compute_daily_activity(transactions).collect()}
    for row in compute_daily_activity(transactions, approximate=True).collect():
        assert row.senders == pytest.approx(exact[row[:2]].senders, rel=0.03)
        assert 1 <= row.senders <= row.row_count == exact[row[:2]].row_count


def test_sender_rollups_are_within_tolerance_and_ignore_duplicates(transactions):
    rollup_df = sketches.roll_up_sketches(
        sketches.build_daily_sender_sketches(transactions)
    )
    estimates = {row[:3]: row[3:] for row in rollup_df.collect()}
    valid_df = filter_dated_transactions(filter_valid_transactions(transactions))
    exact = {
        (grain, period_start, code): (row_count, pytest.approx(sender_count, rel=0.03))
        for grain, period in (
            ("week", week_of("day")),
            ("month", month_of("day")),
            ("all", lit(None)),
        )
        for period_start, code, row_count, sender_count in valid_df.groupBy(
            period, "currency_code"
        )
        .agg(count("*"), count_distinct("sender"))
        .collect()
    }
    assert estimates == exact

    duplicated_sketches_df = sketches.build_daily_sender_sketches(
        transactions.union(transactions).repartition(3)
    )
    assert_same_rows(
        sketches.roll_up_sketches(duplicated_sketches_df).drop("row_count"),
        rollup_df.drop("row_count"),
    )


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(
    spark, transactions
):
    converted_df = convert_to_dollars(transactions, make_rates_df(spark)).dropna(
        subset="size"
    )
    grouped = converted_df.groupBy("country", "transaction_type")
    exact = {
        row[:2]: row[2]
        for row in grouped.agg(sort_array(collect_list("size"))).collect()
    }
    for row in sketches.estimate_size_quantiles(converted_df).collect():
        sizes = exact.pop(row[:2])
        assert row.row_count == len(sizes)
        for percentile in (50, 90, 99):
            ranks = [
                rank
                for rank, size in enumerate(sizes, 1)
                if size == row[f"p{percentile}"]
            ]
            assert (
                min(abs(rank - len(sizes) * percentile / 100) for rank in ranks)
                <= len(sizes) / 500 + 1
            )
    assert not exact


def test_heavy_hitters_match_exact_counts(transactions):
    heavy_hitters_df = sketches.find_heavy_hitters(transactions)
    valid_df = filter_valid_transactions(transactions)
    exact = (
        valid_df.groupBy("sender")
        .count()
        .filter(col("count") * 500 >= valid_df.count())
        .collect()
    )
    assert len(exact) == 2
    assert_same_rows(
        heavy_hitters_df, [("sender", *row, valid_df.count()) for row in exact]
    )


def test_approximate_sender_overlaps_are_within_tolerance(transactions):
    by_country = (
        filter_valid_transactions(transactions)
        .dropna(subset="country")
        .groupBy("country")
    )
    senders = {
        country: set(s)
        for country, s in by_country.agg(collect_set("sender")).collect()
    }
    estimates = sketches.estimate_sender_overlap(transactions).collect()
    assert sorted(r[:2] for r in estimates) == sorted(
        (a, b) for a in senders for b in senders if a < b
    )
    for a, b, estimated_union, estimated_intersection in estimates:
        union_size = len(senders[a] | senders[b])
        assert abs(estimated_union - union_size) <= 0.03 * union_size
        assert (
            abs(estimated_intersection - len(senders[a] & senders[b]))
            <= 0.03 * union_size
        )
