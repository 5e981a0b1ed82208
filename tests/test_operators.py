"""Tests for the generic operators against brute-force results, with and without skew handling."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id, when

from remitlake.operators.asof import look_ahead, look_back
from remitlake.operators.frames import (
    broadcast_if_small,
    repeat_rows,
    collect_distinct_if_small,
)
from remitlake.operators.merge import get_changed_rows
from remitlake.operators.ordered import (
    apply_to_ordered_groups,
    with_global_row_index,
    running_max,
    running_min,
    running_sum,
)
from remitlake.operators.quantiles import exact_quantiles
from remitlake.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    JoinSalter,
    lookup_join,
    salted_join,
)
from remitlake.session import session_defaults
from tests.builders import at, make_df
from tests.comparison import assert_same_rows


def skewed_key(rng: random.Random) -> str:
    return "hot" if rng.random() < 0.5 else f"k{rng.randrange(150)}"


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_sequential_scan(spark, either_size, descending):
    rng = random.Random(1)
    positions = [*range(-40, 200), *[7] * 80, 1e18, math.inf]
    rows = [
        (
            skewed_key(rng),
            float(rng.choice(positions)),
            tiebreaker,
            rng.choice([None, *range(-5, 9)]),
        )
        for tiebreaker in range(900)
    ]
    expected, values_by_key = [], {}
    for row in sorted(rows, key=lambda r: r[1:3], reverse=descending):
        values = values_by_key.setdefault(row[0], [])
        previous_max = max(values, default=None)
        values += [] if row[3] is None else [row[3]]
        expected.append(
            (
                *row,
                sum(values) if values else None,
                previous_max,
                min(values, default=None),
            )
        )

    def add_running_aggregates(groups):
        return groups.scan(
            groups.distinct(),
            ties=["tie"],
            descending=descending,
            total=running_sum(col("v")),
            previous_max=running_max(col("v"), include_current=False),
            least=running_min(col("v")),
        )

    df = make_df(spark, rows, "k string, p double, tie long, v long")
    assert_same_rows(
        apply_to_ordered_groups(df, ["k"], col("p"), add_running_aggregates), expected
    )


def test_scan_balances_hot_key_with_skewed_sort_values_across_tasks(spark):
    num_rows = 240_000
    position = when(col("id") % 10 == 0, col("id") * 1e6).otherwise(col("id"))
    df = spark.range(num_rows).select(lit("hot").alias("k"), position.alias("p"))
    result = apply_to_ordered_groups(
        df, ["k"], col("p"), lambda g: g.scan(g.distinct(), n=running_sum(lit(1)))
    )
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        partition_stats = (
            result.groupBy(spark_partition_id()).agg(F.count("*"), F.sum("n")).collect()
        )
    assert sum(row[2] for row in partition_stats) == num_rows * (num_rows + 1) // 2
    assert max(row[1] for row in partition_stats) < num_rows * 0.2


@pytest.mark.parametrize("inclusive", [False, True])
@pytest.mark.parametrize(
    ("look", "sign", "pick"), [(look_ahead, 1, min), (look_back, -1, max)]
)
def test_as_of_joins_match_brute_force(spark, either_size, look, sign, pick, inclusive):
    rng = random.Random(2)
    probes = {(skewed_key(rng), rng.randrange(60)) for _ in range(200)}
    events = [(skewed_key(rng), rng.randrange(60)) for _ in range(300)]

    def to_timestamp(minute):
        return at("2024-03-10 02:00") + timedelta(minutes=minute)

    def find_nearest_event(key, minute):
        candidates = [
            m for k, m in events if k == key and sign * (m - minute) >= (not inclusive)
        ]
        return pick(candidates, default=None)

    actual = look(
        make_df(
            spark,
            [(k, to_timestamp(m)) for k, m in probes],
            "k string, t timestamp_ntz",
        ),
        make_df(
            spark,
            [(k, to_timestamp(m), m) for k, m in events],
            "k string, t timestamp_ntz, m long",
        ),
        ["k"],
        "t",
        inclusive,
    )
    assert_same_rows(
        actual, [(k, to_timestamp(m), find_nearest_event(k, m)) for k, m in probes]
    )


@pytest.mark.parametrize("max_rows_to_sort", [2, 10_000])
def test_exact_quantiles_match_full_sort(spark, max_rows_to_sort):
    rng = random.Random(3)
    groups = {
        "wide": [rng.lognormvariate(0, 9) * rng.choice([-1, 1]) for _ in range(500)],
        "narrow": [1000 + rng.random() ** 8 * 1e-6 for _ in range(700)],
        "tied": [5.0] * 300 + [0.0, math.inf],
        None: [1.5],
    }
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    expected = [
        (
            key,
            len(v),
            *(sorted(v)[math.ceil(len(v) * p / 100) - 1] for p in percentiles.values()),
        )
        for key, v in groups.items()
    ]
    df = make_df(spark, rows, "k string, v double")
    assert_same_rows(
        exact_quantiles(df, ["k"], "v", percentiles, max_rows_to_sort), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_plain_join(spark, either_size, how):
    rng = random.Random(4)
    fact_df = make_df(
        spark,
        [(rng.choice([skewed_key(rng), None]), n) for n in range(400)],
        "k string, n long",
    )
    lookup_df = make_df(
        spark, [("hot", 0), (None, 1), ("k1", 2), ("absent", 3)], "k string, v long"
    )
    assert_same_rows(
        lookup_join(fact_df, lookup_df, ["k"], how), fact_df.join(lookup_df, "k", how)
    )


def test_lookup_join_applies_range_condition(spark, either_size):
    rows = [("hot", n) for n in range(30)] + [("cold", 1), ("absent", 1), (None, 1)]
    fact_df = make_df(spark, rows, "k string, at int")
    ranges = [("hot", 0, 10), ("hot", 10, 20), ("cold", 0, 5), (None, 0, 5)]
    lookup_df = make_df(spark, ranges, "k string, low int, high int")
    actual = lookup_join(
        fact_df, lookup_df, ["k"], "left", expr("at >= low AND at < high")
    )
    expected = [("hot", n, n - n % 10 if n < 20 else None) for n in range(30)]
    expected += [("cold", 1, 0), ("absent", 1, None), (None, 1, None)]
    assert actual.columns == ["k", "at", "low", "high"]
    assert_same_rows(actual.drop("high"), expected)


def test_salted_join_splits_hot_keys_on_either_or_both_sides(spark):
    def make_join_input(value_col: str, row_counts: dict) -> DataFrame:
        rows = [(key, n) for key, count in row_counts.items() for n in range(count)]
        return make_df(spark, rows, f"k string, {value_col} int")

    left = make_join_input(
        "l", {"left": 90, "right": 2, "both": 60, "cold": 3, "alone": 70, None: 70}
    )
    right = make_join_input(
        "r", {"left": 2, "right": 90, "both": 60, "cold": 3, None: 2}
    )
    settings = {
        HOT_KEY_ROWS_SETTING: 50,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_defaults(spark, settings):
        joined = salted_join(left, right, ["k"])
        assert_same_rows(joined, left.join(right, "k"))
        key_partitions = joined.select("k", spark_partition_id()).distinct()
        num_tasks = Counter(row.k for row in key_partitions.collect())
    assert (
        num_tasks["cold"] == 1
        and min(num_tasks["left"], num_tasks["right"], num_tasks["both"]) > 4
    )


def test_global_row_index_is_ordered_across_partitions(spark, either_size):
    df = spark.range(2_000).select((col("id") * 7 % 2_000).alias("value"))
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        indexed_df = with_global_row_index(df, "place", desc("value"))
    assert len(indexed_df.inputFiles()) > 4
    assert_same_rows(indexed_df, [(value, 1_999 - value) for value in range(2_000)])
    assert with_global_row_index(df.limit(0), "place", "value").isEmpty()


def test_salting_splits_only_hot_keys(spark):
    skewed_df = spark.range(90_000).withColumn(
        "k", when(col("id") % 3 == 0, -1).otherwise(col("id") % 999)
    )
    salt_counts = (
        JoinSalter(skewed_df, ["k"]).spread(skewed_df).groupBy("k", "_salt").count()
    )
    assert salt_counts.agg(F.max("count")).first()[0] < 200
    assert salt_counts.filter("k != -1 AND _salt != 0").isEmpty()


def test_salting_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 80_000, numPartitions=8).select(
        lit("hot").alias("k")
    )
    salt_counts = (
        JoinSalter(duplicates_df, ["k"]).spread(duplicates_df).groupBy("_salt").count()
    )
    assert salt_counts.agg(F.max("count")).first()[0] == 10_000


def test_only_small_dataframes_are_broadcast_or_collected(spark):
    df = spark.range(50).groupBy("id").count()
    assert broadcast_if_small(df, max_rows=49) is df
    assert_same_rows(broadcast_if_small(df, max_rows=50), df)
    assert collect_distinct_if_small(df.select("id"), max_values=50) == list(range(50))
    assert isinstance(
        collect_distinct_if_small(df.select("id"), max_values=49), DataFrame
    )


def test_repeat_rows_handles_chunk_boundaries(spark):
    repeat_counts = {"one": 1, "full": 10_000, "over": 20_001}
    repeated = repeat_rows(
        make_df(spark, repeat_counts.items(), "k string, n long"), "n"
    )
    assert Counter(row.k for row in repeated.collect()) == repeat_counts


def test_get_changed_rows_counts_duplicates_and_is_null_safe(spark):
    before = make_df(
        spark, [("same",), (None,), ("twice",), ("twice",), ("gone",)], "k string"
    )
    after = make_df(spark, [("same",), (None,), ("twice",), ("new",)], "k string")
    assert_same_rows(get_changed_rows(before, after), [("twice",), ("gone",), ("new",)])
