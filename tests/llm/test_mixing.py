"""Tests for entropy balancing against an iterative allocation and bisection reference."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from remitlake.llm import queries
from remitlake.llm.mixing import assign_cyclic_weights, mix_sources, plan_copies
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    table,
    with_conflicting_columns,
    words,
)

SIZES_SCHEMA = "doc_id long, source string, n long"


def compute_expected_allocations(
    sizes: dict, weights: dict, share: float, cap: int
) -> dict:
    targets, remaining_budget = {}, share * sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        allocations = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            s: cap * sizes[s]
            for s, allocation in allocations.items()
            if allocation > cap * sizes[s]
        }
        if not capped:
            return targets | allocations
        targets |= capped
        remaining_budget -= sum(capped.values())


def assert_balanced(
    rows: list, weights: dict, share: float = 1.5, cap: int = 2
) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_allocations(
        sizes, weights, share, cap
    ).items():
        source_rows = rows_by_source[source]

        def compute_rate(tilt: float, size: int) -> float:
            return min(cap, math.exp(min(tilt * size, 9))) if size else 0

        low, high = -50.0, 50.0
        for _ in range(80):
            middle = (low + high) / 2
            is_below_target = (
                sum(row.size * compute_rate(middle, row.size) for row in source_rows)
                < target
            )
            low, high = (middle, high) if is_below_target else (low, middle)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.rate == pytest.approx(compute_rate(high, row.size), abs=1e-3)
            assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= cap
            assert row.taken == row.copies * row.size
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark,
        [(1, "", None, source) for source in ("b", None, "B", "é", "a10", "a2", "b")],
    )
    weights = {"B": 5, "a10": 2, "a2": 1, "b": 5, "é": 2, None: 1}
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == weights


@pytest.mark.parametrize("share, cap", [(1.5, 2), (0.4, 5)])
def test_rates_match_exponential_tilt_and_copies_meet_targets(spark, share, cap):
    rng = random.Random(1)
    weights = {"hot": 1.0, "tiny": 5.0, "mid": 2.0, None: 1.0}
    sources = rng.choices(list(weights), [40, 1, 25, 15], k=1500)
    rows = [
        (n, source, int(rng.lognormvariate(4, 1.3))) for n, source in enumerate(sources)
    ]
    weights_df = make_df(spark, weights.items(), "source string, weight double")
    plans = [
        sorted(plan_copies(docs, weights_df, share, cap, col("n")).collect())
        for docs in (
            make_df(spark, rows, SIZES_SCHEMA),
            make_df(spark, rows[::-1], SIZES_SCHEMA).repartition(5),
        )
    ]
    assert plans[0] == plans[1] and len(plans[0]) == len(rows)
    assert_balanced(plans[0], weights, share, cap)


def test_balances_many_sources_with_skew_without_broadcast(spark, as_if_huge):
    rng = random.Random(2)
    sources = (
        ["hot"] * 300 + [None] * 20 + [f"host{rng.randrange(200)}" for _ in range(600)]
    )
    docs = make_df(
        spark,
        [(n, source, rng.randint(1, 300)) for n, source in enumerate(sources)],
        SIZES_SCHEMA,
    )
    weight_cycle = (5e-20, 2e-20, 1e-20)
    plan_df = plan_copies(
        docs, assign_cyclic_weights(docs, weight_cycle), size=col("n")
    )
    rows = plan_df.collect()
    sorted_sources = [*sorted(set(sources) - {None}), None]
    assert len(rows) == len(sources) and not uses_python_udf(plan_df)
    assert_balanced(
        rows, {source: weight_cycle[n % 3] for n, source in enumerate(sorted_sources)}
    )


def test_non_positive_nan_and_null_weights_get_zero_allocation(spark):
    weights = {
        "zero": 0.0,
        "negative": -1.0,
        "nan": math.nan,
        "null": None,
        "sound": 3.0,
    }
    docs = make_df(
        spark, [(n, source, 10) for n, source in enumerate(weights)], SIZES_SCHEMA
    )
    weights_df = make_df(spark, weights.items(), "source string, weight double")
    allocations_df = plan_copies(docs, weights_df, size=col("n")).select(
        "source", "taken"
    )
    assert dict(allocations_df.collect()) == dict.fromkeys(weights, 0) | {"sound": 20}


def test_edge_case_rows_are_planned_and_upsampled_unchanged(spark):
    rows = [(n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, "long " * 200_000, None, None), (21, None, None, "wordless")]
    rows += [(None, "same text", None, "odd")] * 2 + [
        (22, "no weight", None, "unlisted")
    ]
    docs = with_conflicting_columns(table(spark, rows))
    weights_df = make_df(
        spark, [("odd", 1), (None, 1), ("wordless", 1)], "source string, weight int"
    )

    plan_df = plan_copies(docs, weights_df, total_share=3)
    assert not uses_python_udf(plan_df)
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        assert row.size == len(words(row.text)) and row.group == "mine"
        assert row.copies == (2 if row.size and row.source != "unlisted" else 0)

    mixed_df = mix_sources(docs, weights_df, total_share=3)
    eligible_rows = [
        row for row in docs.collect() if words(row.text) and row.source != "unlisted"
    ]
    assert mixed_df.columns == docs.columns and Counter(mixed_df.collect()) == Counter(
        eligible_rows * 2
    )


def test_empty_input_returns_empty_output(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, [1])).isEmpty()


def test_query_balances_sample_corpus(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    sources = sorted({row.source for row in rows})
    assert_balanced(
        rows, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    )
