"""Scalability tests: large inputs are split across more tasks and avoid redundant shuffles."""

from __future__ import annotations

import random

import pytest

from remitlake.analytics.dashboard import dashboard_cube
from remitlake.analytics.operations import operation_status_history
from remitlake.jobs import load_equivalent_sql
from remitlake.operators import communities
from remitlake.operators.graph import relabel_edges
from remitlake.operators.skew import HOT_KEY_ROWS_SETTING
from remitlake.plans.upkeep import compact_staging
from remitlake.session import session_defaults
from remitlake.sources.scratch import materialize
from remitlake.streaming import operations
from tests.builders import make_df, tx, write_snapshot
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.work import counted_work

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def make_random_graph(spark, num_nodes: int, num_edges: int):
    rng = random.Random(3)
    edges = [(*rng.sample(range(num_nodes), 2), 1) for _ in range(num_edges)]
    nodes = make_df(spark, zip(range(num_nodes)), "node long")
    return nodes, materialize(make_df(spark, edges, "src long, dst long, weight long"))


def test_community_detection_iteration_shuffles_edges_once(spark, monkeypatch):
    advance = communities.IterationState.advance
    best_moves = communities._best_moves
    shuffled_row_counts = []

    def record_shuffle_metrics(step):
        def wrapper(*args, **kwargs):
            with counted_work(spark) as metrics:
                result = step(*args, **kwargs)
            shuffled_row_counts.append(metrics["shuffled"])
            if step is advance:
                raise InterruptedError
            return result

        return wrapper

    monkeypatch.setattr(communities, "_best_moves", record_shuffle_metrics(best_moves))
    monkeypatch.setattr(
        communities.IterationState, "advance", record_shuffle_metrics(advance)
    )
    with session_defaults(spark, NO_BROADCAST), pytest.raises(InterruptedError):
        communities.find_communities(*make_random_graph(spark, 200, 2_000))
    # The first iteration also populates the edge cache, which holds each edge in both directions.
    cached_rows = candidate_rows = 2 * 2_000
    assert sum(shuffled_row_counts) < cached_rows + candidate_rows + 5 * 200


def test_community_detection_handles_high_degree_nodes(spark):
    clique_edges = [(a, b, 3) for a in range(12) for b in range(a) if a // 4 == b // 4]
    hub_edges = [(12, n, 1 + (n < 4)) for n in range(12)]
    nodes = make_df(spark, zip(range(13)), "node long")
    edges = make_df(spark, clique_edges + hub_edges, "src long, dst long, weight long")
    with session_defaults(spark, {HOT_KEY_ROWS_SETTING: 10}):
        labels = dict(
            communities.find_communities(nodes, edges)["node", "community"].collect()
        )
    groups = {
        tuple(n for n in range(13) if labels[n] == label) for label in labels.values()
    }
    assert groups == {(0, 1, 2, 3, 12), (4, 5, 6, 7), (8, 9, 10, 11)}


def test_relabel_edges_shuffles_once_per_endpoint(spark):
    nodes, edges = make_random_graph(spark, 50, 1_000)
    with session_defaults(spark, NO_BROADCAST), counted_work(spark) as metrics:
        relabelled = relabel_edges(edges, nodes.selectExpr("node", "node % 7 AS label"))
        actual = relabelled.select(*edges.columns).collect()
    assert_same_rows(
        actual, [(src % 7, dst % 7, weight) for src, dst, weight in edges.collect()]
    )
    assert metrics["shuffled"] < 2_200


def measure_single_partition_work(spark, job, folder, rows: list):
    """Return task metrics for a job whose input is too large for one shuffle partition."""
    data_dir = write_snapshot(folder, stg_transactions=rows)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.remitlake.inputBytesPerTask", 2_000)
    with counted_work(session) as metrics:
        result = job(session, data_dir)
    assert_matches_sql(result, load_equivalent_sql(job), data_dir)
    return metrics


def test_status_history_splits_large_input_into_small_tasks(spark, tmp_path):
    rows = [
        tx(op=str(n), status=status)
        for n in range(2_000)
        for status in ("queued", "done")
    ]
    metrics = measure_single_partition_work(
        spark, operation_status_history, tmp_path, rows
    )
    assert metrics["largest_task"] < len(rows) / 4


def test_dashboard_cube_splits_large_input_across_tasks(spark, tmp_path):
    rows = [
        tx(sender=str(n + 1), kind=kind)
        for n in range(2_000)
        for kind in ("refund", None)
    ]
    assert (
        measure_single_partition_work(spark, dashboard_cube, tmp_path, rows)[
            "widest_shuffle"
        ]
        > 4
    )


def test_large_status_update_batch_has_bounded_shuffles_and_writes(spark, folder):
    def make_status_updates(start_id: int, status: str, day: int):
        timestamp_expr = f"TIMESTAMP_NTZ '2024-01-0{day} 12:00' AS transaction_dt"
        ids = spark.range(start_id, start_id + size, numPartitions=2)
        return ids.selectExpr(
            "string(id) AS operation_id", f"'{status}' AS status", timestamp_expr
        )

    size, input_path = 110_000, (folder / "inbox").uri
    batches = make_status_updates(0, "done", 2), make_status_updates(
        size // 2, "queued", 1
    )
    table = operations.open_operations_table(folder / "operations")
    for batch in (batches[0].limit(0), *batches):
        batch.write.parquet(input_path, "append")
        stream = spark.readStream.schema(batch.schema).parquet(input_path)
        with session_defaults(spark, NO_BROADCAST), counted_work(spark) as metrics:
            operations.track_operations(stream, table).catch_up(folder / "checkpoint")
    assert metrics["written"] == 3 * size and metrics["shuffled"] < 6 * size
    records = table.read().selectExpr("status", "day(first_dt) AS day", "reports")
    assert_same_rows(
        records.groupBy(*records.columns).count(),
        [
            ("done", 2, 1, size // 2),
            ("done", 1, 2, size // 2),
            ("queued", 1, 1, size // 2),
        ],
    )


def test_compaction_deduplicates_large_input_across_tasks(spark, tmp_path):
    rows = [
        tx(op=str(n), amount=amount) for n in range(2_000) for amount in (1, 1, None)
    ]
    metrics = measure_single_partition_work(
        spark, compact_staging, tmp_path, rows + [tx(None)] * 40_000
    )
    assert metrics["widest_shuffle"] > 4
