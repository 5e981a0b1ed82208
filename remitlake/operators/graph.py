"""Iterative graph algorithms on edge lists with 64-bit ``src`` and ``dst`` node IDs.

Each iteration is materialized to truncate lineage, so plans stay short and executor loss requires
recomputing at most one step. Only counts and sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from remitlake.functions.money import coalesce_zero
from remitlake.operators.frames import union_all
from remitlake.operators.skew import JoinSalter, lookup_join
from remitlake.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_count,
    temporary_scope,
)

_HOPS_PER_COMPACTION = 8


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, preserving the other columns."""
    forward = struct("src", "dst")
    reverse = struct(col("dst").alias("src"), col("src").alias("dst"))
    attribute_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(inline(array(forward, reverse)), *attribute_columns)


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels from a materialized (node, label) DataFrame."""
    labelled = lookup_join(edges, labels.toDF("src", "src_label"), ["src"])
    labelled = lookup_join(
        labelled, labels.toDF("dst", "dst_label"), ["dst"], skewed_like=edges
    )
    return labelled.drop("src", "dst").withColumnsRenamed(
        {"src_label": "src", "dst_label": "dst"}
    )


@contextmanager
def edges_by_source(edges: DataFrame) -> Iterator[Callable[..., DataFrame]]:
    """Cache materialized edges partitioned by source, salting hot keys, and yield a join function.

    The function joins the edges to a DataFrame with one row per ``src``. Only that DataFrame is
    shuffled in each iteration.
    """
    salter = JoinSalter(edges, ["src"])
    join_keys = salter.join_keys
    cached_edges = (
        salter.spread(edges)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join_edges(values: DataFrame, how: str = "inner") -> DataFrame:
        return cached_edges.join(salter.replicate(values), join_keys, how)

    try:
        yield join_edges
    finally:
        cached_edges.unpersist()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the ID of its weakly connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with the
    minimum ID in its neighbourhood, and nodes with the same label are merged. The graph shrinks by
    a constant factor per iteration, so the iteration count is logarithmic in graph size rather than
    dependent on its diameter.
    """

    def canonicalize_edges(df: DataFrame) -> tuple[DataFrame, int]:
        endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias(
            "dst"
        )
        return materialize_with_count(
            df.filter("src != dst").select(*endpoints).distinct()
        )

    contractions = []
    remaining_edges, edge_count = canonicalize_edges(edges)
    while edge_count:
        # The 64-bit hash of a 64-bit ID is a permutation, so it reorders nodes without collisions.
        # Alternate iterations keep the order, which contracts a star around its new centre.
        sort_key = col if len(contractions) % 2 else xxhash64
        min_id = F.min(least(sort_key("src"), sort_key("dst"))).alias("merged")
        by_node = add_reverse_edges(remaining_edges).groupBy(col("src").alias("node"))
        contractions.append(materialize(by_node.agg(min_id)))
        remaining_edges, edge_count = canonicalize_edges(
            relabel_edges(remaining_edges, contractions[-1])
        )
    return _resolve_components(nodes, contractions)


def _resolve_components(nodes: DataFrame, contractions: list[DataFrame]) -> DataFrame:
    """Resolve component IDs by joining the contraction mappings from last (smallest) to first.

    A component ID combines the step at which it was contracted to one node with that node's ID.
    """
    components = None
    levels = [nodes.withColumn("merged", col("node")), *contractions]
    for step, level in reversed(list(enumerate(levels))):
        component_id = concat_ws(":", lit(step), "merged")
        if components is not None:
            parent_components = components.toDF("merged", "component")
            level = lookup_join(level, parent_components, ["merged"], "left")
            component_id = coalesce("component", component_id)
        components = materialize(
            level.withColumn("component", component_id).drop("merged")
        )
    return components


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank ``score`` for each ``node`` from materialized edges with a ``weight``.

    Dangling nodes distribute their score uniformly over all nodes. Since scores sum to one, the
    dangling mass is derived from the total edge contributions and included in a ``base_score``
    shared by every node.
    """
    node_count = max(nodes.count(), 1)
    out_weights = materialize(edges.groupBy("src").agg(F.sum("weight").alias("total")))
    normalized_edges = lookup_join(edges, out_weights, ["src"]).select(
        "src", "dst", (col("weight") / col("total")).alias("share")
    )
    base_score = 1 / node_count
    contributions = out_weights.select("src", lit(0.0).alias("passed"))
    state = IterationState(nodes.sparkSession)
    with edges_by_source(materialize(normalized_edges)) as join_edges:
        for _ in range(iterations):
            score = coalesce_zero("passed") * damping + base_score
            by_target = join_edges(contributions, "left").groupBy(
                col("dst").alias("src")
            )
            next_contributions = by_target.agg(
                F.sum(score * col("share")).alias("passed")
            )
            contributions, total_contribution = state.advance(
                next_contributions, coalesce_zero(F.sum("passed"))
            )
            base_score = (1 - damping * total_contribution) / node_count
    joined_df = nodes.join(contributions.toDF("node", "passed"), "node", "left")
    return joined_df.withColumn(
        "score", coalesce_zero("passed") * damping + base_score
    ).drop("passed")


def find_earliest_arrivals(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the earliest ``reached_at`` per ``node`` over paths with strictly increasing ``time``.

    Origins have a null arrival time. Node IDs may be of any type here. Each hop expands only the
    frontier (nodes whose arrival time improved in the previous hop) and materializes only the new
    improvements. These tables are compacted every few hops to bound plan size and scratch storage.
    """
    reached_at = col("reached_at")
    null_time = lit(None).cast(edges.schema["time"].dataType).alias("reached_at")
    arrivals = origins.select("node", null_time, lit(False).alias("followed"))
    state = IterationState(edges.sparkSession)
    frontier_size = True
    with edges_by_source(edges) as join_edges:
        while frontier_size:
            with temporary_scope():
                visited, frontier = arrivals.drop("followed"), arrivals.filter(
                    "NOT followed"
                )
                for _ in range(_HOPS_PER_COMPACTION):
                    outgoing_edges = join_edges(
                        frontier.select(col("node").alias("src"), reached_at)
                    )
                    frontier, frontier_size = materialize_with_count(
                        _find_earlier_arrivals(outgoing_edges, visited)
                    )
                    if not frontier_size:
                        break
                    visited = visited.unionByName(frontier)
                flagged_df = union_all(
                    [visited, frontier.withColumn("is_new", lit(True))]
                )
                compacted_df = flagged_df.groupBy("node").agg(
                    F.min(reached_at).alias("reached_at"),
                    F.max("is_new").isNull().alias("followed"),
                )
                arrivals, frontier_size = state.advance(
                    compacted_df, count_if(~col("followed"))
                )
    return arrivals.drop("followed")


def _find_earlier_arrivals(outgoing_edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Return new or improved arrival times via edges that occur after their source was reached."""
    reached_at = col("reached_at")
    time = col("time")
    valid_edges = outgoing_edges.filter(reached_at.isNull() | (time > reached_at))
    is_already_reached = (col("dst") == col("node")) & (
        reached_at.isNull() | (reached_at <= time)
    )
    earliest_arrivals = valid_edges.groupBy("dst").agg(F.min(time).alias("time"))
    return earliest_arrivals.join(visited, is_already_reached, "left_anti").toDF(
        "node", "reached_at"
    )
