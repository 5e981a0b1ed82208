"""Community detection on weighted graphs using a data-parallel Louvain method.

Nodes repeatedly move to the neighbouring community with the highest modularity gain (Blondel et
al., 2008). Each community is then contracted to one node and the process repeats on the smaller
graph. Modularity discounts the edges expected from node degrees alone, so hubs do not collapse the
graph into a single community.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    isnotnull,
    lit,
    nvl,
    pmod,
    struct,
    when,
    xxhash64,
)

from remitlake.functions.money import coalesce_zero
from remitlake.operators.frames import alias_columns, union_all
from remitlake.operators.graph import add_reverse_edges, edges_by_source, relabel_edges
from remitlake.operators.skew import is_hot_key, lookup_join
from remitlake.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
)

# Convergence threshold: stop once the total modularity gain of all proposed moves is below this.
_MIN_GAIN = 0.01
_ROUNDING_ERROR = 1e-9
_GAINS = ("wanted_gain", "own_gain")


def find_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign a ``community`` to each ``node``. Edges need a ``weight``; direction is ignored.

    Iterates until neither moving nodes nor merging communities meaningfully improves modularity.
    """
    members = nodes.withColumn("community", col("node"))
    level_edges = add_reverse_edges(
        edges.filter("src != dst").select("src", "dst", "weight")
    )
    while True:
        aggregated_edges = level_edges.groupBy("src", "dst").agg(
            F.sum("weight").alias("weight")
        )
        level_edges, total_weight = materialize_with_metrics(
            aggregated_edges, F.sum("weight")
        )
        labels = _move_nodes(level_edges, total_weight) if total_weight else None
        if labels is None:
            return members
        joined_df = lookup_join(
            members, labels.toDF("community", "new"), ["community"], "left"
        )
        members = materialize(
            joined_df.withColumn("community", nvl("new", "community")).drop("new")
        )
        level_edges = _build_community_edges(level_edges, labels)


def _build_community_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply `relabel_edges` to symmetric edges, joining one direction and restoring the other."""
    canonical_edges = edges.filter("src <= dst").withColumn(
        "is_loop", col("src") == col("dst")
    )
    forward = struct("src", "dst")
    reverse = struct(col("dst").alias("src"), col("src").alias("dst"))
    directions = when(col("is_loop"), array(forward)).otherwise(array(forward, reverse))
    return relabel_edges(canonical_edges, labels).select(inline(directions), "weight")


def _move_nodes(edges: DataFrame, total_weight: float) -> DataFrame | None:
    """Run the Louvain local moving phase, starting from singleton communities.

    Returns each node's community, or None if the initial gain is below the threshold. Concurrent
    moves can conflict, so whenever an iteration lowers modularity, the fraction of nodes allowed to
    move is halved to prevent endless oscillation.
    """
    degrees = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    assignments = materialize(degrees.withColumn("community", col("node")))
    state = IterationState(edges.sparkSession)
    move_fraction = 1.0
    prev_own_gain = -math.inf
    non_loop_edges = edges.filter("src != dst")
    is_hub = is_hot_key(non_loop_edges.select(col("dst").alias("node")), ["node"])
    # A self-loop with no weight makes a node's own community a candidate and carries its degree.
    self_loop_columns = {
        "src": col("node"),
        "dst": col("node"),
        "degree": coalesce_zero("degree"),
    }
    with edges_by_source(
        union_all(
            [non_loop_edges, assignments.select(*alias_columns(self_loop_columns))]
        )
    ) as join_edges:
        for iteration in itertools.count():
            volumes = assignments.groupBy("community").agg(
                F.sum("degree").alias("volume")
            )
            members = assignments.select(col("node").alias("src"), "community")
            candidates = join_edges(
                lookup_join(members, volumes, ["community"])
            ).select(
                col("dst").alias("node"), "community", "volume", "weight", "degree"
            )
            candidates = candidates.withColumn("to_hub", is_hub)
            moves = _best_moves(
                assignments.filter(is_hub),
                candidates,
                total_weight,
                iteration,
                move_fraction,
            )
            assignments, potential_gain, own_gain = state.advance(
                moves, *map(F.sum, _GAINS), drop=_GAINS
            )
            if potential_gain * move_fraction < _MIN_GAIN:
                return assignments.select("node", "community") if iteration else None
            if own_gain < prev_own_gain - _ROUNDING_ERROR:
                move_fraction /= 2
            prev_own_gain = own_gain


def _aggregate_candidate_weights(
    hubs: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Sum edge weights per node and candidate community, with its degree and ``own`` community.

    There is one candidate row per edge, so they are shuffled only once. The first DataFrame holds
    non-hub nodes, partitioned by node so that each move is chosen within one task. The second holds
    hubs, whose candidates are also partitioned by community to avoid skew.
    """

    def sum_weights(df: DataFrame) -> DataFrame:
        return df.groupBy("node", "community", "volume").agg(
            coalesce_zero(F.sum("weight")).alias("weight"),
            F.max("degree").alias("degree"),
        )

    node_window = Window.partitionBy("node")
    is_own_community = isnotnull("degree")
    node_columns = {
        "own": when(is_own_community, col("community")),
        "degree": col("degree"),
    }
    non_hub_weights = sum_weights(
        candidates.filter(~col("to_hub")).drop("to_hub").repartition("node")
    )
    hub_assignments = broadcast(hubs.withColumnRenamed("community", "own"))
    return (
        non_hub_weights.withColumns(
            {
                name: F.max(value).over(node_window)
                for name, value in node_columns.items()
            }
        ),
        sum_weights(candidates.filter("to_hub"))
        .drop("degree")
        .join(hub_assignments, "node"),
    )


def _best_moves(
    hubs: DataFrame,
    candidates: DataFrame,
    total_weight: float,
    iteration: int,
    share: float,
) -> DataFrame:
    """Move a fraction (``share``) of the nodes to their best eligible community in parallel.

    ``own_gain`` is the modularity gain from a node's current community. ``wanted_gain`` is the
    additional gain from its best move, whether or not that move is eligible.

    Concurrent moves could make two communities swap nodes indefinitely. To prevent this, each
    iteration orders the communities randomly and only allows moves to earlier ones.
    """
    community = col("community")
    degree = col("degree")
    is_own_community = community == col("own")
    volume_without_node = col("volume") - when(is_own_community, degree).otherwise(0)
    gain = (
        2
        * (col("weight") - volume_without_node * (degree / total_weight))
        / total_weight
    )
    is_earlier = xxhash64(lit(iteration), community) < xxhash64(lit(iteration), "own")
    is_sampled = pmod(F.hash(lit(iteration), "node"), lit(1024)) < 1024 * share
    best_move = F.max(
        when(
            is_own_community | (is_earlier & is_sampled),
            struct(gain, is_own_community, community),
        )
    )
    own_gain = F.max(when(is_own_community, gain))
    aggregates = {
        "community": best_move["community"],
        "own_gain": own_gain,
        "wanted_gain": F.max(gain) - own_gain,
    }
    return union_all(
        weights.groupBy("node", "degree").agg(*alias_columns(aggregates))
        for weights in _aggregate_candidate_weights(hubs, candidates)
    )
