"""Transfer graph structure: connected components, communities and account centrality."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
    xxhash64,
)

from remitlake.functions.money import coalesce_zero
from remitlake.jobs import job
from remitlake.operators.communities import find_communities
from remitlake.operators.frames import alias_columns
from remitlake.operators.graph import connected_components, page_rank, relabel_edges
from remitlake.operators.skew import lookup_join
from remitlake.plans.conversion import read_converted, filter_valid_transactions
from remitlake.sources.scratch import materialize, materialize_with_count
from remitlake.sources.snapshot import Snapshot


@dataclass(frozen=True)
class AccountGraph:
    """Transfer graph: ``nodes`` maps accounts to node IDs; ``edges`` are weighted by row count."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, valid_df: DataFrame, **aggregates: Column) -> AccountGraph:
        """Build the graph from valid transactions, with optional extra edge aggregates.

        Node IDs are hashes, which avoids joining every edge to an ID lookup table. If a hash
        collision is detected, the next seed is tried.
        """
        by_pair = valid_df.groupBy("sender", "receiver")
        pairs = materialize(
            by_pair.agg(count("*").alias("weight"), *alias_columns(aggregates))
        )
        account_expr = explode(array("sender", "receiver")).alias("account")
        accounts, account_count = materialize_with_count(
            pairs.select(account_expr).distinct()
        )

        def hash_account(seed: int, account_col: str) -> Column:
            return xxhash64(lit(seed), account_col)

        def is_collision_free(seed: int) -> bool:
            return (
                accounts.select(hash_account(seed, "account")).distinct().count()
                == account_count
            )

        seed = next(filter(is_collision_free, itertools.count()))
        endpoints = {
            "src": hash_account(seed, "sender"),
            "dst": hash_account(seed, "receiver"),
        }
        return cls(
            accounts.withColumn("node", hash_account(seed, "account")),
            pairs.withColumns(endpoints).drop("sender", "receiver"),
        )


def _summarize_groups(members: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Return each group's minimum account ID as ``output_col``, along with its account count."""
    return members.groupBy(group_col).agg(
        F.min("account").alias(output_col), count("*").alias(f"{output_col}_size")
    )


def find_account_networks(transactions: DataFrame) -> DataFrame:
    """Assign each account to a network, its weakly connected component in the transfer graph."""
    graph = AccountGraph.of(filter_valid_transactions(transactions))
    members = connected_components(graph.nodes, graph.edges)
    network_stats = materialize(_summarize_groups(members, "component", "network"))
    labelled = lookup_join(members, network_stats, ["component"])
    return labelled.select("account", "network", "network_size")


def centrality(transactions: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank, with edges weighted by row count."""
    graph = AccountGraph.of(filter_valid_transactions(transactions))
    return page_rank(graph.nodes, graph.edges, iterations).select("account", "score")


def find_account_communities(converted_df: DataFrame) -> DataFrame:
    """Return each account's community, labelled by its minimum account ID, with community metrics.

    Edges are weighted by row count rather than USD amount, so a single large transfer cannot form
    a community. ``sent_rows`` and ``sent_gross`` cover all transfers sent by members;
    ``internal_rows`` and ``internal_gross`` cover transfers within the community;
    ``internal_share`` is the ratio of internal gross to sent gross.
    """
    graph = AccountGraph.of(converted_df, gross=F.sum("size"))
    members = find_communities(graph.nodes, graph.edges).withColumnRenamed(
        "community", "label"
    )
    is_internal = col("src") == col("dst")
    turnover = (
        relabel_edges(graph.edges, members.select("node", "label"))
        .groupBy(col("src").alias("label"))
        .agg(
            F.sum("weight").alias("sent_rows"),
            F.sum(when(is_internal, col("weight"))).alias("internal_rows"),
            F.sum("gross").alias("sent_gross"),
            F.sum(when(is_internal, col("gross"))).alias("internal_gross"),
        )
    )
    community_stats = materialize(
        _summarize_groups(members, "label", "community")
        .join(turnover, "label", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in turnover.columns if name != "label"}
        )
        .withColumn("internal_share", try_divide("internal_gross", "sent_gross"))
    )
    return lookup_join(members, community_stats, ["label"]).drop("label", "node")


@job
def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components to separate isolated account groups from the main customer base."""
    return find_account_networks(Snapshot(spark, data_dir).transactions)


@job
def account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by PageRank centrality in the graph of completed transfers."""
    return centrality(Snapshot(spark, data_dir).transactions)


@job
def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly pay each other and report internal turnover."""
    return find_account_communities(read_converted(spark, data_dir))
