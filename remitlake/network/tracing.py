"""Fund tracing: temporal reachability and circular transfer detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_sub, desc, explode, when

from remitlake.analytics.accounts import explode_account_roles
from remitlake.functions.payments import RECEIVER, SENDER
from remitlake.functions.times import day_of, interval
from remitlake.jobs import job
from remitlake.operators.asof import look_ahead, look_back
from remitlake.operators.frames import union_all
from remitlake.operators.graph import find_earliest_arrivals
from remitlake.operators.skew import lookup_join, filter_by_batch_keys, salted_join
from remitlake.plans.conversion import (
    filter_dated_transactions,
    filter_valid_transactions,
)
from remitlake.sources.scratch import materialize
from remitlake.sources.snapshot import Snapshot

_AMOUNT_KEYS = ["currency_code", "amount"]
_ROUTE_KEYS = [*_AMOUNT_KEYS, "sender", "receiver"]
_SCOPE_KEYS = [*_AMOUNT_KEYS, "start_day"]


def _get_positive_payments(transactions: DataFrame) -> DataFrame:
    payments = filter_dated_transactions(
        filter_valid_transactions(transactions)
    ).filter(col("amount") > 0)
    return payments.withColumnRenamed("transaction_dt", "time")


def trace_busiest_sender(transactions: DataFrame) -> DataFrame:
    """Return the accounts reachable from the most active sender, with earliest arrival times."""
    edges = materialize(
        _get_positive_payments(transactions)
        .groupBy(col("sender").alias("src"), col("receiver").alias("dst"), "time")
        .count()
    )
    sender_counts = edges.groupBy(col("src").alias("node")).agg(
        F.sum("count").alias("rows")
    )
    top_sender = materialize(
        sender_counts.orderBy(desc("rows"), "node").limit(1).select("node")
    )
    direct_payments = edges.filter(col("src") == top_sender.scalar()).groupBy(
        col("dst").alias("node")
    )
    return (
        find_earliest_arrivals(edges.drop("count"), top_sender)
        .dropna(subset="reached_at")
        .join(direct_payments.agg(F.min("time").alias("first_paid")), "node", "left")
        .select(
            col("node").alias("account"),
            top_sender.scalar().alias("origin"),
            "reached_at",
            col("reached_at").eqNullSafe(col("first_paid")).alias("is_direct"),
        )
    )


def find_circular_transfers(transactions: DataFrame) -> DataFrame:
    """Find transfers whose exact amount returns within 24 hours, directly or via one intermediary.

    A *return path* for a transfer from A to B has a departure time from B and an arrival time at A.
    A forward as-of join finds the earliest arrival among the paths that depart after the transfer.
    """
    candidates = materialize(
        _filter_candidate_edges(_get_positive_payments(transactions))
    )
    edges = candidates.select(*_ROUTE_KEYS, "time")
    direct_returns = edges.toDF(*_AMOUNT_KEYS, "receiver", "sender", "time").withColumn(
        "back_in_2", col("time")
    )
    return_paths = union_all(
        [direct_returns, materialize(_find_two_hop_returns(edges))]
    )

    deadline = col("time") + interval("24 hours")
    is_direct = col("back_in_2") <= deadline
    returned_at = when(is_direct, col("back_in_2")).otherwise(col("back_in_3"))
    return (
        look_ahead(candidates, return_paths, _ROUTE_KEYS, "time")
        .filter(returned_at <= deadline)
        .select(
            "operation_id",
            col("sender").alias(SENDER),
            col("receiver").alias(RECEIVER),
            *_AMOUNT_KEYS,
            col("time").alias("transaction_dt"),
            when(is_direct, 2).otherwise(3).alias("legs"),
            returned_at.alias("returned_at"),
        )
    )


def _filter_candidate_edges(payments: DataFrame) -> DataFrame:
    """Keep distinct transfers where each account both sends and receives that exact amount."""
    edges = payments.filter("sender != receiver").select(
        "operation_id", *_ROUTE_KEYS, "time"
    )
    pass_through_accounts = materialize(
        explode_account_roles(edges)
        .groupBy(*_AMOUNT_KEYS, "account")
        .agg((F.min("is_sender") != F.max("is_sender")).alias("relays"))
        .filter("relays")
        .drop("relays")
    )
    for role in ("sender", "receiver"):
        edges = lookup_join(
            edges,
            pass_through_accounts.toDF(*_AMOUNT_KEYS, role),
            [*_AMOUNT_KEYS, role],
            "left_semi",
        )
    return edges.distinct()


def _find_two_hop_returns(edges: DataFrame) -> DataFrame:
    """Find departure and arrival times of B -> C -> A return paths for each triangle A, B, C.

    Only transfers on the lower-volume of the two routes are enumerated. An as-of join pairs each
    with its single best match on the other route.
    """
    # A cycle ends on its start day or the next, so assign each edge to both possible start days.
    start_day = explode(array(day_of("time"), date_sub(day_of("time"), 1)))
    scoped_edges = edges.select(
        *_AMOUNT_KEYS, start_day.alias("start_day"), "sender", "receiver", "time"
    )
    routes = materialize(
        scoped_edges.groupBy(*_SCOPE_KEYS, "sender", "receiver").count()
    )
    triangles = materialize(_find_triangles(routes))

    def alias_edges(sender_col: str, receiver_col: str, time_col: str) -> DataFrame:
        return scoped_edges.toDF(*_SCOPE_KEYS, sender_col, receiver_col, time_col)

    bc_keys = [*_SCOPE_KEYS, "b", "c"]
    ca_keys = [*_SCOPE_KEYS, "c", "a"]
    bc_triangles = triangles.filter(col("bc_count") <= col("ca_count"))
    departures = salted_join(bc_triangles, alias_edges("b", "c", "time"), bc_keys)
    ca_edges = filter_by_batch_keys(
        alias_edges("c", "a", "time"), bc_triangles, *ca_keys
    )
    forward_matches = look_ahead(
        departures, ca_edges.withColumn("back", col("time")), ca_keys, "time"
    )

    ca_triangles = triangles.filter(col("bc_count") > col("ca_count"))
    arrivals = salted_join(ca_triangles, alias_edges("c", "a", "back"), ca_keys)
    bc_edges = filter_by_batch_keys(
        alias_edges("b", "c", "back"), ca_triangles, *bc_keys
    )
    backward_matches = look_back(
        arrivals, bc_edges.withColumn("time", col("back")), bc_keys, "back"
    )

    paths = union_all([forward_matches, backward_matches]).select(
        *_AMOUNT_KEYS, "a", "b", "time", "back"
    )
    return paths.dropna(subset=["time", "back"]).toDF(*_ROUTE_KEYS, "time", "back_in_3")


def _find_triangles(routes: DataFrame) -> DataFrame:
    """Find all directed triangles a -> b -> c -> a with the same currency, amount and start day.

    Candidates for c come from b's receivers or a's senders, whichever are fewer. This avoids the
    Cartesian product of a hub's incoming and outgoing routes.
    """
    bc_routes = routes.toDF(*_SCOPE_KEYS, "b", "c", "bc_count")
    ca_routes = routes.toDF(*_SCOPE_KEYS, "c", "a", "ca_count")
    ab_routes = routes.toDF(*_SCOPE_KEYS, "a", "b", "ab_count")
    for adjacent_routes, account_col, degree_col in (
        (bc_routes, "b", "onward"),
        (ca_routes, "a", "inward"),
    ):
        degrees = adjacent_routes.groupBy(*_SCOPE_KEYS, account_col).agg(
            count("*").alias(degree_col)
        )
        ab_routes = lookup_join(ab_routes, degrees, [*_SCOPE_KEYS, account_col])
    ab_routes = materialize(ab_routes)
    expand_from_b = col("onward") <= col("inward")
    paths_via_b = salted_join(
        ab_routes.filter(expand_from_b), bc_routes, [*_SCOPE_KEYS, "b"]
    )
    paths_via_a = salted_join(
        ab_routes.filter(~expand_from_b), ca_routes, [*_SCOPE_KEYS, "a"]
    )
    triangles_via_b = lookup_join(paths_via_b, ca_routes, [*_SCOPE_KEYS, "c", "a"])
    return triangles_via_b.unionByName(
        lookup_join(paths_via_a, bc_routes, [*_SCOPE_KEYS, "b", "c"])
    )


@job
def fund_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace which accounts the most active sender's funds could have reached, and how soon."""
    return trace_busiest_sender(Snapshot(spark, data_dir).transactions)


@job
def circular_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transfers that return to the sender within 24 hours and so inflate turnover."""
    return find_circular_transfers(Snapshot(spark, data_dir).transactions)
