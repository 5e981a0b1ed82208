"""Operation lifecycle reports built from status events, with no filtering by account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from remitlake.functions.payments import OUTCOMES, is_done, status_rank
from remitlake.functions.times import epoch_micros, seconds_between, week_of
from remitlake.jobs import job
from remitlake.operators.frames import join_null_safe
from remitlake.operators.ordered import (
    OrderedGroups,
    apply_to_ordered_groups,
    running_max,
    running_min,
    running_sum,
)
from remitlake.operators.quantiles import exact_quantiles
from remitlake.plans.conversion import filter_dated_transactions
from remitlake.sources.scratch import materialize, scratch_folder
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import write_table

_OPEN = "open"


def build_status_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history for each operation.

    Consecutive events with the same status form one version, valid until the next status change.
    """
    status_events = filter_dated_transactions(transactions).select(
        "operation_id", "transaction_dt", "status"
    )
    return apply_to_ordered_groups(
        status_events, ["operation_id"], epoch_micros("transaction_dt"), _versions
    )


def _versions(operations: OrderedGroups) -> DataFrame:
    event_time = col("transaction_dt")
    tiebreakers = ["rank", "status"]
    distinct_events = operations.distinct().withColumn("rank", status_rank())
    previous_event = running_max(
        struct(event_time, *tiebreakers), include_current=False
    )
    status_changes = operations.scan(
        distinct_events, ties=tiebreakers, previous=previous_event
    ).filter(isnull("previous") | ~col("previous.status").eqNullSafe(col("status")))
    versions = operations.scan(
        status_changes, ties=tiebreakers, version=running_sum(lit(1))
    )
    next_start = running_min(event_time, include_current=False)
    return operations.scan(
        versions, ties=tiebreakers, descending=True, valid_to=next_start
    ).select(
        "operation_id",
        col("version").cast("int"),
        "status",
        event_time.alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def build_funnel(transactions: DataFrame) -> DataFrame:
    """Compute outcome counts and exact completion-time quantiles per start week and country."""
    group_keys = ["week_start", "country"]
    started_at = F.min("transaction_dt")
    completed_at = F.min(when(is_done(), col("transaction_dt")))
    outcome_exprs = [
        when(bool_or(col("status") == status), status) for status in OUTCOMES
    ]
    operations = materialize(
        filter_dated_transactions(transactions)
        .groupBy("operation_id")
        .agg(
            week_of(started_at).alias("week_start"),
            F.min("country").alias("country"),
            coalesce(*outcome_exprs, lit(_OPEN)).alias("outcome"),
            when(
                completed_at > started_at, seconds_between(started_at, completed_at)
            ).alias("seconds"),
        )
        .drop("operation_id")
    )
    counts = operations.groupBy(*group_keys).agg(
        count("*").alias("operations"),
        *[
            count_if(col("outcome") == o).alias(f"{o}_count")
            for o in (*OUTCOMES, _OPEN)
        ],
    )
    duration_quantiles = exact_quantiles(
        operations, group_keys, "seconds", {"median_seconds": 50, "p95_seconds": 95}
    )
    return join_null_safe(
        counts, duration_quantiles.drop("row_count"), group_keys, "left"
    )


@job
def operation_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a history of when each operation entered and left each status."""
    history = build_status_history(Snapshot(spark, data_dir).transactions)
    return write_table(history, scratch_folder(spark, "operation_status_history"))


@job
def completion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed, failed and open operations and completion times by week and country."""
    return build_funnel(Snapshot(spark, data_dir).transactions)
