"""Approximations from bounded-size sketches, for metrics that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from remitlake.functions.times import month_of, week_of
from remitlake.jobs import job
from remitlake.operators.ordered import with_global_row_index
from remitlake.plans.conversion import (
    DAY_AND_CURRENCY,
    filter_dated_transactions,
    read_converted,
    filter_valid_transactions,
)
from remitlake.schemas import DATE
from remitlake.sources.scratch import (
    materialize,
    materialize_with_count,
    scratch_folder,
)
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import write_table

# A theta sketch keeps the 2**14 smallest hashes of a set (at most 128 KB). It is exact up to that
# cardinality and within about 1% above it. Duplicates and input order do not affect the result.
SKETCH_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
_ROLES = ("sender", "receiver")


def build_daily_sender_sketches(transactions: DataFrame) -> DataFrame:
    """Count valid rows and build a theta sketch of their senders per day and currency."""
    sketch = theta_sketch_agg("sender", SKETCH_BITS).alias("sender_sketch")
    by_day = filter_dated_transactions(filter_valid_transactions(transactions)).groupBy(
        *DAY_AND_CURRENCY
    )
    return by_day.agg(count("*").alias("row_count"), sketch)


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up row counts and distinct sender estimates to weekly, monthly and all-time grains.

    ``sketches`` is the output of `build_daily_sender_sketches`.
    """
    period_starts = {
        "week": week_of("day"),
        "month": month_of("day"),
        "all": lit(None).cast(DATE),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    sender_estimate = theta_sketch_estimate(
        theta_union_agg("sender_sketch", SKETCH_BITS)
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "currency_code")
        .agg(F.sum("row_count").alias("row_count"), sender_estimate.alias("senders"))
    )


def estimate_size_quantiles(converted: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of absolute dollar amounts per country and transaction type."""
    percentiles = percentile_approx("size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    percentile_cols = [
        percentiles[index].alias(name)
        for index, name in enumerate(("p50", "p90", "p99"))
    ]
    by_type = converted.filter(isnotnull("size")).groupBy("country", "transaction_type")
    return by_type.agg(count("*").alias("row_count"), *percentile_cols)


def find_heavy_hitters(
    transactions: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Find senders and receivers that appear in at least ``1 / inverse_support`` of valid rows.

    A frequent-items pass uses ``2 * inverse_support`` counters per role and has no false
    negatives. A second pass counts only those candidates, so the returned counts are exact.
    """
    valid_transactions = filter_valid_transactions(transactions)
    # Cap the partition count, because a single task merges the counters from every partition.
    coalesced = valid_transactions.coalesce(
        4 * valid_transactions.sparkSession.sparkContext.defaultParallelism
    )
    frequent_items = materialize(
        coalesced.stat.freqItems(list(_ROLES), support=1 / (2 * inverse_support))
    )

    def mask_non_candidates(role: str) -> Column:
        return when(
            col(role).isin(frequent_items.select(explode(f"{role}_freqItems"))),
            col(role),
        )

    return (
        valid_transactions.select(
            *(mask_non_candidates(role).alias(role) for role in _ROLES)
        )
        .unpivot([], list(_ROLES), "role", "account")
        .groupBy("role", "account")
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy("role"))
        )
        .filter(
            isnotnull("account")
            & (col("estimated_rows") * inverse_support >= col("total_rows"))
        )
    )


def estimate_sender_overlap(transactions: DataFrame) -> DataFrame:
    """Estimate the size of the sender union and intersection for each pair of countries.

    Only one sketch per country is joined, never individual senders. Pairs are generated as
    indices and distributed across tasks before the sketches are joined in.
    """
    sketches, country_count = materialize_with_count(
        filter_valid_transactions(transactions)
        .dropna(subset="country")
        .groupBy("country")
        .agg(theta_sketch_agg("sender", SKETCH_BITS).alias("sketch"))
    )
    indexed_sketches = with_global_row_index(sketches, "number", "country")
    lower_indices = explode(sequence(lit(0), col("b") - 1))
    pairs = (
        transactions.sparkSession.range(1, country_count)
        .toDF("b")
        .withColumn("a", lower_indices)
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            indexed_sketches.toDF(f"country_{side}", f"sketch_{side}", side), side
        )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select(
        "country_a",
        "country_b",
        union_size.alias("either_senders"),
        least(intersection_size, union_size).alias("shared_senders"),
    )


@job
def sender_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sender sketches and roll them up into weekly, monthly and all-time counts."""
    sketches = build_daily_sender_sketches(Snapshot(spark, data_dir).transactions)
    return roll_up_sketches(
        write_table(sketches, scratch_folder(spark, "sender_sketches"))
    )


@job
def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail dollar amounts for each country and transaction type."""
    return estimate_size_quantiles(read_converted(spark, data_dir))


@job
def heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts by row count without counting every account."""
    return find_heavy_hitters(Snapshot(spark, data_dir).transactions)


@job
def approx_sender_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of senders shared by each pair of countries."""
    return estimate_sender_overlap(Snapshot(spark, data_dir).transactions)
