"""Sender rankings, turnover concentration, amount percentiles and cohort retention.

``converted`` parameters expect the output of `remitlake.plans.conversion.convert_to_dollars`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    make_dt_interval,
    posexplode,
    sequence,
)

from remitlake.functions.money import coalesce_zero
from remitlake.functions.times import month_of, week_of
from remitlake.jobs import job
from remitlake.operators.frames import broadcast_if_small, top_n_per_group
from remitlake.operators.ordered import (
    OrderedGroups,
    apply_to_ordered_groups,
    running_sum,
)
from remitlake.operators.quantiles import exact_quantiles
from remitlake.plans.conversion import filter_dated_transactions, read_converted
from remitlake.sources.scratch import materialize

_MONTH_AND_CURRENCY = ["month", "currency_code"]
_SIZE_PERCENTS = {"p25": 25, "p50": 50, "p75": 75, "p90": 90, "p99": 99, "largest": 100}


def _prepare_monthly_sizes(converted: DataFrame) -> DataFrame:
    return (
        filter_dated_transactions(converted)
        .filter(col("size").isNotNull())
        .withColumn("month", month_of("day"))
    )


def rank_senders(converted: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top senders per month and country, ranked by gross rounded to the cent."""
    totals = (
        _prepare_monthly_sizes(converted)
        .groupBy("month", "country", "sender")
        .agg(F.sum("size").alias("gross"), count("*").alias("row_count"))
    )
    order_by = [F.round("gross", 2).desc(), "sender"]
    ranked = top_n_per_group(totals, ["month", "country"], order_by, top_n)
    return ranked.select("month", "country", "place", "sender", "gross", "row_count")


def compute_concentration(converted: DataFrame) -> DataFrame:
    """Compute the top-sender share, top 1% share and Gini index per month and currency.

    These metrics require ranking every sender. Senders with equal totals are ranked together,
    and currencies with very many senders are split into ranges for ranking.
    """
    total = col("total")
    tie_count = col("tied")
    sender_count = col("senders")
    # Materialize the totals before using them as shuffle keys: a floating-point sum recomputed
    # on task retry may differ in its last bit.
    totals = materialize(
        _prepare_monthly_sizes(converted)
        .groupBy(*_MONTH_AND_CURRENCY, "sender")
        .agg(F.sum("size").alias("total"))
        .filter(total > 0)
        .drop("sender")
    )
    group_sizes = totals.groupBy(*_MONTH_AND_CURRENCY).agg(count("*").alias("senders"))
    ranked = apply_to_ordered_groups(
        totals, _MONTH_AND_CURRENCY, total, _rank_distinct_totals
    )

    count_above = coalesce_zero("above")
    count_below = sender_count - count_above - tie_count
    top_percent_count = greatest(
        least(ceil(sender_count / 100) - count_above, tie_count), lit(0)
    )
    gross = F.sum(total * tie_count)
    return (
        ranked.join(broadcast_if_small(group_sizes), _MONTH_AND_CURRENCY)
        .groupBy(*_MONTH_AND_CURRENCY, "senders")
        .agg(
            gross.alias("gross"),
            (F.max(total) / gross).alias("top_share"),
            (F.sum(total * top_percent_count) / gross).alias("top_percent_share"),
            (
                F.sum(total * tie_count * (count_below - count_above))
                / (sender_count * gross)
            ).alias("gini"),
        )
    )


def _rank_distinct_totals(ordered_totals: OrderedGroups) -> DataFrame:
    """For each distinct total, count senders with an equal (``tied``) or higher (``above``) one."""
    tie_counts = ordered_totals.group_by("total").agg(count("*").alias("tied"))
    count_above = running_sum(col("tied"), include_current=False)
    return ordered_totals.scan(tie_counts, descending=True, above=count_above)


def compute_size_percentiles(converted: DataFrame) -> DataFrame:
    """Compute exact percentiles of absolute dollar amounts per month and currency."""
    return exact_quantiles(
        _prepare_monthly_sizes(converted), _MONTH_AND_CURRENCY, "size", _SIZE_PERCENTS
    )


def build_weekly_cohorts(converted: DataFrame) -> DataFrame:
    """Compute weekly retention and gross turnover for sender cohorts, by first active week."""
    activity = materialize(
        filter_dated_transactions(converted)
        .groupBy("sender", week_of("day").alias("week"))
        .agg(F.sum("size").alias("gross"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("sender")))
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active"), F.sum("gross").alias("gross"))
    )
    week_range = sequence("cohort_week", "last_week", make_dt_interval(days=lit(7)))
    cohort_spine = (
        activity.filter(col("week") == col("cohort_week"))
        .withColumn("last_week", activity.agg(F.max("week")).scalar())
        .select(
            "cohort_week",
            col("active").alias("cohort_size"),
            posexplode(week_range).alias("weeks_since", "week"),
        )
    )
    return cohort_spine.join(activity, ["cohort_week", "week"], "left").select(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        coalesce_zero("active").alias("active_senders"),
        (coalesce_zero("active") / col("cohort_size")).alias("retention"),
        coalesce_zero("gross").alias("gross"),
    )


@job
def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten senders by turnover in each country and month."""
    return rank_senders(read_converted(spark, data_dir))


@job
def turnover_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each currency's monthly turnover is among its largest senders."""
    return compute_concentration(read_converted(spark, data_dir))


@job
def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of transaction sizes in dollars for each month and currency."""
    return compute_size_percentiles(read_converted(spark, data_dir))


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention and turnover for weekly cohorts of first-time senders."""
    return build_weekly_cohorts(read_converted(spark, data_dir))
