"""Tables for the turnover dashboard.

``converted`` parameters expect the output of `remitlake.plans.conversion.convert_to_dollars`.
All window functions run on aggregated data, with at most one row per calendar day in a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    get,
    hour,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from remitlake.functions.money import coalesce_zero
from remitlake.functions.times import month_of, weekday_of
from remitlake.jobs import job
from remitlake.operators.calendar import fill_missing_days
from remitlake.operators.frames import alias_columns
from remitlake.operators.skew import repartition_by_size
from remitlake.plans.conversion import (
    compute_daily_gross,
    filter_dated_transactions,
    read_converted,
)
from remitlake.sources.scratch import materialize, scratch_folder
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import write_table

FILTERS = ("month", "country", "currency_code", "transaction_type")


def build_turnover_cube(
    converted: DataFrame, dimensions: Sequence[str] = FILTERS
) -> DataFrame:
    """Compute turnover and exact distinct sender counts for every grouping set of ``dimensions``.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with the first as the highest bit.

    A cube with a distinct count would shuffle every sender once per grouping set. Instead, the
    pre-aggregated rows are partitioned by sender and expanded locally, so only the cube's totals
    are shuffled. Each task holds its rows once per grouping set, so the partition count scales
    with the input size.
    """
    bitmasks = {
        name: 1 << position for position, name in enumerate(reversed(dimensions))
    }
    grouping_ids = sequence(lit(0), lit(2 ** len(dimensions) - 1))
    masked_dimensions = {
        name: when(col("rolled_up").bitwiseAND(mask) == 0, col(name))
        for name, mask in bitmasks.items()
    }
    totals = [F.sum(name).alias(name) for name in ("net", "gross", "row_count")]
    sender_totals = (
        filter_dated_transactions(converted)
        .withColumns({"month": month_of("day"), "row_count": lit(1)})
        .withColumnsRenamed({"dollars": "net", "size": "gross"})
        .groupBy("sender", *dimensions)
        .agg(*totals)
    )
    return (
        repartition_by_size(sender_totals, "sender")
        .withColumn("rolled_up", explode(grouping_ids))
        .withColumns(masked_dimensions)
        .groupBy("sender", "rolled_up", *dimensions)
        .agg(*totals)
        .groupBy("rolled_up", *dimensions)
        .agg(*totals, count("*").alias("senders"))
    )


def compute_rolling_totals(converted: DataFrame) -> DataFrame:
    """Compute rolling gross turnover and exact distinct sender counts per country and day.

    Gross covers 7 days, 28 days and the month to date. Sender counts cover 1, 7 and 28 days.

    Distinct counts are cumulative entries minus exits, which avoids duplicating a row for every
    window that contains it. A sender enters on an active day unless their previous active day is
    still in the window, and exits one window length later unless they were active in between.
    """
    window_sizes = (1, 7, 28)
    sender_window = Window.partitionBy("country", "sender").orderBy("day")
    active_days = (
        filter_dated_transactions(converted)
        .groupBy("country", "sender", "day")
        .agg(F.sum("size").alias("gross"))
        .withColumn("since", datediff("day", lag("day").over(sender_window)))
        .withColumn("until", datediff(lead("day").over(sender_window), "day"))
    )

    def count_senders_with_gap(gap_col: str, min_days: int) -> Column:
        return count_if(isnull(gap_col) | (col(gap_col) >= min_days))

    daily = active_days.groupBy("country", "day").agg(
        F.sum("gross").alias("gross"),
        *[
            count_senders_with_gap("since", days).alias(f"entering_{days}")
            for days in window_sizes
        ],
        *[
            count_senders_with_gap("until", days).alias(f"leaving_{days}")
            for days in window_sizes
        ],
    )

    def sum_over_window(name: str, start: int, end: int = 0) -> Column:
        window = Window.partitionBy("country").orderBy("day").rowsBetween(start, end)
        return coalesce_zero(F.sum(name).over(window))

    unbounded = Window.unboundedPreceding
    mtd_window = Window.partitionBy("country", month_of("day")).orderBy("day")
    sender_counts = {
        f"senders_{days}d": sum_over_window(f"entering_{days}", unbounded)
        - sum_over_window(f"leaving_{days}", unbounded, -days)
        for days in window_sizes
    }
    return fill_missing_days(materialize(daily), ["country"]).select(
        "day",
        "country",
        sum_over_window("gross", -6).alias("gross_7d"),
        sum_over_window("gross", -27).alias("gross_28d"),
        coalesce_zero(F.sum("gross").over(mtd_window)).alias("gross_mtd"),
        *alias_columns(sender_counts),
    )


def flag_anomalies(
    transactions: DataFrame,
    rates: DataFrame,
    lookback_days: int = 28,
    mad_threshold: float = 5,
) -> DataFrame:
    """Flag outliers in each country's daily gross using the median absolute deviation (MAD).

    The median (``baseline``) and MAD (``spread``) cover the preceding ``lookback_days`` days.
    """
    by_country = compute_daily_gross(transactions, rates, ["country"]).groupBy(
        "country", "day"
    )
    daily = by_country.agg(F.sum("gross").alias("gross"))
    lookback_window = (
        Window.partitionBy("country").orderBy("day").rowsBetween(-lookback_days, -1)
    )

    def median(values: Column) -> Column:
        sorted_values = sort_array(values)
        return (
            get(sorted_values, (lookback_days - 1) // 2)
            + get(sorted_values, lookback_days // 2)
        ) / 2

    baseline, mad = col("baseline"), col("spread")
    is_anomaly = (mad > 0) & (F.abs(col("gross") - baseline) > mad * mad_threshold)
    return (
        fill_missing_days(materialize(daily), ["country"])
        .dropna(subset="country")
        .withColumn("gross", coalesce_zero("gross"))
        .withColumn("history", collect_list("gross").over(lookback_window))
        .filter(size("history") == lookback_days)
        .withColumn("baseline", median(col("history")))
        .withColumn(
            "spread", median(transform("history", lambda x: F.abs(x - baseline)))
        )
        .select(
            "day",
            "country",
            "gross",
            "baseline",
            "spread",
            is_anomaly.alias("is_anomaly"),
        )
    )


def aggregate_by_hour_of_week(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate row count, gross and peak single-day row count per country, weekday and hour."""
    country_row_count = F.sum("row_count").over(Window.partitionBy("country"))
    return (
        compute_daily_gross(
            transactions, rates, ["country", hour("transaction_dt").alias("hour")]
        )
        .groupBy("country", "day", "hour")
        .agg(F.sum("row_count").alias("rows"), F.sum("gross").alias("gross"))
        .groupBy("country", weekday_of("day").alias("weekday"), "hour")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("gross").alias("gross"),
            F.max("rows").alias("peak_rows"),
        )
        .withColumn("row_share", col("row_count") / country_row_count)
    )


@job
def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of turnover and sender counts by month, country, currency and type."""
    cube = build_turnover_cube(read_converted(spark, data_dir))
    return write_table(cube, scratch_folder(spark, "dashboard_cube"))


@job
def rolling_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's rolling gross, rolling distinct senders and month-to-date gross."""
    return compute_rolling_totals(read_converted(spark, data_dir))


@job
def turnover_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a country's turnover spikes or drops relative to its recent history."""
    snapshot = Snapshot(spark, data_dir)
    return flag_anomalies(snapshot.transactions, snapshot.rates)


@job
def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each country's turnover by hour of the week."""
    snapshot = Snapshot(spark, data_dir)
    return aggregate_by_hour_of_week(snapshot.transactions, snapshot.rates)
