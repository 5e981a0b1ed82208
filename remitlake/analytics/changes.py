"""Period-over-period turnover changes by currency, slice and sender.

``converted`` parameters expect the output of `remitlake.plans.conversion.convert_to_dollars`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    datediff,
    grouping,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from remitlake.functions.money import coalesce_zero, sum_money
from remitlake.functions.times import month_of, week_of
from remitlake.jobs import job
from remitlake.operators.calendar import fill_missing_days
from remitlake.operators.frames import any_of, top_n_per_group
from remitlake.plans.conversion import (
    compute_daily_gross,
    filter_dated_transactions,
    aggregate_daily_with_rates,
    read_converted,
)
from remitlake.sources.scratch import materialize
from remitlake.sources.snapshot import Snapshot

SLICE_COLUMNS = ("country", "currency_code", "transaction_type")


def compute_daily_changes(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute daily net turnover and its day-over-day change per currency.

    ``share_of_change`` is relative to the sum of that day's absolute changes. Turnover is zero on
    days with no rows, and null on days whose rows have no dollar value.
    """
    daily = aggregate_daily_with_rates(
        transactions, rates, amount=sum_money(col("amount")), rows=count("*")
    )
    turnover = when(col("rows").isNull(), 0.0).otherwise(col("amount") * col("rate"))
    previous_turnover = F.lag("turnover").over(
        Window.partitionBy("currency_code").orderBy("day")
    )
    total_abs_change = F.sum(F.abs("change")).over(Window.partitionBy("day"))
    return (
        fill_missing_days(materialize(daily), ["currency_code"])
        .select("day", "currency_code", turnover.alias("turnover"))
        .withColumn("change", col("turnover") - previous_turnover)
        .withColumn("change_ratio", try_divide("change", F.abs(previous_turnover)))
        .withColumn("share_of_change", try_divide("change", total_abs_change))
    )


def decompose_weekly_changes(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Decompose each currency's weekly change in gross turnover into count, size and rate effects.

    Gross is ``count * mean size * mean rate``. The factors are substituted sequentially in that
    order, so the three effects sum to the total change.
    """
    weekly = (
        aggregate_daily_with_rates(
            transactions, rates, rows=count("amount"), local=sum_money(F.abs("amount"))
        )
        .filter(col("rate").isNotNull())
        .groupBy(week_of("day").alias("week_start"), "currency_code")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("local").alias("local"),
            F.sum(col("local") * F.abs("rate")).alias("gross"),
        )
        .filter(col("local") > 0)
        .withColumn("size", col("local") / col("rows"))
        .withColumn("rate", col("gross") / col("local"))
    )

    def lag(name: str) -> Column:
        return F.lag(name).over(
            Window.partitionBy("currency_code").orderBy("week_start")
        )

    def diff(name: str) -> Column:
        return col(name) - lag(name)

    effects = weekly.select(
        "week_start",
        "currency_code",
        "gross",
        diff("gross").alias("change"),
        (diff("rows") * lag("size") * lag("rate")).alias("count_effect"),
        (col("rows") * diff("size") * lag("rate")).alias("size_effect"),
        (col("local") * diff("rate")).alias("rate_effect"),
        datediff("week_start", lag("week_start")).alias("days_apart"),
    )
    return effects.filter(col("days_apart") == 7).drop("days_apart")


def with_previous_month(monthly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each month's ``gross`` with ``previous_gross``, using null for inactive months.

    ``monthly`` must have one row per key and month. A row is added for each inactive month that
    directly follows an active one. ``is_first`` marks a key's first month.
    """
    key_window = Window.partitionBy(*keys).orderBy("month")
    month, gross = col("month"), col("gross")
    next_month = add_months(month, 1)
    with_adjacent_months = monthly.withColumns(
        {
            "earlier_month": F.lag(month).over(key_window),
            "earlier_gross": F.lag(gross).over(key_window),
            "later_month": lead(month).over(key_window),
        }
    )

    def build_month_struct(*values: Column) -> Column:
        names = ("month", "gross", "previous_gross", "is_first")
        return struct(
            *(value.alias(name) for value, name in zip(values, names, strict=True))
        )

    previous_gross = when(add_months("earlier_month", 1) == month, col("earlier_gross"))
    active_row = build_month_struct(
        month, gross, previous_gross, isnull("earlier_month")
    )
    inactive_row = build_month_struct(
        next_month, lit(None).cast("double"), gross, lit(False)
    )
    output_rows = when(col("later_month") == next_month, array(active_row)).otherwise(
        array(active_row, inactive_row)
    )
    return with_adjacent_months.select(*keys, inline(output_rows))


def find_outlier_slices(
    transactions: DataFrame,
    rates: DataFrame,
    dimensions: Sequence[str] = SLICE_COLUMNS,
    top_n: int = 20,
) -> DataFrame:
    """Return each month's slices whose gross deviates most from the company-wide growth trend.

    A slice is a combination of non-null values for a subset of ``dimensions``. The remaining
    dimensions are rolled up and appear as null.
    """
    gross = F.sum("gross").alias("gross")
    monthly = (
        compute_daily_gross(
            transactions,
            rates,
            [name for name in dimensions if name != "currency_code"],
        )
        .filter(isnotnull("gross"))
        .groupBy(month_of("day").alias("month"), *dimensions)
        .agg(gross)
    )
    has_null_group_key = any_of((grouping(c) == 0) & isnull(c) for c in dimensions)
    slices = (
        monthly.cube("month", *dimensions)
        .agg(gross, has_null_group_key.alias("fixes_a_null"))
        .filter(col("month").isNotNull() & ~col("fixes_a_null"))
    )
    is_company_total = ~any_of(isnotnull(column) for column in dimensions)

    def get_company_total(name: str) -> Column:
        return F.max(when(is_company_total, col(name))).over(
            Window.partitionBy("month")
        )

    expected = try_divide(
        coalesce_zero("previous_gross") * get_company_total("gross"),
        get_company_total("previous_gross"),
    )
    with_expected = (
        with_previous_month(slices, dimensions)
        .withColumns({"expected": expected, "gross": coalesce_zero("gross")})
        .filter(col("expected").isNotNull() & ~is_company_total)
    )
    deviation = F.round(F.abs(col("gross") - col("expected")), 2)
    ranked = top_n_per_group(
        with_expected, ["month"], [deviation.desc(), *dimensions], top_n
    )
    return ranked.select("month", "place", *dimensions, "gross", "expected")


def _aggregate_sender_months(converted: DataFrame) -> DataFrame:
    """Aggregate monthly gross per sender and apply `with_previous_month`.

    Adds the dataset's earliest month as ``first_month`` and drops rows after its latest month.
    """
    monthly = materialize(
        filter_dated_transactions(converted)
        .groupBy("sender", month_of("day").alias("month"))
        .agg(coalesce_zero(F.sum("size")).alias("gross"))
    )
    return (
        with_previous_month(monthly, ["sender"])
        .withColumn("first_month", monthly.agg(F.min("month")).scalar())
        .filter(col("month") <= monthly.agg(F.max("month")).scalar())
    )


def find_top_movers(converted: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's senders with the largest increases and decreases in gross turnover."""
    change = F.round(col("gross") - col("previous_gross"), 2)
    sender_changes = (
        _aggregate_sender_months(converted)
        .withColumns(
            {name: coalesce_zero(name) for name in ("gross", "previous_gross")}
        )
        .withColumn("change", change)
        .filter((col("month") > col("first_month")) & (col("change") != 0))
        .withColumn("direction", when(col("change") > 0, "up").otherwise("down"))
    )
    ranked = top_n_per_group(
        sender_changes,
        ["month", "direction"],
        [F.abs("change").desc(), "sender"],
        top_n,
    )
    return ranked.select(
        "month", "direction", "place", "sender", "gross", "previous_gross"
    )


def compute_growth_accounting(converted: DataFrame) -> DataFrame:
    """Aggregate monthly sender counts and gross by status: new, retained, returned or lost."""
    lifecycle_status = (
        when(col("is_first"), "new")
        .when(col("gross").isNull(), "lost")
        .when(col("previous_gross").isNull(), "returned")
        .otherwise("retained")
    )
    return (
        _aggregate_sender_months(converted)
        .groupBy("month", lifecycle_status.alias("movement"))
        .agg(
            count("*").alias("senders"),
            coalesce_zero(F.sum("gross")).alias("gross"),
            coalesce_zero(F.sum("previous_gross")).alias("previous_gross"),
        )
    )


@job
def turnover_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily turnover change and its share of the total absolute change."""
    snapshot = Snapshot(spark, data_dir)
    return compute_daily_changes(snapshot.transactions, snapshot.rates)


@job
def turnover_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each week's change in gross turnover into count, size and exchange-rate effects."""
    snapshot = Snapshot(spark, data_dir)
    return decompose_weekly_changes(snapshot.transactions, snapshot.rates)


@job
def turnover_change_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the country, currency and type combinations that deviate most from the monthly trend."""
    snapshot = Snapshot(spark, data_dir)
    return find_outlier_slices(snapshot.transactions, snapshot.rates)


@job
def top_change_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the senders with the largest month-over-month turnover increases and decreases."""
    return find_top_movers(read_converted(spark, data_dir))


@job
def turnover_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's change in turnover to new, retained, returning and lost senders."""
    return compute_growth_accounting(read_converted(spark, data_dir))
