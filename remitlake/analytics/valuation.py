"""Alternative turnover valuations for days on which the mart has no direct same-day rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    struct,
    when,
)

from remitlake.functions.money import sum_money
from remitlake.functions.times import day_of
from remitlake.jobs import job
from remitlake.operators.frames import union_all
from remitlake.operators.skew import lookup_join
from remitlake.plans.conversion import (
    DAY_AND_CURRENCY,
    BaseCodes,
    get_base_codes_from_summary,
    filter_dated_transactions,
    is_base,
    quotes,
    filter_quotes_to_base,
    summarize_days,
    filter_valid_transactions,
)
from remitlake.plans.metrics import mart_keys
from remitlake.schemas import TIME
from remitlake.sources.scratch import materialize, materialize_with_count
from remitlake.sources.snapshot import Snapshot


def build_rate_periods(
    rates: DataFrame, base_codes: BaseCodes, days: DataFrame
) -> DataFrame:
    """Split the given days of each currency into validity periods, each with its latest quote.

    Splitting at midnight turns the as-of lookup into a join on day and currency, so transactions
    need no sorting and are only compared with one day's quotes.
    """
    rate_changes = (
        filter_quotes_to_base(rates, base_codes)
        .filter(col("rate") > 0)
        .select(
            *DAY_AND_CURRENCY,
            col("date_update").alias("valid_from"),
            struct("date_update", "currency_code_with", "rate").alias("quote"),
        )
    )
    day_starts = days.select(
        *DAY_AND_CURRENCY, col("day").cast(TIME).alias("valid_from")
    )
    currency_window = Window.partitionBy("currency_code").orderBy("valid_from")
    return (
        union_all([rate_changes, day_starts])
        .groupBy(*DAY_AND_CURRENCY, "valid_from")
        .agg(F.max("quote").alias("quote"))
        .withColumn("quote", F.max("quote").over(currency_window))
        .withColumn("valid_until", lead("valid_from").over(currency_window))
        .dropna(subset="quote")
    )


def value_at_last_known_rate(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute daily turnover using the latest positive rate as of each transaction's timestamp."""
    valid_transactions = filter_valid_transactions(transactions)
    daily_summary = summarize_days(valid_transactions)
    base_codes = get_base_codes_from_summary(daily_summary)
    periods = materialize(build_rate_periods(rates, base_codes, daily_summary))

    event_time = col("transaction_dt")
    valid_until = col("valid_until")
    in_period = (event_time >= col("valid_from")) & (
        valid_until.isNull() | (event_time < valid_until)
    )
    is_foreign = ~is_base("currency_code", base_codes)
    rate = when(is_foreign, col("quote.rate")).otherwise(1.0)
    return (
        lookup_join(
            filter_dated_transactions(valid_transactions),
            periods,
            DAY_AND_CURRENCY,
            "left",
            in_period,
        )
        .groupBy(*mart_keys())
        .agg(
            F.sum(col("amount") * rate).alias("amount_total"),
            count("*").alias("cnt_transactions"),
            count_if(is_foreign & (day_of("quote.date_update") < col("day"))).alias(
                "cnt_carried"
            ),
            count_if(rate.isNull()).alias("cnt_without_rate"),
        )
    )


def get_daily_pair_rates(rates: DataFrame) -> DataFrame:
    """Return the latest positive rate per day and directed pair, or the reverse pair's inverse."""
    pair_cols = ["currency_code", "currency_code_with"]
    direct_rates = (
        quotes(rates)
        .dropna(subset=pair_cols)
        .filter(col("rate") > 0)
        .groupBy("day", *pair_cols)
        .agg(F.max(struct("date_update", "rate"))["rate"].alias("rate"))
    )
    inverse_rates = direct_rates.select(
        "day", *reversed(pair_cols), 1 / col("rate")
    ).toDF("day", *pair_cols, "inverse")
    grouped_rates = union_all([direct_rates, inverse_rates]).groupBy("day", *pair_cols)
    return grouped_rates.agg(coalesce(F.max("rate"), F.max("inverse")).alias("rate"))


def find_shortest_routes(rates: DataFrame, base_codes: BaseCodes) -> DataFrame:
    """Return the minimum ``hops`` to a base code per day and foreign currency, with the highest
    ``rate`` among routes of that length. Runs a breadth-first search over all days at once.
    """
    pair_rates = materialize(
        get_daily_pair_rates(rates).filter(~is_base("currency_code", base_codes))
    )
    candidates = pair_rates.filter(is_base("currency_code_with", base_codes))
    levels: list[DataFrame] = []
    while True:
        best_rates = candidates.groupBy(*DAY_AND_CURRENCY).agg(
            F.max("rate").alias("rate")
        )
        frontier, frontier_size = materialize_with_count(best_rates)
        levels.append(frontier.withColumn("hops", lit(len(levels) + 1)))
        routes = union_all(levels)
        if not frontier_size:
            return routes
        next_hop_rates = frontier.toDF("day", "currency_code_with", "onward_rate")
        candidates = (
            pair_rates.join(next_hop_rates, ["day", "currency_code_with"])
            .join(routes, DAY_AND_CURRENCY, "left_anti")
            .withColumn("rate", col("rate") * col("onward_rate"))
        )


def value_by_routes(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute daily turnover using the conversion rates from `find_shortest_routes`."""
    daily_summary = summarize_days(
        filter_valid_transactions(transactions),
        amount=sum_money(col("amount")),
        cnt_transactions=count("*"),
    )
    base_codes = get_base_codes_from_summary(daily_summary)
    is_base_currency = is_base("currency_code", base_codes)
    rate = when(is_base_currency, 1.0).otherwise(col("rate"))
    return (
        daily_summary.dropna(subset="day")
        .join(find_shortest_routes(rates, base_codes), DAY_AND_CURRENCY, "left")
        .select(
            *mart_keys(),
            when(is_base_currency, 0).otherwise(col("hops")).alias("hops"),
            rate.alias("rate"),
            (col("amount") * rate).alias("amount_total"),
            "cnt_transactions",
        )
    )


@job
def turnover_asof_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover with rates forward-filled over weekends and feed gaps."""
    snapshot = Snapshot(spark, data_dir)
    return value_at_last_known_rate(snapshot.transactions, snapshot.rates)


@job
def turnover_by_rate_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover using inverse rates and multi-hop cross rates."""
    snapshot = Snapshot(spark, data_dir)
    return value_by_routes(snapshot.transactions, snapshot.rates)
