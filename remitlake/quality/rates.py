"""Detect gaps and anomalies in the exchange rates, and count the affected transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    lag,
    row_number,
    sequence,
    struct,
    try_divide,
)

from remitlake.functions.money import coalesce_zero, sum_money
from remitlake.jobs import job
from remitlake.operators.frames import any_of
from remitlake.plans.conversion import (
    DAY_AND_CURRENCY,
    get_base_codes_from_summary,
    is_base,
    quotes,
    filter_quotes_to_base,
    summarize_days,
    filter_valid_transactions,
)
from remitlake.sources.snapshot import Snapshot


def find_rate_gaps(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Find ranges of consecutive days on which an active non-base currency has no positive rate."""
    daily = summarize_days(
        filter_valid_transactions(transactions),
        row_count=count("*"),
        local_amount=sum_money(F.abs("amount")),
    )
    base_codes = get_base_codes_from_summary(daily)
    date_spine = (
        daily.dropna(subset=DAY_AND_CURRENCY)
        .filter(~is_base("currency_code", base_codes))
        .groupBy("currency_code")
        .agg(sequence(F.min("day"), F.max("day")).alias("days"))
        .select("currency_code", explode("days").alias("day"))
    )
    valid_quotes = filter_quotes_to_base(rates, base_codes).filter(col("rate") > 0)
    # Gaps and islands: the day minus its row number is constant across consecutive days.
    gap_id = date_sub(
        "day", row_number().over(Window.partitionBy("currency_code").orderBy("day"))
    )
    return (
        date_spine.join(valid_quotes, DAY_AND_CURRENCY, "left_anti")
        .join(daily, DAY_AND_CURRENCY, "left")
        .withColumn("run", gap_id)
        .groupBy("currency_code", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            coalesce_zero(F.sum("row_count")).alias("row_count"),
            coalesce_zero(F.sum("local_amount")).alias("local_amount"),
        )
        .drop("run")
    )


def audit_rates(
    transactions: DataFrame,
    rates: DataFrame,
    ratio_bounds: tuple[float, float] = (0.9, 1.1),
) -> DataFrame:
    """Check each currency pair's daily rate against its previous rate and the inverse pair's rate.

    Both ratios should be close to 1; a rate is flagged if either falls outside ``ratio_bounds``.
    """
    pair_keys = ["currency_code", "currency_code_with"]
    rate = col("rate")
    daily_rates = (
        quotes(rates)
        .dropna(subset=pair_keys)
        .groupBy("day", *pair_keys)
        .agg(
            count("*").alias("quotes"),
            F.max(struct("date_update", "rate"))["rate"].alias("rate"),
        )
    )
    inverse_rates = daily_rates.select("day", *reversed(pair_keys), "rate").toDF(
        "day", *pair_keys, "opposite_rate"
    )
    transaction_counts = (
        filter_valid_transactions(transactions).groupBy(*DAY_AND_CURRENCY).count()
    )

    step_ratio = try_divide(
        rate, lag(rate).over(Window.partitionBy(*pair_keys).orderBy("day"))
    )
    round_trip = rate * col("opposite_rate")
    out_of_bounds = [
        ~ratio.between(*ratio_bounds) for ratio in (step_ratio, round_trip)
    ]
    return (
        daily_rates.join(inverse_rates, ["day", *pair_keys], "left")
        .join(transaction_counts, DAY_AND_CURRENCY, "left")
        .select(
            *daily_rates.columns,
            step_ratio.alias("step_ratio"),
            round_trip.alias("round_trip"),
            any_of([rate.isNull(), rate <= 0, *out_of_bounds]).alias("is_suspect"),
            coalesce_zero("count").alias("exposed_rows"),
        )
    )


@job
def missing_rate_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date ranges in which a currency has no USD rate, with the unconverted amounts."""
    snapshot = Snapshot(spark, data_dir)
    return find_rate_gaps(snapshot.transactions, snapshot.rates)


@job
def rate_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit daily rates for jumps and inverse-rate mismatches, with affected transaction counts."""
    snapshot = Snapshot(spark, data_dir)
    return audit_rates(snapshot.transactions, snapshot.rates)
