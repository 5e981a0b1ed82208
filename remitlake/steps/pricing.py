"""Transformation steps from the staging tables to the mart, in pipeline order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, try_divide

from remitlake.functions.money import sum_money
from remitlake.functions.payments import (
    RECEIVER,
    SENDER,
    normalize_account_number,
    is_between_customers,
    is_customer_account,
    is_done,
    is_valid,
)
from remitlake.functions.times import day_of
from remitlake.jobs import job
from remitlake.operators.merge import get_inserted_rows, get_updated_rows, upsert_rows
from remitlake.plans.conversion import (
    DAY_AND_CURRENCY,
    filter_base_country,
    filter_dated_transactions,
    find_base_codes,
    is_base,
    aggregate_daily_with_rates,
    read_converted,
    filter_rates_involving_base,
    filter_valid_transactions,
)
from remitlake.plans.metrics import compute_daily_activity, global_metrics
from remitlake.schemas import MART_KEYS
from remitlake.sources.snapshot import Snapshot


@job
def completed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged transactions whose status is exactly ``done``."""
    return Snapshot(spark, data_dir).transactions.filter(is_done())


@job
def account_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw customer account value to its normalized account number."""
    account_col = explode(array(SENDER, RECEIVER)).alias("account")
    accounts_df = Snapshot(spark, data_dir).transactions.select(account_col).distinct()
    customers_df = accounts_df.filter(is_customer_account("account"))
    return customers_df.withColumn("number", normalize_account_number("account"))


@job
def customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged transactions whose sender and receiver accounts are both positive numbers."""
    return Snapshot(spark, data_dir).transactions.filter(is_between_customers())


@job
def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged transactions that count towards turnover."""
    return Snapshot(spark, data_dir).transactions.filter(is_valid())


@job
def metric_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four metric input columns from valid transactions."""
    valid_df = filter_valid_transactions(Snapshot(spark, data_dir).transactions)
    return valid_df.select(*DAY_AND_CURRENCY, "sender", "amount")


@job
def staged_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and timestamp range per staged day to help detect incomplete days."""
    timestamp_col = col("transaction_dt")
    by_day = Snapshot(spark, data_dir).transactions.groupBy(
        day_of(timestamp_col).alias("day")
    )
    return by_day.agg(
        count("*").alias("row_count"),
        F.min(timestamp_col).alias("first_dt"),
        F.max(timestamp_col).alias("last_dt"),
    )


@job
def base_country_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid transactions from the base country, which determine the base currency codes."""
    return filter_base_country(Snapshot(spark, data_dir).transactions)


@job
def base_currency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency codes treated as dollars, with their base country transaction counts."""
    base_country_df = base_country_transactions(spark, data_dir).dropna(
        subset="currency_code"
    )
    return base_country_df.groupBy("currency_code").agg(count("*").alias("row_count"))


@job
def base_currency_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid transactions with an ``is_base`` flag for base currency codes."""
    base_codes = find_base_codes(Snapshot(spark, data_dir).transactions)
    is_base_currency = is_base("currency_code", base_codes)
    return valid_transactions(spark, data_dir).withColumn("is_base", is_base_currency)


@job
def rates_touching_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged exchange rates with a base currency code on either side of the pair."""
    snapshot = Snapshot(spark, data_dir)
    return filter_rates_involving_base(
        snapshot.rates, find_base_codes(snapshot.transactions)
    )


@job
def applied_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rate for each valid transaction, matched by day and currency."""
    return read_converted(spark, data_dir).select(
        "operation_id", *DAY_AND_CURRENCY, "rate"
    )


@job
def foreign_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount, rate and dollar value of each valid foreign currency transaction."""
    foreign_df = read_converted(spark, data_dir).filter(~col("is_base"))
    return foreign_df.select(
        "operation_id", *DAY_AND_CURRENCY, "amount", "rate", "dollars"
    )


@job
def dollar_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid transaction's dollar contribution to net turnover."""
    return read_converted(spark, data_dir).select(
        "operation_id", *DAY_AND_CURRENCY, "dollars"
    )


@job
def dollar_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid transaction's dollar contribution to gross turnover."""
    return read_converted(spark, data_dir).select(
        "operation_id", *DAY_AND_CURRENCY, "size"
    )


@job
def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (day, currency) pairs that produce a mart row."""
    valid_df = filter_valid_transactions(Snapshot(spark, data_dir).transactions)
    return filter_dated_transactions(valid_df).select(*DAY_AND_CURRENCY).distinct()


@job
def net_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net amount, exchange rate and dollar value per day and currency."""
    snapshot = Snapshot(spark, data_dir)
    daily_df = aggregate_daily_with_rates(
        snapshot.transactions, snapshot.rates, amount=sum_money(col("amount"))
    )
    dollars = (col("amount") * col("rate")).alias("dollars")
    return daily_df.select(*DAY_AND_CURRENCY, "amount", "rate", dollars)


@job
def transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid transactions per day and currency, without deduplicating operations."""
    by_day = filter_dated_transactions(
        filter_valid_transactions(Snapshot(spark, data_dir).transactions)
    ).groupBy(*DAY_AND_CURRENCY)
    return by_day.agg(count("operation_id").alias("row_count"))


@job
def sender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid transactions and distinct raw sender values per day and currency."""
    activity_df = compute_daily_activity(Snapshot(spark, data_dir).transactions).dropna(
        subset="day"
    )
    return activity_df.select(*DAY_AND_CURRENCY, "row_count", "senders")


@job
def rows_per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded average number of valid transactions per sender by day and currency."""
    ratio = try_divide("row_count", "senders").alias("rows_per_sender")
    return sender_counts(spark, data_dir).select(*DAY_AND_CURRENCY, ratio)


@job
def rounded_rows_per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions per sender as stored in the mart, rounded half up to two decimals."""
    return global_metrics(spark, data_dir).select(
        *MART_KEYS, "avg_transactions_per_account"
    )


@job
def merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows that a MERGE of recomputed metrics would update, with new values."""
    return get_updated_rows(
        Snapshot(spark, data_dir).mart, global_metrics(spark, data_dir), MART_KEYS
    )


@job
def merge_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a MERGE of recomputed metrics would insert into the mart."""
    return get_inserted_rows(
        Snapshot(spark, data_dir).mart, global_metrics(spark, data_dir), MART_KEYS
    )


@job
def mart_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the refreshed mart without writing to it."""
    return upsert_rows(
        Snapshot(spark, data_dir).mart, global_metrics(spark, data_dir), MART_KEYS
    )
