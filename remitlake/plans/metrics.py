"""Daily metrics per currency: turnover, transactions, senders and transactions per sender."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    when,
)

from remitlake.functions.money import coalesce_zero, rounded_ratio, sum_money
from remitlake.functions.times import day_literal
from remitlake.jobs import job
from remitlake.plans.conversion import (
    BASE_COUNTRY,
    DAY_AND_CURRENCY,
    BaseCodes,
    get_base_codes_from_summary,
    is_base,
    quotes,
    aggregate_daily_with_rates,
    read_converted,
    summarize_days,
    filter_rates_involving_base,
    filter_valid_transactions,
    with_rate,
)
from remitlake.schemas import TRANSACTIONS
from remitlake.sources.scratch import scratch_folder
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import write_table

EURO = "978"
# 2**14 HyperLogLog registers give a standard error under 1% in at most 16 KB per day and currency.
_SENDER_SKETCH_BITS = 14


def mart_keys() -> list[Column]:
    """Return the day and currency columns aliased to the mart's key names."""
    return [
        col("day").alias("date_update"),
        col("currency_code").alias("currency_from"),
    ]


def compute_daily_activity(
    transactions: DataFrame,
    base_country: str = BASE_COUNTRY,
    approximate: bool = False,
    days: tuple[date, date] | None = None,
) -> DataFrame:
    """Aggregate the rate-independent metrics: ``amount``, ``row_count`` and ``senders``.

    The exact distinct count shuffles each sender once per day, currency and task. The shuffle key
    includes the sender, so neither a hot currency nor a hot sender causes partition skew. The
    ``approximate`` count shuffles only a sketch per day and currency. Rows outside the inclusive
    ``days`` range still contribute base codes, but are aggregated with a null day and sender.
    """
    valid_df = filter_valid_transactions(transactions)
    if days is not None:
        in_range = col("day").between(*map(day_literal, days))
        valid_df = valid_df.withColumns(
            {name: when(in_range, col(name)) for name in ("day", "sender")}
        )
    sender_count = count_distinct("sender")
    if approximate:
        estimate = hll_sketch_estimate(hll_sketch_agg("sender", _SENDER_SKETCH_BITS))
        sender_count = least(estimate, count("*"))
    return summarize_days(
        valid_df,
        base_country=base_country,
        amount=sum_money(col("amount")),
        row_count=count("*"),
        senders=sender_count,
    )


def convert_activity(
    activity: DataFrame, rates: DataFrame, base_codes: BaseCodes | None = None
) -> DataFrame:
    """Convert `compute_daily_activity` output to mart rows, using one rate per day and currency."""
    if base_codes is None:
        base_codes = get_base_codes_from_summary(activity)
    activity_with_rate = with_rate(activity, rates, base_codes)
    return _as_mart_rows(
        activity_with_rate, col("amount") * col("rate"), col("row_count")
    )


def convert_activity_per_quote(
    activity: DataFrame, rates: DataFrame, base_codes: BaseCodes | None = None
) -> DataFrame:
    """Build mart rows that reproduce the fan-out of a plain join of transactions to rates.

    That join repeats a transaction for every same-day quote from its currency that involves a base
    code, inflating sums and counts. Use this to reconcile with metrics produced that way. No rows
    are actually duplicated: totals are scaled by the quote count and the sum of the rates.
    """
    if base_codes is None:
        base_codes = get_base_codes_from_summary(activity)
    quote_stats = (
        quotes(filter_rates_involving_base(rates, base_codes))
        .groupBy(*DAY_AND_CURRENCY)
        .agg(count("*").alias("quotes"), F.sum("rate").alias("rate_sum"))
    )
    fanout = coalesce("quotes", lit(1))
    factor = when(is_base("currency_code", base_codes), fanout).otherwise(
        col("rate_sum")
    )
    joined = activity.join(quote_stats, DAY_AND_CURRENCY, "left")
    return _as_mart_rows(joined, col("amount") * factor, col("row_count") * fanout)


def _as_mart_rows(
    activity: DataFrame, amount_total: Column, transaction_count: Column
) -> DataFrame:
    return activity.dropna(subset="day").select(
        *mart_keys(),
        amount_total.alias("amount_total"),
        transaction_count.alias("cnt_transactions"),
        rounded_ratio(transaction_count, col("senders")).alias(
            "avg_transactions_per_account"
        ),
        col("senders").alias("cnt_accounts_make_transactions"),
    )


def compute_daily_metrics(
    transactions: DataFrame,
    rates: DataFrame,
    base_codes: BaseCodes | None = None,
    base_country: str = BASE_COUNTRY,
) -> DataFrame:
    """Aggregate valid transactions into one mart row per day and currency, in a single pass."""
    return convert_activity(
        compute_daily_activity(transactions, base_country), rates, base_codes
    )


def compute_gross_and_net(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute net, gross and negative USD turnover per day and currency."""
    amount, rate = col("amount"), col("rate")
    daily = aggregate_daily_with_rates(
        transactions,
        rates,
        net=sum_money(amount),
        gross=sum_money(F.abs(amount)),
        below_zero=coalesce_zero(sum_money(when(amount < 0, amount))),
        above_zero=coalesce_zero(sum_money(when(amount > 0, amount))),
        cnt_transactions=count("*"),
        cnt_negative=count_if(amount < 0),
    )
    negative_amount = when(rate < 0, col("above_zero")).otherwise(col("below_zero"))
    return daily.select(
        *mart_keys(),
        (col("net") * rate).alias("amount_total"),
        (col("gross") * F.abs(rate)).alias("amount_gross"),
        when(col("net").isNotNull(), negative_amount * rate).alias("amount_negative"),
        "cnt_transactions",
        "cnt_negative",
    )


@job
def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily USD turnover, transactions, senders and transactions per sender by currency."""
    snapshot = Snapshot(spark, data_dir)
    return compute_daily_metrics(snapshot.transactions, snapshot.rates)


@job
def global_metrics_all_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics, counting each transaction once per matching quote."""
    snapshot = Snapshot(spark, data_dir)
    return convert_activity_per_quote(
        compute_daily_activity(snapshot.transactions), snapshot.rates
    )


@job
def approx_global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics with approximate sender counts, for days too large to count exactly."""
    snapshot = Snapshot(spark, data_dir)
    return convert_activity(
        compute_daily_activity(snapshot.transactions, approximate=True), snapshot.rates
    )


@job
def metrics_in_reporting_currency(
    spark: SparkSession, data_dir: str, reporting_code: str = EURO
) -> DataFrame:
    """Compute daily metrics in the given reporting currency instead of USD."""
    snapshot = Snapshot(spark, data_dir)
    return compute_daily_metrics(
        snapshot.transactions, snapshot.rates, base_codes=[reporting_code]
    )


@job
def gross_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gross and net turnover per day and currency to show the impact of refunds."""
    snapshot = Snapshot(spark, data_dir)
    return compute_gross_and_net(snapshot.transactions, snapshot.rates)


@job
def converted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart's row-level detail: every valid transaction with its rate and USD amount."""
    detail = read_converted(spark, data_dir).select(
        *TRANSACTIONS.columns, "is_base", "rate", col("dollars").alias("amount_usd")
    )
    return write_table(detail, scratch_folder(spark, "converted_transactions"))
