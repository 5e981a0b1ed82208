"""Transaction filtering and currency conversion to dollars.

The data does not identify the dollar's currency code, so every currency used by a valid transaction
in the base country is a *base code*, and its amounts are treated as dollars. Other amounts are
multiplied by the same-day exchange rate to a base code. If there is no rate, the result is null,
never zero.

Rates are broadcast if they fit Spark's broadcast threshold. Otherwise both sides are shuffled by
day and currency, and hot keys are salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from remitlake.functions.money import sum_money
from remitlake.functions.payments import RECEIVER, SENDER, is_valid
from remitlake.functions.times import day_of
from remitlake.operators.frames import alias_columns, collect_distinct_if_small
from remitlake.operators.skew import lookup_join
from remitlake.sources.scratch import materialize
from remitlake.sources.snapshot import Snapshot

BASE_COUNTRY = "usa"
DAY_AND_CURRENCY = ["day", "currency_code"]

BaseCodes = list[str] | DataFrame


def filter_valid_transactions(transactions: DataFrame) -> DataFrame:
    """Return valid transactions, adding ``day`` and the aliases ``sender`` and ``receiver``."""
    return transactions.filter(is_valid()).withColumns(
        {
            "day": day_of("transaction_dt"),
            "sender": col(SENDER),
            "receiver": col(RECEIVER),
        }
    )


def filter_dated_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions with a non-null timestamp."""
    return transactions.filter(col("transaction_dt").isNotNull())


def filter_base_country(
    transactions: DataFrame, base_country: str = BASE_COUNTRY
) -> DataFrame:
    """Return valid transactions processed in the base country."""
    return transactions.filter((col("country") == base_country) & is_valid())


def find_base_codes(
    transactions: DataFrame, base_country: str = BASE_COUNTRY
) -> BaseCodes:
    """Return the base codes found in the transactions, including undated transactions."""
    return collect_distinct_if_small(
        filter_base_country(transactions, base_country).select("currency_code")
    )


def is_base(code_col: str, base_codes: BaseCodes) -> Column:
    """Return whether ``code_col`` holds a base code. Nulls evaluate to false."""
    return coalesce(col(code_col).isin(base_codes), lit(False))


def quotes(rates: DataFrame) -> DataFrame:
    """Add ``day`` to the staged rates and rename the multiplier column to ``rate``."""
    return rates.withColumn("day", day_of("date_update")).withColumnRenamed(
        "currency_code_div", "rate"
    )


def filter_quotes_to_base(rates: DataFrame, base_codes: BaseCodes) -> DataFrame:
    """Return the quotes whose target currency is a base code."""
    return quotes(rates).filter(is_base("currency_code_with", base_codes))


def filter_rates_involving_base(rates: DataFrame, base_codes: BaseCodes) -> DataFrame:
    """Return the staged rates whose source or target currency is a base code."""
    return rates.filter(
        is_base("currency_code", base_codes) | is_base("currency_code_with", base_codes)
    )


def get_daily_rates(rates: DataFrame, base_codes: BaseCodes) -> DataFrame:
    """Return the latest ``rate`` per day and currency; ties go to the highest target, then rate."""
    latest_quote = F.max(struct("date_update", "currency_code_with", "rate"))
    by_day = filter_quotes_to_base(rates, base_codes).groupBy(*DAY_AND_CURRENCY)
    return by_day.agg(latest_quote["rate"].alias("rate"))


def with_rate(rows: DataFrame, rates: DataFrame, base_codes: BaseCodes) -> DataFrame:
    """Add ``is_base`` and ``rate`` by joining on day and currency. The join never fans out."""
    return (
        lookup_join(rows, get_daily_rates(rates, base_codes), DAY_AND_CURRENCY, "left")
        .withColumn("is_base", is_base("currency_code", base_codes))
        .withColumn("rate", when(col("is_base"), 1.0).otherwise(col("rate")))
    )


def convert_to_dollars(
    transactions: DataFrame, rates: DataFrame, base_codes: BaseCodes | None = None
) -> DataFrame:
    """Return valid rows with ``is_base``, ``rate``, ``dollars`` and ``size`` (absolute dollars).

    This is the entry point for sender-level and row-level reports. Passing ``base_codes`` saves a
    pass over the transactions; coarser-grained reports save it with `aggregate_daily_with_rates`.
    """
    if base_codes is None:
        base_codes = find_base_codes(transactions)
    dollars = col("amount") * col("rate")
    enriched = with_rate(filter_valid_transactions(transactions), rates, base_codes)
    return enriched.withColumns({"dollars": dollars, "size": F.abs(dollars)})


def read_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot's transactions and rates and apply `convert_to_dollars`."""
    snapshot = Snapshot(spark, data_dir)
    return convert_to_dollars(snapshot.transactions, snapshot.rates)


def summarize_days(
    rows: DataFrame,
    /,
    by: Sequence[Column | str] = (),
    base_country: str = BASE_COUNTRY,
    **measures: Column,
) -> DataFrame:
    """Materialize aggregates of `filter_valid_transactions` output by day, currency and ``by``.

    Undated rows are included. The rate is constant per day and currency, so reports at that grain
    aggregate first and convert the totals. The summary also flags groups with base country rows, so
    one pass yields both the totals and, via `get_base_codes_from_summary`, the base codes.
    """
    in_base_country = bool_or(col("country") == base_country).alias("in_base_country")
    return materialize(
        rows.groupBy(*DAY_AND_CURRENCY, *by).agg(
            in_base_country, *alias_columns(measures)
        )
    )


def get_base_codes_from_summary(summary: DataFrame) -> BaseCodes:
    """Extract the base codes from the output of `summarize_days`."""
    return collect_distinct_if_small(
        summary.filter("in_base_country").select("currency_code")
    )


def aggregate_daily_with_rates(
    transactions: DataFrame,
    rates: DataFrame,
    by: Sequence[Column | str] = (),
    **measures: Column,
) -> DataFrame:
    """Aggregate valid, dated transactions by day, currency and ``by``, and add ``rate``."""
    summary = summarize_days(filter_valid_transactions(transactions), by, **measures)
    return with_rate(
        summary.dropna(subset="day"), rates, get_base_codes_from_summary(summary)
    )


def compute_daily_gross(
    transactions: DataFrame, rates: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute ``row_count`` and ``gross`` using `aggregate_daily_with_rates`.

    ``gross`` is the sum of absolute dollar amounts, or null if there are none.
    """
    measures = {"row_count": count("*"), "local": sum_money(F.abs("amount"))}
    daily = aggregate_daily_with_rates(transactions, rates, by, **measures)
    return daily.withColumn("gross", col("local") * F.abs("rate"))
