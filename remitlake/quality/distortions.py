"""Measure the impact of rate join fan-out and sender ID variants on the mart's metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from remitlake.functions.money import coalesce_zero
from remitlake.functions.payments import normalize_account_number
from remitlake.jobs import job
from remitlake.plans.conversion import (
    get_base_codes_from_summary,
    filter_dated_transactions,
    filter_valid_transactions,
)
from remitlake.plans.metrics import (
    compute_daily_activity,
    mart_keys,
    convert_activity,
    convert_activity_per_quote,
)
from remitlake.schemas import MART_KEYS
from remitlake.sources.snapshot import Snapshot


def compare_rate_matching(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the mart rows that differ between using one daily rate and joining every quote.

    This shows how much the metrics change for users migrating from a plain SQL join.
    """
    activity = compute_daily_activity(transactions)
    base_codes = get_base_codes_from_summary(activity)
    columns = [*MART_KEYS, "amount_total", "cnt_transactions"]
    single_rate = convert_activity(activity, rates, base_codes).select(*columns)
    per_quote = convert_activity_per_quote(activity, rates, base_codes).select(*columns)
    return (
        single_rate.join(
            per_quote.toDF(*MART_KEYS, "per_quote_total", "per_quote_count"),
            [*MART_KEYS],
        )
        .filter(col("per_quote_count") > col("cnt_transactions"))
        .withColumn(
            "overstated_by",
            coalesce_zero("per_quote_total") - coalesce_zero("amount_total"),
        )
    )


def count_sender_id_variants(transactions: DataFrame) -> DataFrame:
    """Count distinct sender IDs per day and currency, both raw (as in the mart) and normalized."""
    raw_senders = (
        filter_dated_transactions(filter_valid_transactions(transactions))
        .select(*mart_keys(), "sender")
        .distinct()
    )
    raw_count = count("*")
    normalized_count = count_distinct(normalize_account_number("sender"))
    return raw_senders.groupBy(*MART_KEYS).agg(
        raw_count.alias("sender_texts"),
        normalized_count.alias("sender_numbers"),
        (raw_count - normalized_count).alias("overcount"),
    )


@job
def rate_fanout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days and currencies whose metrics rate join fan-out would overstate."""
    snapshot = Snapshot(spark, data_dir)
    return compare_rate_matching(snapshot.transactions, snapshot.rates)


@job
def sender_spelling_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mart's daily sender overcount caused by inconsistent account number formats."""
    return count_sender_id_variants(Snapshot(spark, data_dir).transactions)
