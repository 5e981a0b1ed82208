"""Detection of duplicate payments and refunds, both of which distort turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, struct

from remitlake.functions.payments import RECEIVER, SENDER
from remitlake.functions.times import day_of, epoch_micros, seconds_between
from remitlake.jobs import job
from remitlake.operators.asof import look_back
from remitlake.operators.ordered import (
    OrderedGroups,
    apply_to_ordered_groups,
    running_max,
)
from remitlake.operators.skew import lookup_join
from remitlake.plans.conversion import (
    filter_dated_transactions,
    filter_valid_transactions,
)
from remitlake.sources.scratch import materialize
from remitlake.sources.snapshot import Snapshot

_PAYMENT_MATCH_KEYS = [SENDER, RECEIVER, "currency_code", "amount"]


def find_duplicate_payments(
    transactions: DataFrame, within_seconds: float = 60
) -> DataFrame:
    """Find operations that closely follow another with the same accounts, currency and amount."""
    payments = filter_dated_transactions(
        filter_valid_transactions(transactions)
    ).filter(isnotnull("currency_code") & (col("amount") > 0))
    gaps = apply_to_ordered_groups(
        payments,
        _PAYMENT_MATCH_KEYS,
        epoch_micros("transaction_dt"),
        _with_previous_payment,
    )
    return gaps.filter(col("gap_seconds") <= within_seconds)


def _with_previous_payment(payment_groups: OrderedGroups) -> DataFrame:
    operations = payment_groups.group_by("operation_id").agg(
        F.min("transaction_dt").alias("transaction_dt")
    )
    previous = running_max(
        struct("transaction_dt", "operation_id"), include_current=False
    )
    return payment_groups.scan(
        operations, ties=["operation_id"], previous=previous
    ).select(
        "operation_id",
        *_PAYMENT_MATCH_KEYS,
        "transaction_dt",
        col("previous.operation_id").alias("previous_id"),
        seconds_between("previous.transaction_dt", "transaction_dt").alias(
            "gap_seconds"
        ),
    )


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Match each refund to the latest payment of the opposite amount at or before its timestamp.

    Refunds (negative amounts) are rare, so payments are pre-filtered with a semi join on the
    refund keys before the as-of join.
    """
    amount = col("amount")
    event_time = col("transaction_dt")
    join_keys = [SENDER, RECEIVER, "currency_code", "size"]
    valid_transactions = filter_dated_transactions(
        filter_valid_transactions(transactions)
    ).select(
        "operation_id", *_PAYMENT_MATCH_KEYS, event_time, F.abs(amount).alias("size")
    )
    refunds = materialize(valid_transactions.filter(amount < 0))
    matchable_refunds = refunds.select(*join_keys, event_time).dropna(
        subset="currency_code"
    )
    refund_keys = materialize(matchable_refunds.select(*join_keys).distinct())
    payments = materialize(
        lookup_join(
            valid_transactions.filter(amount > 0), refund_keys, join_keys, "left_semi"
        )
        .groupBy(*join_keys, event_time)
        .agg(
            struct(event_time.alias("time"), F.min("operation_id").alias("id")).alias(
                "payment"
            )
        )
    )
    matches = materialize(
        look_back(
            matchable_refunds, payments, join_keys, "transaction_dt", inclusive=True
        )
    )
    return lookup_join(refunds, matches, [*join_keys, "transaction_dt"], "left").select(
        "operation_id",
        *_PAYMENT_MATCH_KEYS,
        event_time,
        col("payment.id").alias("payment_id"),
        col("payment.time").alias("payment_dt"),
        datediff(day_of(event_time), day_of("payment.time")).alias("days_after"),
    )


@job
def double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed payments duplicated within a minute under a different operation id."""
    return find_duplicate_payments(Snapshot(spark, data_dir).transactions)


@job
def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the original payment that it reverses."""
    return match_refunds(Snapshot(spark, data_dir).transactions)
