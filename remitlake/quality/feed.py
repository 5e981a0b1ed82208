"""Live feed latency and reconciliation against staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from remitlake.functions.times import day_of, seconds_between
from remitlake.jobs import job
from remitlake.operators.conform import validate_messages
from remitlake.operators.frames import union_all
from remitlake.operators.quantiles import exact_quantiles
from remitlake.schemas import TRANSACTIONS
from remitlake.sources.scratch import materialize
from remitlake.sources.snapshot import Snapshot

_DELAY_PERCENTILES = {
    "median_seconds": 50,
    "p95_seconds": 95,
    "p99_seconds": 99,
    "max_seconds": 100,
}


def _filter_accepted_messages(messages: DataFrame) -> DataFrame:
    return validate_messages(messages, TRANSACTIONS).filter(isnull("reason"))


def measure_delays(messages: DataFrame) -> DataFrame:
    """Compute exact quantiles of the seconds from event time to receipt, per day and country.

    They show how long to wait for late data before closing a day, and which country's service lags.
    """
    delay = seconds_between("transaction_dt", "received_at").alias("delay")
    delays = _filter_accepted_messages(messages).select(
        day_of("transaction_dt").alias("day"), "country", delay
    )
    return exact_quantiles(
        materialize(delays), ["day", "country"], "delay", _DELAY_PERCENTILES
    )


def reconcile_feed(messages: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find status reports whose row counts differ between the feed and staging.

    Only the overlapping period is compared: from the feed's first report to staging's last.
    """
    report_keys = ["operation_id", "status", "transaction_dt"]
    feed = materialize(_filter_accepted_messages(messages).select(*report_keys))
    in_period = col("transaction_dt").between(
        feed.agg(F.min("transaction_dt")).scalar(),
        transactions.agg(F.max("transaction_dt")).scalar(),
    )
    mismatch_type = (
        when(col("staged_rows") == 0, "not_staged")
        .when(col("topic_rows") == 0, "not_in_topic")
        .otherwise("count_differs")
    )
    return (
        union_all(
            [feed.withColumn("from_feed", lit(True)), transactions.select(*report_keys)]
        )
        .filter(in_period)
        .groupBy(*report_keys)
        .agg(
            count("from_feed").alias("topic_rows"),
            count_if(isnull("from_feed")).alias("staged_rows"),
        )
        .filter(col("topic_rows") != col("staged_rows"))
        .withColumn("finding", mismatch_type)
    )


@job
def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live feed latency per day and country."""
    return measure_delays(Snapshot(spark, data_dir).messages)


@job
def topic_staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live feed with the staging table and return mismatched status reports."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile_feed(snapshot.messages, snapshot.transactions)
