"""Predict sender churn, defined as no transactions in the next four weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, log1p, rint, when

from remitlake.jobs import job
from remitlake.models.classifier import RiskModel, report_metrics
from remitlake.plans.conversion import (
    filter_dated_transactions,
    filter_valid_transactions,
)
from remitlake.sources.filesystem import Location
from remitlake.sources.scratch import materialize, scratch_folder
from remitlake.sources.snapshot import Snapshot

PERIOD_DAYS = 28
FEATURES = ["idle", "tenure", "active_days", "active_last_period", "active_last_week"]


def aggregate_sender_days(transactions: DataFrame) -> DataFrame:
    """Count valid ``rows`` per sender and day, with ``age`` in days before the last valid day."""
    by_day = filter_dated_transactions(filter_valid_transactions(transactions)).groupBy(
        "sender", "day"
    )
    sender_days = materialize(by_day.agg(F.count("*").alias("rows")))
    return sender_days.withColumn(
        "age", datediff(sender_days.agg(F.max("day")).scalar(), "day")
    )


def build_sender_features(sender_days: DataFrame, days_ago: int = 0) -> DataFrame:
    """Build point-in-time features per sender from the output of `aggregate_sender_days`.

    The cutoff is ``days_ago`` days before the last day, and features use no data after it.
    ``churned`` marks senders with no activity in the following period; the label is valid only
    if the data covers that whole period.
    """
    age = col("age") - days_ago
    pre_cutoff_age = when(age >= 0, age)

    def quantize_log(count: Column) -> Column:
        return rint(log1p(count) * 8) / 8

    return (
        sender_days.groupBy("sender")
        .agg(
            F.sum(when(age >= 0, col("rows"))).alias("prior_rows"),
            (count_if(age.between(-PERIOD_DAYS, -1)) == 0).alias("churned"),
            quantize_log(F.min(pre_cutoff_age)).alias("idle"),
            quantize_log(F.max(pre_cutoff_age)).alias("tenure"),
            quantize_log(F.count(pre_cutoff_age)).alias("active_days"),
            quantize_log(count_if(pre_cutoff_age < PERIOD_DAYS)).alias(
                "active_last_period"
            ),
            quantize_log(count_if(pre_cutoff_age < 7)).alias("active_last_week"),
        )
        .dropna(subset="prior_rows")
    )


def train_and_test(transactions: DataFrame, model_dir: Location) -> DataFrame:
    """Train on the second-to-last period, save the model, and evaluate it on the last period."""
    sender_days = aggregate_sender_days(transactions)
    RiskModel.train(
        build_sender_features(sender_days, 2 * PERIOD_DAYS), FEATURES, "churned"
    ).save(model_dir)
    scored = RiskModel.load(model_dir).score(
        build_sender_features(sender_days, PERIOD_DAYS)
    )
    scored = materialize(scored.select("sender", "prior_rows", "churned", "risk"))
    report_metrics(scored, "churned", model_dir)
    return scored


@job
def sender_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sender churn model and evaluate it on the last four weeks."""
    model_dir = scratch_folder(spark, "sender_churn_model")
    return train_and_test(Snapshot(spark, data_dir).transactions, model_dir)
