"""Predict the risk that an operation is blocked, using only its first transaction record."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    datediff,
    greatest,
    hour,
    least,
    lit,
    log1p,
    rint,
    struct,
)

from remitlake.functions.money import coalesce_zero
from remitlake.functions.payments import BLOCKED, DONE, is_between_customers
from remitlake.functions.text import finite
from remitlake.functions.times import day_of
from remitlake.jobs import job
from remitlake.models.classifier import RiskModel, report_metrics
from remitlake.plans.conversion import filter_dated_transactions
from remitlake.sources.filesystem import Location
from remitlake.sources.scratch import materialize, scratch_folder
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import write_table

HELD_OUT_DAYS = 28
_FEATURES = [
    "country",
    "transaction_type",
    "hour",
    "between_customers",
    "relative_size",
]
_MAX_RELATIVE_SIZE = 4


def get_labeled_operations(transactions: DataFrame) -> DataFrame:
    """Return the first record of each done or blocked operation, labeled with ``was_blocked``.

    ``age_days`` is the number of days from that record to the latest date in the table.
    """
    dated_transactions = filter_dated_transactions(transactions)
    record = struct(
        "transaction_dt",
        "currency_code",
        "country",
        "transaction_type",
        log1p(F.abs(finite(col("amount")))).alias("log_amount"),
        is_between_customers().alias("between_customers"),
    )
    last_day = dated_transactions.agg(F.max(day_of("transaction_dt"))).scalar()
    return (
        dated_transactions.groupBy("operation_id")
        .agg(
            F.min(record).alias("first"),
            bool_or(col("status") == BLOCKED).alias("was_blocked"),
            bool_or(col("status") == DONE).alias("was_done"),
        )
        .filter(col("was_blocked") | col("was_done"))
        .select("operation_id", "was_blocked", "first.*")
        .withColumn("age_days", datediff(last_day, day_of("transaction_dt")))
    )


@dataclass(frozen=True)
class BlockingModel:
    """A risk model and the per-currency mean log amounts used to normalize operation amounts."""

    usual_amounts: DataFrame
    risk: RiskModel

    @classmethod
    def train(cls, operations: DataFrame) -> BlockingModel:
        by_currency = operations.groupBy("currency_code")
        mean_log_amounts = materialize(
            by_currency.agg(avg("log_amount").alias("usual_log_amount"))
        )
        return cls(
            mean_log_amounts,
            RiskModel.train(
                _build_features(operations, mean_log_amounts), _FEATURES, "was_blocked"
            ),
        )

    @classmethod
    def load(cls, model_dir: Location) -> BlockingModel:
        return cls(
            model_dir.spark.read.parquet((model_dir / "usual_amounts").uri),
            RiskModel.load(model_dir),
        )

    def save(self, model_dir: Location) -> None:
        write_table(self.usual_amounts, model_dir / "usual_amounts")
        self.risk.save(model_dir)

    def score(self, operations: DataFrame) -> DataFrame:
        """Add a ``risk`` column to operations with the schema of `get_labeled_operations`."""
        scored = self.risk.score(_build_features(operations, self.usual_amounts))
        return scored.select(*operations.columns, "risk")


def _build_features(operations: DataFrame, mean_log_amounts: DataFrame) -> DataFrame:
    log_ratio = coalesce_zero(col("log_amount") - col("usual_log_amount"))
    clamped = greatest(
        least(log_ratio, lit(_MAX_RELATIVE_SIZE)), lit(-_MAX_RELATIVE_SIZE)
    )
    return operations.join(mean_log_amounts, "currency_code", "left").withColumns(
        {
            "hour": hour("transaction_dt").cast("string"),
            "relative_size": rint(clamped * 4) / 4,
        }
    )


def train_and_test(transactions: DataFrame, model_dir: Location) -> DataFrame:
    """Train on older operations, save the model, then reload it to score the holdout period."""
    operations = materialize(get_labeled_operations(transactions))
    is_holdout = col("age_days") < HELD_OUT_DAYS
    BlockingModel.train(operations.filter(~is_holdout)).save(model_dir)
    scored = BlockingModel.load(model_dir).score(operations.filter(is_holdout))
    scored = materialize(scored.select("operation_id", "was_blocked", "risk"))
    report_metrics(scored, "was_blocked", model_dir)
    return scored


@job
def blocked_operation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the blocking risk model and score operations from the last four weeks."""
    model_dir = scratch_folder(spark, "blocked_operation_model")
    return train_and_test(Snapshot(spark, data_dir).transactions, model_dir)
