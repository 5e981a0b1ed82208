"""Merge staging, the delivered files and the live feed into one ledger and compute its metrics.

Each source is incomplete and contains duplicates. The ledger holds every status report exactly
once, so its metrics are complete and show how much turnover is missing from staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from remitlake.functions.money import rounded_ratio, sum_money
from remitlake.functions.times import day_of
from remitlake.jobs import job
from remitlake.operators.conform import (
    validate_lines,
    validate_messages,
    is_accepted_line,
)
from remitlake.operators.frames import alias_columns, union_all
from remitlake.plans.conversion import aggregate_daily_with_rates
from remitlake.plans.ingest import quarantine_lines
from remitlake.plans.metrics import mart_keys
from remitlake.schemas import CURRENCIES, TRANSACTIONS
from remitlake.sources.scratch import materialize, temporary_scope
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import write_table
from remitlake.sources.warehouse import Warehouse

_REPORT_KEYS = ("operation_id", "status", "transaction_dt")
_SOURCE_PRIORITY = {"in_staging": 3, "in_files": 2, "in_feed": 1}


def merge_reports(staging: DataFrame, files: DataFrame, feed: DataFrame) -> DataFrame:
    """Deduplicate reports by operation, status and timestamp, with a presence flag per source.

    Values come from the highest-priority source. Ties are broken by taking the greatest row.
    """
    tagged = union_all(
        df.select(*TRANSACTIONS.columns, lit(priority).alias("trust"))
        for df, priority in zip(
            (staging, files, feed), _SOURCE_PRIORITY.values(), strict=True
        )
    )
    source_flags = {
        name: bool_or(col("trust") == priority)
        for name, priority in _SOURCE_PRIORITY.items()
    }
    preferred_row = F.max(struct("trust", *TRANSACTIONS.columns)).alias("best")
    merged = tagged.groupBy(*_REPORT_KEYS).agg(
        preferred_row, *alias_columns(source_flags)
    )
    return merged.select("best.*", *source_flags).drop("trust")


def get_latest_rates(staged: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return each day's quotes from the latest delivery covering it, falling back to staging."""
    latest_delivery = F.max("delivery_date").over(
        Window.partitionBy(day_of("date_update"))
    )
    versions = union_all(
        [staged, delivered.select(*CURRENCIES.columns, "delivery_date")]
    )
    flagged = versions.withColumn(
        "is_last", col("delivery_date").eqNullSafe(latest_delivery)
    )
    return flagged.filter("is_last").select(*CURRENCIES.columns)


def compute_ledger_metrics(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the mart metrics, report counts per source and USD turnover missing from staging."""
    amount, rate = col("amount"), col("rate")
    daily = aggregate_daily_with_rates(
        ledger,
        rates,
        amount=sum_money(amount),
        unstaged=sum_money(when(~col("in_staging"), amount)),
        reports=count("*"),
        senders=count_distinct("sender"),
        **{name: count_if(name) for name in _SOURCE_PRIORITY},
    )
    return daily.select(
        *mart_keys(),
        (amount * rate).alias("amount_total"),
        col("reports").alias("cnt_transactions"),
        rounded_ratio(col("reports"), col("senders")).alias(
            "avg_transactions_per_account"
        ),
        col("senders").alias("cnt_accounts_make_transactions"),
        *_SOURCE_PRIORITY,
        (col("unstaged") * rate).alias("unstaged_total"),
    )


def rebuild_ledger(warehouse: Warehouse, snapshot: Snapshot) -> DataFrame:
    """Overwrite ``ledger/reports`` and ``ledger/metrics``, quarantining rejected records."""
    with temporary_scope():
        delivered = {}
        for dataset, target in warehouse.targets.items():
            lines = materialize(validate_lines(snapshot.lines(dataset), target.spec))
            quarantine_lines(target, lines, col("delivery_date"))
            delivered[dataset] = lines.filter(is_accepted_line())
        messages = materialize(validate_messages(snapshot.messages, TRANSACTIONS))
        warehouse.rejected_messages.append(
            messages.filter(isnotnull("reason")), "ledger"
        )

        feed = messages.filter(isnull("reason"))
        ledger_dir = warehouse.root / "ledger"
        reports = merge_reports(snapshot.transactions, delivered["transactions"], feed)
        rates = materialize(get_latest_rates(snapshot.rates, delivered["rates"]))
        metrics = compute_ledger_metrics(
            write_table(reports, ledger_dir / "reports"), rates
        )
        return write_table(metrics, ledger_dir / "metrics")


@job
def all_sources_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging, files and feed into one ledger, and write its complete daily metrics."""
    return rebuild_ledger(Warehouse.in_scratch(spark), Snapshot(spark, data_dir))
