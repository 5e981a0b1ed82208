"""Account activity summaries, account statements and turnover by country corridor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from remitlake.functions.money import coalesce_zero, to_units, units_to_cents
from remitlake.functions.times import epoch_micros, month_of
from remitlake.jobs import job
from remitlake.operators.ordered import (
    OrderedGroups,
    apply_to_ordered_groups,
    running_sum,
)
from remitlake.operators.skew import lookup_join
from remitlake.plans.conversion import (
    filter_dated_transactions,
    read_converted,
    filter_valid_transactions,
)
from remitlake.sources.scratch import materialize, scratch_folder
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import write_table

_LEDGER_KEYS = ["account", "currency_code"]


def explode_account_roles(valid_transactions: DataFrame) -> DataFrame:
    """Explode into sender and receiver rows with ``account``, ``counterparty``, ``is_sender``."""

    def build_role_struct(account_col: str, counterparty_col: str) -> Column:
        return struct(
            col(account_col).alias("account"),
            col(counterparty_col).alias("counterparty"),
            lit(account_col == "sender").alias("is_sender"),
        )

    roles = array(
        build_role_struct("sender", "receiver"), build_role_struct("receiver", "sender")
    )
    return valid_transactions.select("*", inline(roles))


def summarize_accounts(converted: DataFrame) -> DataFrame:
    """Aggregate activity per account. Self-transfers count as both sent and received."""
    is_sender = col("is_sender")
    size = col("size")
    return (
        explode_account_roles(converted)
        .groupBy("account")
        .agg(
            count_if(is_sender).alias("sent_rows"),
            count_if(~is_sender).alias("received_rows"),
            coalesce_zero(F.sum(when(is_sender, size))).alias("sent_gross"),
            coalesce_zero(F.sum(when(~is_sender, size))).alias("received_gross"),
            count_distinct(nullif("counterparty", "account")).alias("counterparties"),
            F.min("transaction_dt").alias("first_dt"),
            F.max("transaction_dt").alias("last_dt"),
        )
    )


def build_account_statements(transactions: DataFrame) -> DataFrame:
    """Compute the net flow at each timestamp and its running total, per account and currency."""
    entries = explode_account_roles(
        filter_dated_transactions(filter_valid_transactions(transactions)).filter(
            isnotnull("amount") & isnotnull("currency_code")
        )
    )
    return apply_to_ordered_groups(
        entries, _LEDGER_KEYS, epoch_micros("transaction_dt"), _compute_running_totals
    )


def _compute_running_totals(ledgers: OrderedGroups) -> DataFrame:
    units = to_units(col("amount"))
    net_flows = ledgers.group_by("transaction_dt").agg(
        count("*").alias("entries"),
        F.sum(when(col("is_sender"), -units).otherwise(units)).alias("movement"),
    )
    amount_cols = [
        units_to_cents(col(name)).alias(name) for name in ("movement", "running_flow")
    ]
    running_totals = ledgers.scan(net_flows, running_flow=running_sum(col("movement")))
    return running_totals.select(
        *_LEDGER_KEYS, "transaction_dt", "entries", *amount_cols
    )


def infer_home_countries(valid_transactions: DataFrame) -> DataFrame:
    """Return each sender's most frequent country as ``home``, breaking ties alphabetically."""
    return (
        valid_transactions.dropna(subset="country")
        .groupBy("sender", "country")
        .count()
        .groupBy("sender")
        .agg(F.min(struct(-col("count"), "country"))["country"].alias("home"))
    )


def aggregate_corridor_turnover(converted: DataFrame) -> DataFrame:
    """Aggregate monthly turnover by processing country and the receiver's home country."""
    home_countries = materialize(
        infer_home_countries(converted).toDF("receiver", "country_to")
    )
    transfers = filter_dated_transactions(converted).select(
        month_of("day").alias("month"), "country", "sender", "receiver", "size"
    )
    return (
        lookup_join(transfers, home_countries, ["receiver"], "left")
        .groupBy("month", col("country").alias("country_from"), "country_to")
        .agg(
            count("*").alias("row_count"),
            count_distinct("sender").alias("senders"),
            F.sum("size").alias("gross"),
        )
    )


@job
def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of sent and received transfers for each customer account."""
    accounts = summarize_accounts(read_converted(spark, data_dir))
    return write_table(accounts, scratch_folder(spark, "account_summary"))


@job
def account_running_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build account statements with the running net flow in each currency."""
    return build_account_statements(Snapshot(spark, data_dir).transactions)


@job
def country_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly turnover for domestic and cross-border corridors."""
    return aggregate_corridor_turnover(read_converted(spark, data_dir))
