"""Data quality reports for the staging tables: freshness, column profiles and mart exclusions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)

from remitlake.functions.money import coalesce_zero, sum_money
from remitlake.functions.payments import RECEIVER, SENDER, is_customer_account, is_done
from remitlake.functions.times import day_of, format_seconds, seconds_between
from remitlake.jobs import job
from remitlake.operators.frames import union_all
from remitlake.plans.conversion import (
    DAY_AND_CURRENCY,
    get_base_codes_from_summary,
    summarize_days,
    with_rate,
)
from remitlake.schemas import CURRENCIES, TEXT, TRANSACTIONS
from remitlake.sources.scratch import materialize
from remitlake.sources.snapshot import Snapshot


def measure_freshness(
    df: DataFrame, table_name: str, source_column: str, time_column: str
) -> DataFrame:
    """Return each source's row count, latest timestamp and lag behind the table's high-water mark.

    A lagging source loses rows, because the next load skips everything up to the high-water mark.
    """
    by_source = df.groupBy(col(source_column).alias("source"))
    source_stats = materialize(
        by_source.agg(
            F.count("*").alias("row_count"), F.max(time_column).alias("source_mark")
        )
    )
    return source_stats.withColumn(
        "table_mark", source_stats.agg(F.max("source_mark")).scalar()
    ).select(
        lit(table_name).alias("table_name"),
        "*",
        format_seconds("source_mark").alias("mark_text"),
        seconds_between("source_mark", "table_mark").alias("lag_seconds"),
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's null count, exact distinct count, top value frequency and string stats.

    Unpivots the table and counts value frequencies in a single pass. The unpivoted rows have one
    value column per data type, so values are compared in their native type rather than as strings.
    """
    dtypes = dict.fromkeys([TEXT, *(field.dataType for field in df.schema)])
    value_columns = {dtype: f"slot_{index}" for index, dtype in enumerate(dtypes)}

    def build_unpivot_struct(name: str) -> Column:
        column_type = df.schema[name].dataType
        values = [
            (df[name] if t == column_type else lit(None).cast(t)).alias(
                value_columns[t]
            )
            for t in value_columns
        ]
        return struct(lit(name).alias("column_name"), *values)

    unpivoted_df = df.select(inline(array(*map(build_unpivot_struct, df.columns))))
    value_counts = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    # Ensures one output row per column even when the table is empty.
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )

    count = col("count")
    text = col(value_columns[TEXT])
    has_value = greatest(
        lit(False), *[col(name).isNotNull() for name in value_columns.values()]
    )
    is_text = col("column_name").isin([f.name for f in df.schema if f.dataType == TEXT])

    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, count)))

    return (
        union_all([value_counts, column_names_df])
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            coalesce_zero(F.sum(count)).alias("row_count"),
            count_rows_where(~has_value).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            coalesce_zero(F.max(when(has_value, count))).alias("top_count"),
            when(is_text, count_rows_where(text == "")).alias("empty_count"),
            when(is_text, count_rows_where(text != trim(text))).alias("padded_count"),
            F.max(length(text)).alias("max_length"),
        )
    )


def explain_exclusions(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Count all rows by day, currency and outcome: converted, or the first exclusion reason."""

    def violates(rule: Column) -> Column:
        return ~rule.eqNullSafe(True)

    invalid_reason = (
        when(violates(is_done()), "not_done")
        .when(violates(is_customer_account(SENDER)), "bad_sender")
        .when(violates(is_customer_account(RECEIVER)), "bad_receiver")
    )
    derived_columns = {
        "day": day_of("transaction_dt"),
        "invalid": invalid_reason,
        "has_amount": col("amount").isNotNull(),
    }
    summary = summarize_days(
        transactions.withColumns(derived_columns),
        by=["invalid", "has_amount"],
        row_count=F.count("*"),
        local_amount=sum_money(F.abs("amount")),
    )
    outcome = (
        when(col("invalid").isNotNull(), col("invalid"))
        .when(col("day").isNull(), "undated")
        .when(~col("has_amount"), "no_amount")
        .when(col("rate").isNull(), "no_rate")
        .otherwise("converted")
    )
    return (
        with_rate(
            summary,
            rates,
            get_base_codes_from_summary(summary.filter(col("invalid").isNull())),
        )
        .groupBy(*DAY_AND_CURRENCY, outcome.alias("outcome"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("local_amount").alias("local_amount"),
        )
    )


@job
def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each country or currency lags behind its staging table's high-water mark."""
    snapshot = Snapshot(spark, data_dir)
    by_country = measure_freshness(
        snapshot.transactions, TRANSACTIONS.name, "country", "transaction_dt"
    )
    by_currency = measure_freshness(
        snapshot.rates, CURRENCIES.name, "currency_code", "date_update"
    )
    return by_country.unionByName(by_currency)


@job
def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both staging tables for nulls, cardinality, skew and length."""
    snapshot = Snapshot(spark, data_dir)
    transactions_profile = profile_columns(snapshot.transactions, TRANSACTIONS.name)
    return transactions_profile.unionByName(
        profile_columns(snapshot.rates, CURRENCIES.name)
    )


@job
def exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many staged rows count toward the mart total and why the rest are excluded."""
    snapshot = Snapshot(spark, data_dir)
    return explain_exclusions(snapshot.transactions, snapshot.rates)
