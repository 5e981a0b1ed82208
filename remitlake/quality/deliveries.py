"""Change detection between consecutive deliveries of a file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    lag,
    lead,
    least,
    struct,
    when,
)

from remitlake.functions.money import coalesce_zero
from remitlake.functions.text import is_blank
from remitlake.jobs import job
from remitlake.operators.conform import validate_lines, is_accepted_line
from remitlake.operators.frames import union_all
from remitlake.schemas import CURRENCIES, FILE_KEYS
from remitlake.sources.scratch import materialize
from remitlake.sources.snapshot import Snapshot


def compare_versions(lines: DataFrame) -> DataFrame:
    """Count the lines kept, added and removed since the previous delivery of each file name.

    Lines are compared by exact text, ignoring order and counting duplicates. Every window
    partition holds at most one row per delivery.
    """
    # Null out headers and blank lines so they are not counted but every file stays in the output.
    text = when((col("line_no") != 1) & ~is_blank(col("line_text")), col("line_text"))
    text_window = Window.partitionBy("object_key", "text").orderBy("delivery_date")
    shared_count = least("lines", lag("lines", default=0).over(text_window))
    by_last_seen = (
        lines.withColumn("text", text)
        .groupBy(*FILE_KEYS, "text")
        .agg(count("text").alias("lines"))
        .withColumns(
            {
                "last_seen": lag("delivery_date").over(text_window),
                "shared": shared_count,
            }
        )
        .groupBy(*FILE_KEYS, "last_seen")
        .agg(F.sum("lines").alias("lines"), F.sum("shared").alias("shared"))
    )
    file_stats = by_last_seen.groupBy(*FILE_KEYS).agg(
        F.sum("lines").alias("lines"),
        F.max(struct("last_seen", "shared")).alias("nearest"),
    )

    file_window = Window.partitionBy("object_key").orderBy("delivery_date")
    previous_date = lag("delivery_date").over(file_window)
    unchanged = coalesce_zero(
        when(col("nearest.last_seen") == previous_date, col("nearest.shared"))
    )
    added = col("lines") - unchanged
    removed = lag("lines", default=0).over(file_window) - unchanged
    return file_stats.select(
        *FILE_KEYS,
        previous_date.alias("previous_date"),
        unchanged.alias("kept"),
        added.alias("added"),
        removed.alias("removed"),
        (previous_date.isNotNull() & (added == 0) & (removed == 0)).alias("is_stale"),
    )


def find_rate_revisions(rate_lines: DataFrame) -> DataFrame:
    """Find the quotes each delivery revised, withdrew or backdated relative to the previous one."""
    quote_keys = ["currency_code", "currency_code_with", "date_update"]
    quotes = materialize(
        validate_lines(rate_lines, CURRENCIES)
        .filter(is_accepted_line())
        .groupBy("delivery_date", *quote_keys)
        .agg(F.max("currency_code_div").alias("rate"))
    )
    # An unpartitioned window is safe because there is only one row per delivery.
    delivery_window = Window.orderBy("delivery_date")
    deliveries = (
        quotes.groupBy("delivery_date")
        .agg(F.max("date_update").alias("latest"))
        .withColumn("previous_latest", lag("latest").over(delivery_window))
        .withColumn("next_delivery", lead("delivery_date").over(delivery_window))
    )

    joined = quotes.join(deliveries, "delivery_date")
    new_quotes = joined.dropna(subset="previous_latest").select(
        "delivery_date", *quote_keys, "previous_latest", col("rate").alias("new_rate")
    )
    old_quotes = joined.dropna(subset="next_delivery").select(
        col("next_delivery").alias("delivery_date"),
        *quote_keys,
        col("rate").alias("old_rate"),
    )
    in_old = bool_or(isnull("previous_latest"))
    in_new = count("previous_latest") > 0
    old_rate = F.max("old_rate")
    new_rate = F.max("new_rate")
    change_type = (
        when(in_old & in_new, when(~old_rate.eqNullSafe(new_rate), "revised"))
        .when(in_old, "withdrawn")
        .when(col("date_update") <= F.max("previous_latest"), "backdated")
    )
    return (
        union_all([new_quotes, old_quotes])
        .groupBy("delivery_date", *quote_keys)
        .agg(
            change_type.alias("change"),
            old_rate.alias("old_rate"),
            new_rate.alias("new_rate"),
        )
        .dropna(subset="change")
    )


@job
def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction file with its previous version to detect stale deliveries."""
    return compare_versions(Snapshot(spark, data_dir).lines("transactions"))


@job
def rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revised, withdrawn and backdated rates, which an append-only load misses."""
    return find_rate_revisions(Snapshot(spark, data_dir).lines("rates"))
