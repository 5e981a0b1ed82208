"""Merge and upsert transformations. The table layer is responsible for writing the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from remitlake.operators.frames import join_null_safe


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert source rows using null-safe key equality, replacing all matching target rows."""
    return join_null_safe(target, source.select(*keys), keys, "left_anti").unionByName(
        source
    )


def sql_merge_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the result of a SQL ``MERGE`` that matches keys with ``=``.

    Target rows with duplicate keys are all updated and retained. Null keys never match, so source
    rows with a null key are inserted again on every merge.
    """
    unmatched = target.join(source, list(keys), "left_anti")
    merged = unmatched.unionByName(get_updated_rows(target, source, keys))
    return merged.unionByName(get_inserted_rows(target, source, keys)).select(
        *target.columns
    )


def get_updated_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows that ``MERGE`` updates, with their new values (including nulls)."""
    return target.select(*keys).join(source, list(keys))


def get_inserted_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows that ``MERGE`` inserts."""
    return source.join(target, list(keys), "left_anti")


def get_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed = before.withColumn("_sign", lit(-1)).unionByName(
        after.withColumn("_sign", lit(1))
    )
    count_diffs = signed.groupBy(*before.columns).agg(F.sum("_sign").alias("_balance"))
    return count_diffs.filter(col("_balance") != 0).drop("_balance")
