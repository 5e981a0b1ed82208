"""General-purpose DataFrame utilities."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 100_000
MAX_LITERAL_VALUES = 1_000
_COPIES_PER_CHUNK = 10_000


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating null as false."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_columns = [
        lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema
    ]
    return spark.range(1).select(*null_columns).filter(lit(False))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns, ensuring their expensive expressions are evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it. Generator output
    is not inlined, so the columns are wrapped in a generator that yields exactly one row.
    """
    return rows.select("*", inline(array(struct(*alias_columns(columns)))))


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named keys using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(right_aliases[key])) for key in join_keys]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Eagerly collect ``rows`` and add a broadcast hint; return it unchanged if over ``max_rows``.

    Intended for aggregates of a large table, whose size the planner would otherwise overestimate.
    """
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return rows
    if head.num_rows == 0:
        return empty_frame(rows.sparkSession, rows.schema)
    return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def collect_distinct_if_small(
    df: DataFrame, max_values: int = MAX_LITERAL_VALUES
) -> list | DataFrame:
    """Return the distinct non-null values of a single-column DataFrame, for use with ``isin``.

    The result is a sorted list if there are at most ``max_values``, otherwise a DataFrame.
    """
    distinct_df = df.dropna().distinct()
    head = distinct_df.limit(max_values + 1).collect()
    return distinct_df if len(head) > max_values else sorted(row[0] for row in head)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the rank filter in every task before the shuffle, so even a heavily skewed group
    shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its positive ``count_col``, splitting large counts across tasks."""
    chunk_offsets = sequence(lit(0), col(count_col) - 1, lit(_COPIES_PER_CHUNK))
    chunks = rows.withColumn("_start", explode(chunk_offsets))
    chunk_size = least(col(count_col) - col("_start"), lit(_COPIES_PER_CHUNK))
    return (
        chunks.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *chunks.columns
        )
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop("_start", "_copy", count_col)
    )
