"""Exact quantiles for groups of any size, without sorting or collecting a whole group.

A histogram locates the bin that contains each target rank. Only the rows in that bin go into the
next, finer histogram, until the bin holds a single value. Two passes are usually enough, and each
additional pass supports about a thousand times more rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    log2,
    rint,
    signum,
    try_divide,
    when,
)

from remitlake.operators.frames import join_null_safe
from remitlake.sources.scratch import materialize_with_metrics

MAX_ROWS_TO_SORT = 100_000
_BINS_PER_DOUBLING = 32
_BINS_PER_RANGE = 1_024


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    max_rows_to_sort: int = MAX_ROWS_TO_SORT,
) -> DataFrame:
    """Return each group's ``row_count`` and one column for each name in ``percentiles``.

    Uses the nearest-rank method, without interpolation: percentile *p* of *n* non-null values is
    the value at 1-based ascending rank ``ceil(n * p / 100)``. ``df`` is read once per pass.
    """
    values = df.select(*keys, col(value_col).alias("_value")).dropna(subset="_value")
    signed_log = signum("_value") * log2(F.abs("_value") + 1)
    percentile = explode(lit(sorted(set(percentiles.values()))))
    target_rank = call_function(
        "div", col("row_count") * col("_percent") + 99, lit(100)
    )
    histogram = (
        _build_histogram(values, keys, rint(signed_log * _BINS_PER_DOUBLING))
        .withColumn("row_count", F.sum("_rows").over(Window.partitionBy(*keys)))
        .withColumn("_percent", percentile)
        .withColumn("_place", target_rank)
    )

    low, high = col("_low"), col("_high")
    sub_bin = when(col("_rows") <= max_rows_to_sort, col("_value")).otherwise(
        rint(try_divide(col("_value") - low, high - low) * _BINS_PER_RANGE)
    )
    while True:
        bins, max_bin_rows = materialize_with_metrics(
            _find_quantile_bins(histogram, keys), F.max(when(low < high, col("_rows")))
        )
        if max_bin_rows is None:
            break
        in_range = join_null_safe(values, bins, keys).filter(
            col("_value").between(low, high)
        )
        histogram = _build_histogram(
            in_range, [*keys, "row_count", "_percent", "_place"], sub_bin
        )
        if max_bin_rows <= max_rows_to_sort:
            bins = _find_quantile_bins(histogram, keys)
            break

    return bins.groupBy(*keys, "row_count").agg(
        *[
            F.max(when(col("_percent") == p, low)).alias(name)
            for name, p in percentiles.items()
        ]
    )


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    return values.groupBy(*keys, bin_expr.alias("_cell")).agg(
        count("*").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _find_quantile_bins(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the target rank's bin per group and percentile, and make the rank relative to it."""
    window = Window.partitionBy(*keys, "_percent").orderBy("_cell")
    preceding_count = F.sum("_rows").over(window) - col("_rows")
    return (
        histogram.withColumn("_place", col("_place") - preceding_count)
        .filter(col("_place").between(1, col("_rows")))
        .drop("_cell")
    )
