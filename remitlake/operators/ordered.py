"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. To handle skew, hot groups are split into
consecutive slices. Each slice is scanned independently, then combined with the aggregate of the
preceding slices, taken from a table with one row per slice. For a group of *n* rows, both levels
process about sqrt(*n*) rows per window partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    percentile_approx,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from remitlake.operators.frames import alias_columns, union_all
from remitlake.operators.skew import (
    KEY_HASH,
    KEY_ROWS,
    find_hot_keys,
    lookup_join,
    repartition_by_size,
)
from remitlake.sources.scratch import materialize

_MAX_SLICED_KEYS = 10_000
_QUANTILE_RANGES = 32


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate and the function that combines two of its partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    include_current: bool

    def over(self, window: WindowSpec) -> Column:
        end = Window.currentRow if self.include_current else -1
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )


def running_sum(value: Column, include_current: bool = True) -> RunningAggregate:
    """Build a running sum, which is null until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a + b, a, b), include_current
    )


def running_max(value: Column, include_current: bool = True) -> RunningAggregate:
    """Build a running maximum. For structs that start with the sort key, this is the last value."""
    return RunningAggregate(value, F.max, greatest, include_current)


def running_min(value: Column, include_current: bool = True) -> RunningAggregate:
    """Build a running minimum. For timestamps in a descending scan, this is the next in time."""
    return RunningAggregate(value, F.min, least, include_current)


class OrderedGroups:
    """Groups that each fit in a single task and are scanned with a standard window function."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], position: Column) -> None:
        self._rows = rows
        self._keys = [KEY_HASH, *keys]
        self._position = position

    def group_by(self, *columns: str) -> GroupedData:
        """Group by the keys and ``columns`` so that duplicates can be aggregated before a scan."""
        return self._rows.groupBy(*self._keys, *columns)

    def distinct(self) -> DataFrame:
        """Return the deduplicated rows."""
        return self._rows.distinct()

    def with_repeats(self) -> DataFrame:
        """Return the rows for a duplicate-insensitive scan. Only hot groups are deduplicated."""
        return self._rows

    def scan(
        self,
        rows: DataFrame,
        *,
        ties: Sequence[Column | str] = (),
        descending: bool = False,
        **aggs: RunningAggregate,
    ) -> DataFrame:
        """Add running aggregates, ordered by position with ``ties`` as tie-breakers.

        ``rows`` must derive from `group_by`, `distinct` or `with_repeats`.
        """
        direction = desc if descending else asc
        order = [direction(column) for column in (self._position, *ties)]
        return self._scan(rows, order, direction, aggs)

    def _scan(
        self,
        rows: DataFrame,
        order: list[Column],
        direction: Callable,
        aggs: dict[str, RunningAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*self._keys).orderBy(*order)
        return rows.withColumns({name: agg.over(window) for name, agg in aggs.items()})


class _SlicedGroups(OrderedGroups):
    """Hot groups, scanned in slices. ``hot`` holds each group's row count and sampled quantiles."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], position: Column, hot: DataFrame
    ):
        super().__init__(rows, keys, position)
        self._hot = hot

    def with_repeats(self) -> DataFrame:
        return self.distinct()

    def _scan(
        self,
        rows: DataFrame,
        order: list[Column],
        direction: Callable,
        aggs: dict[str, RunningAggregate],
    ) -> DataFrame:
        sliced = materialize(self._with_slice(rows))
        slice_keys = [*self._keys, "_slice"]
        prefix_window = (
            Window.partitionBy(*self._keys)
            .orderBy(direction("_slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_aggs = {name: agg.aggregate(agg.value) for name, agg in aggs.items()}
        prefix_aggs = {
            n: agg.aggregate(col(n)).over(prefix_window) for n, agg in aggs.items()
        }
        slice_prefixes = (
            sliced.groupBy(*slice_keys)
            .agg(*alias_columns(slice_aggs))
            .select(*slice_keys, struct(*alias_columns(prefix_aggs)).alias("_carried"))
        )

        slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
        combined = {
            n: agg.combine(col("_carried")[n], col(n)) for n, agg in aggs.items()
        }
        return (
            sliced.withColumns(
                {name: agg.over(slice_window) for name, agg in aggs.items()}
            )
            .join(slice_prefixes, slice_keys, "left")
            .withColumns(combined)
            .drop("_slice", "_carried")
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Assign slice IDs in position order within each group.

        Quantile boundaries adapt to bursts and outliers. Each range between them is split evenly.
        """
        position = col("_position")
        boundaries = col("_cuts")
        range_index = array_size(
            F.filter(boundaries, lambda boundary: boundary <= position)
        )
        low = get(boundaries, col("_range") - 1)
        high = get(boundaries, col("_range"))
        slices_per_range = ceil(sqrt(KEY_ROWS) / _QUANTILE_RANGES)
        fraction = nanvl(try_divide(position - low, high - low), lit(0.0))
        offset = coalesce(floor(fraction * slices_per_range), lit(0))
        return (
            rows.join(self._hot, KEY_HASH)
            .withColumn("_position", self._position.cast("double"))
            .withColumn("_range", range_index)
            .select(
                *rows.columns,
                (col("_range") * slices_per_range + offset).alias("_slice"),
            )
        )


def with_global_row_index(
    rows: DataFrame, index_col: str, *order: Column | str
) -> DataFrame:
    """Add a zero-based global row index without moving all rows to a single partition.

    Each task numbers its own range of sorted rows. Only per-partition counts are summed globally.
    """
    id_cols = {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_df = materialize(rows.orderBy(*order).withColumns(id_cols))
    cumulative_count = F.sum("_rows").over(Window.orderBy("_range"))
    offsets = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select("_range", (cumulative_count - col("_last_id") - 1).alias("_offset"))
    )
    joined = lookup_join(sorted_df, materialize(offsets), ["_range"])
    return joined.withColumn(index_col, col("_id") + col("_offset")).drop(
        *id_cols, "_offset"
    )


def apply_to_ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    transform: Callable[[OrderedGroups], DataFrame],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to the rows grouped by ``keys`` and ordered by ``position``.

    The keys and the numeric position must not be null. ``transform`` is called once for the regular
    groups, whose aggregations and scans share one shuffle, and again for the hot groups, if any.
    Rows with the same position stay in one slice, so duplicates are collapsed before a scan.
    Sampling recomputes ``rows`` unless ``skewed_like`` provides a materialized DataFrame with the
    same skew.
    """
    quantiles = [index / _QUANTILE_RANGES for index in range(_QUANTILE_RANGES + 1)]
    boundaries = percentile_approx(position.cast("double"), quantiles, 1_000).alias(
        "_cuts"
    )
    sample_source = rows if skewed_like is None else skewed_like
    hot_keys = find_hot_keys(
        sample_source, keys, _MAX_SLICED_KEYS, boundaries
    ).toArrow()

    regular = rows.withColumn(KEY_HASH, xxhash64(*keys))
    groups = []
    if hot_keys.num_rows:
        hot = broadcast(rows.sparkSession.createDataFrame(hot_keys))
        groups.append(
            _SlicedGroups(regular.join(hot, KEY_HASH, "left_semi"), keys, position, hot)
        )
        regular = regular.join(hot, KEY_HASH, "left_anti")
    groups.append(OrderedGroups(repartition_by_size(regular, KEY_HASH), keys, position))
    return union_all(map(transform, groups)).drop(KEY_HASH)
