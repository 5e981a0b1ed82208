"""Size-balanced sharding using histogram sort (Kalé and Krishnan, 1993).

Each row has a 62-bit key, and each shard is a key range. Tasks count the exact bytes between
candidate boundaries, and histogram cells that contain a target boundary are subdivided until every
boundary is within tolerance. The search only shuffles these counts; the rows are shuffled once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    get,
    greatest,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from remitlake.llm.columns import (
    unpack_input_columns,
    long_array,
    pack_input_columns,
    get_shuffle_partitions,
)
from remitlake.sources.filesystem import Location
from remitlake.sources.scratch import materialize, temporary_scope

_GROUP_BITS, _MEMBER_BITS = 40, 22
_KEYS = 1 << _GROUP_BITS + _MEMBER_BITS
_PROBES_PER_BOUNDARY = 32
_SLICES_PER_TASK = 8


class Boundary(NamedTuple):
    """A split key with the exact cumulative byte and row counts below it."""

    key: int
    size: int
    rows: int


class _Cell(NamedTuple):
    start: Boundary
    end: Boundary


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column,
    group: Column,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    ``docs`` must contain ``doc_id``. Each boundary is within ``tolerance`` times the mean shard
    ``size`` of its ideal position, or as close as whole rows allow. Rows with the same ``group``
    are co-located unless balancing requires a split, so a very large group spans shards. Groups
    are in a deterministic pseudo-random order.

    Null and negative sizes count as 0, and null is a valid group or id. Rows with the same group
    and id share a shard but get distinct slots. A row larger than a shard may leave shards empty,
    and empty input gives empty output. Other columns pass through unless overwritten by an output
    column of the same name. The input is read twice, so it must be deterministic.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    group_prefix = shiftleft(
        shiftrightunsigned(xxhash64(group), 64 - _GROUP_BITS), _MEMBER_BITS
    )
    key = group_prefix + shiftrightunsigned(xxhash64("doc_id"), 64 - _MEMBER_BITS)
    size = greatest(size.cast("long"), lit(0))
    df = pack_input_columns(docs, key=key, size=size, doc_id=col("doc_id"))

    # Shuffle by slice (key ranges computed the same way as shards), so no task has to hold a whole
    # shard or group. The histogram gives each slice's row offset, so it is numbered independently.
    n_slices = _SLICES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    with temporary_scope():
        keys_df = materialize(df.select("key", "size"))
        shard_id, shard_offsets = _locate_key_range(
            find_splitters(keys_df, n_shards, tolerance)
        )
        slice_id, slice_offsets = _locate_key_range(
            find_splitters(keys_df, n_slices, tolerance=0.5)
        )
    index_in_slice = (
        row_number().over(Window.partitionBy("part").orderBy("key", "doc_id", "size"))
        - 1
    )
    global_index = slice_offsets[col("part")] + index_in_slice
    indexed_df = df.withColumns({"part": slice_id, "shard": shard_id}).withColumn(
        "place", global_index
    )
    slot = col("place") - shard_offsets[col("shard")]
    return unpack_input_columns(indexed_df, shard=col("shard"), slot=slot)


def write_shards(sharded_df: DataFrame, output_dir: Location) -> None:
    """Write `assign_shards` output to a new directory, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir.uri
    )


def find_splitters(
    keys_df: DataFrame, n_shards: int, tolerance: float
) -> list[Boundary]:
    """Find the start of each shard after the first, from materialized ``key`` and ``size`` columns.

    Each pass collects at most 32 counts per unresolved boundary and narrows its search range by at
    least the same factor.
    """
    full_range = _Cell(Boundary(0, 0, 0), Boundary(_KEYS, 0, 0))
    if not (cells := _build_range_histogram(keys_df, {full_range: n_shards})):
        return []
    mean_size = cells[-1].end.size / n_shards
    targets = [mean_size * shard for shard in range(1, n_shards)]
    splitters = []
    while True:
        start_offsets = [cell.start.size for cell in cells]
        unresolved, ranges = [], Counter()
        for target in targets:
            start, end = cell = cells[bisect_right(start_offsets, target) - 1]
            nearest = start if target - start.size <= end.size - target else end
            if (
                end.key - start.key == 1
                or abs(nearest.size - target) <= tolerance * mean_size
            ):
                splitters.append(nearest)
            else:
                unresolved.append(target)
                ranges[cell] += 1
        if not unresolved:
            return sorted(splitters)
        targets, cells = unresolved, _build_range_histogram(keys_df, ranges)


def _build_range_histogram(
    keys_df: DataFrame, ranges: Mapping[_Cell, int]
) -> list[_Cell]:
    """Subdivide sorted ranges in proportion to their boundary counts and return non-empty cells."""
    starts = [cell.start for cell in ranges]
    key = col("key")
    range_index = col("range")
    lower_bounds = [start.key for start in starts]
    widths = [
        -((a.key - b.key) // (n * _PROBES_PER_BOUNDARY)) for (a, b), n in ranges.items()
    ]
    cell_index = call_function(
        "div",
        key - long_array(lower_bounds)[range_index],
        long_array(widths)[range_index],
    )
    histogram_df = (
        keys_df.withColumn("range", _bisect_right(lower_bounds, key) - 1)
        .filter(key < get(long_array(cell.end.key for cell in ranges), range_index))
        .groupBy(range_index, cell_index)
        .agg(F.min(key), F.max(key), F.sum("size"), F.count("*"))
    )
    cells = []
    for range_id, _, min_key, max_key, size, n_rows in sorted(histogram_df.collect()):
        start = starts[range_id]._replace(key=min_key)
        starts[range_id] = Boundary(max_key + 1, start.size + size, start.rows + n_rows)
        cells.append(_Cell(start, starts[range_id]))
    return cells


def _locate_key_range(splitters: Sequence[Boundary]) -> tuple[Column, Column]:
    """Return the index of the range containing each row's key, and every range's row offset."""
    range_index = _bisect_right([splitter.key for splitter in splitters], col("key"))
    return range_index, long_array([0, *(splitter.rows for splitter in splitters)])


def _bisect_right(sorted_values: Sequence[int], key: Column) -> Column:
    """Count the values less than or equal to ``key`` using binary search."""
    values = long_array(sorted_values)
    steps = long_array(
        1 << bit for bit in reversed(range(len(sorted_values).bit_length()))
    )

    def advance(count: Column, step: Column) -> Column:
        candidate = count + step.cast("int")
        return when(get(values, candidate - 1) <= key, candidate).otherwise(count)

    return aggregate(steps, lit(0), advance)
