"""Hot key detection and data skew mitigation for joins and writes.

Hot keys are detected by sampling. The sample only affects partitioning: every row is still
processed, and the result does not depend on which keys are selected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampNTZType

KEY_HASH = "_key_hash"
KEY_ROWS = "_key_rows"
HOT_KEY_ROWS_SETTING = "spark.remitlake.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000
TASK_BYTES_SETTING = "spark.remitlake.inputBytesPerTask"
_DEFAULT_TASK_BYTES = 8 * 2**20
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_SALTED_KEYS = 2_000
_MIN_ROWS_PER_WRITER = 50_000
_SALT = "_salt"
_SALTS = 1_024
_EXACT_TYPES = (IntegralType, StringType, DateType, TimestampNTZType)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_keys: int, *aggs: Column
) -> DataFrame:
    """Return the hash, estimated row count and sample ``aggs`` of up to ``max_keys`` hot keys.

    Any key excluded by the limit accounts for at most about ``1 / max_keys`` of the rows.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    return (
        df.sample(fraction, seed=1)
        .groupBy(xxhash64(*keys).alias(KEY_HASH))
        .agg(F.count("*").alias("sampled"), *aggs)
        .withColumn(KEY_ROWS, col("sampled") / fraction)
        .filter(col(KEY_ROWS) >= threshold)
        .orderBy(desc("sampled"))
        .limit(max_keys)
        .drop("sampled")
    )


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches the hot keys of ``df``."""
    hashes = [
        row[KEY_HASH] for row in find_hot_keys(df, keys, _MAX_SALTED_KEYS).collect()
    ]
    return xxhash64(*keys).isin(hashes) if hashes else lit(False)


def frequent_keys_sketch(key: Column, condition: Column) -> Column:
    """Build a bounded-size aggregate of top-k key counts in matching rows for `get_hot_key_counts`.

    Observing it during an existing pass over the data avoids a separate sampling pass.
    """
    top_k = call_function("approx_top_k", when(condition, key), lit(_MAX_SALTED_KEYS))
    return struct(
        top_k.alias("commonest"), count_if(condition & key.isNull()).alias("nulls")
    )


def get_hot_key_counts(spark: SparkSession, sketch: Row) -> dict[object, int]:
    """Return the row count of each hot key in a `frequent_keys_sketch`, for use in `rebalance`."""
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    key_counts = dict(sketch.commonest) | {None: sketch.nulls}
    return {key: count for key, count in key_counts.items() if count >= threshold}


def _row_hash(df: DataFrame) -> Column:
    """Hash each row's values and partition ID, to distinguish duplicates in different tasks.

    Floating-point columns are excluded: a sum recomputed on task retry may differ in its last bit,
    and the row must still go to the same partition.
    """
    exact_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    return F.hash(spark_partition_id(), *exact_cols)


def rebalance(
    df: DataFrame, keys: Sequence[str], key_counts: Mapping[object, int] | None = None
) -> DataFrame:
    """Rebalance for a write, sending each small key to one task and each large key to several.

    Spark rebalances by compressed size, so it misses large keys whose rows compress well. Oversized
    keys are therefore salted first. They are detected by sampling unless ``key_counts`` provides
    row counts for the first key column's values (either all of them or just the large ones).
    """
    key = col(keys[0])
    if key_counts is None:
        hot_keys = (
            []
            if _sources_fit_broadcast(df)
            else find_hot_keys(df, keys, _MAX_SALTED_KEYS).collect()
        )
        key, key_counts = xxhash64(*keys), {
            row[KEY_HASH]: row[KEY_ROWS] for row in hot_keys
        }
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    max_rows = max(sum(key_counts.values()) / (2 * num_tasks), _MIN_ROWS_PER_WRITER)
    splits = {
        value: math.ceil(n / max_rows)
        for value, n in key_counts.items()
        if n > max_rows
    }
    if not splits:
        return df.hint("rebalance", *keys)
    if None in splits:
        # Map keys cannot be null, so look up values by their string representation.
        key = coalesce(key.cast("string"), lit(str(None)))
        splits = {str(value): count for value, count in splits.items()}
    splits_by_key = map_from_arrays(lit(list(splits)), lit(list(splits.values())))
    salted = df.withColumn(_SALT, pmod(_row_hash(df), splits_by_key[key]))
    return salted.hint("rebalance", *keys, _SALT).drop(_SALT)


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key, deriving the partition count from the size of the source files.

    Intended for steps whose memory use is many times their input size. Adaptive query execution
    (AQE) uses compressed shuffle bytes and never exceeds the session's shuffle partition count, so
    its partitions grow with the table. Small inputs and non-file sources are still left to AQE.
    """
    num_partitions = _estimate_num_partitions(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


class JoinSalter:
    """Salts both sides of a many-to-one join to distribute hot keys across tasks.

    AQE splits a skewed join only when both sides come directly from a shuffle. Salting also handles
    aggregated or cached inputs and chained joins.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], column: str = _SALT) -> None:
        hashes = [
            row[KEY_HASH] for row in find_hot_keys(df, keys, _MAX_SALTED_KEYS).collect()
        ]
        self._column = column
        self._salts = (
            when(xxhash64(*keys).isin(hashes), _SALTS).otherwise(1) if hashes else None
        )
        self.join_keys = [*keys, column] if hashes else list(keys)

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across buckets."""
        if self._salts is None:
            return df
        return df.withColumn(self._column, pmod(_row_hash(df), self._salts))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per salt value."""
        if self._salts is None:
            return lookup
        return lookup.withColumn(
            self._column, explode(sequence(lit(0), self._salts - 1))
        )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one inner, left or semi join on inputs of any size or skew.

    The lookup is broadcast if it fits Spark's threshold. Otherwise the join uses `JoinSalter`,
    unless ``df`` is a stream, which cannot be sampled. The lookup may have a few rows per key if
    ``condition`` selects among them. Sampling recomputes ``df`` unless ``skewed_like`` provides a
    materialized DataFrame with the same skew.
    """

    def join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        if condition is None:
            return left.join(right, list(on), how)
        aliases = {key: f"_right_{key}" for key in on}
        predicates = [*(col(key) == col(aliases[key]) for key in on), condition]
        return left.join(right.withColumnsRenamed(aliases), predicates, how).drop(
            *aliases.values()
        )

    if _fits_broadcast(lookup):
        return join(df, broadcast(lookup), keys)
    if df.isStreaming:
        return join(df, lookup, keys)
    salter = JoinSalter(df if skewed_like is None else skewed_like, keys)
    return join(salter.spread(df), salter.replicate(lookup), salter.join_keys).drop(
        _SALT
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an inner join in which either or both sides may be skewed.

    Each side salts its own hot keys and replicates its rows for the other side's. A hot key has far
    more rows than salt values, so the replication overhead is small relative to the output.
    """
    if _fits_broadcast(left) or _fits_broadcast(right):
        return left.join(right, list(keys))
    salt_cols = f"{_SALT}_left", f"{_SALT}_right"
    left_salter = JoinSalter(left, keys, salt_cols[0])
    right_salter = JoinSalter(right, keys, salt_cols[1])
    left = left_salter.spread(left)
    right = right_salter.spread(right)
    join_keys = list(dict.fromkeys(left_salter.join_keys + right_salter.join_keys))
    return (
        right_salter.replicate(left)
        .join(left_salter.replicate(right), join_keys)
        .drop(*salt_cols)
    )


def filter_by_batch_keys(history: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Filter a large table to the keys present in a materialized batch.

    If the batch's keys can be broadcast, the table is filtered without a shuffle, and downstream
    steps shuffle only the matching rows.
    """
    return lookup_join(history, batch.select(*keys).distinct(), keys, "left_semi")


def find_oversized_keys(spark: SparkSession, key_counts: Mapping[object, int]) -> list:
    """Return the keys that would cause stragglers: those above half the average rows per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    max_rows = sum(key_counts.values()) / (2 * num_tasks)
    return [key for key, count in key_counts.items() if count > max_rows]


def sum_per_key(
    df: DataFrame,
    keys: Sequence[str],
    *columns: str,
    may_be_hot: Callable[[], Column] | None = None,
) -> DataFrame:
    """Sum ``columns`` by high-cardinality keys, where there may be nearly as many keys as rows.

    Map-side aggregation would hold a whole input split in a hash table for little reduction. Only
    hot keys are aggregated before the shuffle; the rest are aggregated after it, in small tasks.
    For large inputs, ``may_be_hot`` supplies a non-null predicate on the keys that narrows hot key
    detection. A predicate on a partition column avoids rereading the other partitions.
    """
    totals = [F.sum(name).alias(name) for name in columns]
    if not _estimate_num_partitions(df):
        return df.groupBy(*keys).agg(*totals)
    is_candidate = may_be_hot() if may_be_hot else lit(True)
    is_hot = is_candidate & is_hot_key(df.filter(is_candidate), keys)
    hashed = df.withColumn(KEY_HASH, xxhash64(*keys))
    subsets = repartition_by_size(hashed.filter(~is_hot), KEY_HASH), hashed.filter(
        is_hot
    )
    regular_totals, hot_totals = (
        subset.groupBy(KEY_HASH, *keys).agg(*totals) for subset in subsets
    )
    return regular_totals.unionByName(hot_totals).drop(KEY_HASH)


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the broadcast threshold."""
    return _plan_fits_broadcast(
        df._jdf.queryExecution().optimizedPlan(), df.sparkSession
    )


def _sources_fit_broadcast(df: DataFrame) -> bool:
    """Return whether every source table of ``df`` is within the broadcast threshold."""
    return all(
        _plan_fits_broadcast(source, df.sparkSession) for source in _get_plan_leaves(df)
    )


def _estimate_num_partitions(df: DataFrame) -> int | None:
    """Estimate a partition count from source file sizes, or None if one per core is enough."""
    spark = df.sparkSession
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    tables = [
        source
        for source in _get_plan_leaves(df)
        if source.nodeName() == "LogicalRelation"
    ]
    sizes = [int(table.stats().sizeInBytes()) for table in tables]
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    num_tasks = math.ceil(
        sum(size for size in sizes if size != unknown_size) / bytes_per_task
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_tasks
        if num_tasks > min(spark.sparkContext.defaultParallelism, shuffle_partitions)
        else None
    )


def _get_plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _plan_fits_broadcast(plan, spark: SparkSession) -> bool:
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(plan.stats().sizeInBytes()) <= threshold
