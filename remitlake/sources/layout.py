"""Hash-distributed table layouts: bucketed for joins, or clustered and sorted for range scans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, regexp_extract, spark_partition_id
from pyspark.sql.types import IntegerType, StructField, StructType

from remitlake.functions.times import day_of, time_literal
from remitlake.operators.frames import broadcast_if_small, alias_columns
from remitlake.operators.skew import rebalance
from remitlake.schemas import DATE
from remitlake.session import session_defaults
from remitlake.sources.filesystem import Location
from remitlake.sources.tables import (
    MIN_COALESCE_SETTINGS,
    MAX_ROWS_PER_FILE,
    open_partitions,
)

NUM_BUCKETS = 16


def bucket_id(keys: Sequence[str], segments: int = NUM_BUCKETS) -> Column:
    """Return the zero-based bucket ID for the keys, matching Spark's own bucket assignment."""
    return pmod(F.hash(*keys), lit(segments))


def write_bucketed(
    rows: DataFrame,
    table: str,
    folder: Location,
    keys: Sequence[str],
    segments: int = NUM_BUCKETS,
) -> None:
    """Overwrite a bucketed catalog table so that joins and grouping on the keys avoid a shuffle.

    A small bucket is one sorted file and a large one several, regardless of input partitioning.
    """
    folder.require_replaceable()
    rebalanced_df = rebalance(
        rows.withColumn("_segment", bucket_id(keys, segments)), ["_segment"]
    )
    writer = rebalanced_df.drop("_segment").write.format("parquet")
    writer = writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
    bucketed_writer = writer.bucketBy(segments, *keys).sortBy(*keys)
    bucketed_writer.saveAsTable(table, mode="overwrite", path=folder.absolute_uri())


def read_bucketed(spark: SparkSession, table: str) -> DataFrame:
    """Read a bucketed table, adding each row's bucket ID as ``segment``."""
    bucket = regexp_extract("_metadata.file_name", r"_([0-9]+)\.c[0-9]+\.", 1)
    return spark.table(table).withColumn("segment", bucket.cast("int"))


def write_clustered(
    rows: DataFrame,
    folder: Location,
    *,
    columns: Sequence[str],
    order_by: Sequence[str],
    distribute_by: Sequence[str],
    time_column: str | None = None,
    segments: int = NUM_BUCKETS,
) -> None:
    """Overwrite a clustered table in which each bucket is sorted across all of its files.

    Rows are range-partitioned, so many tasks can write one bucket without overlapping file ranges.
    If ``time_column`` is given, it must be the first sort key. The table is then also partitioned
    by day, which lets `read_time_range` prune partitions.
    """
    if time_column not in (None, order_by[0]):
        raise ValueError(
            f"a copy that is divided by {time_column} must be sorted by it first"
        )
    folder.require_replaceable()
    partition_columns = {"day": day_of(time_column)} if time_column else {}
    partition_columns["segment"] = bucket_id(distribute_by, segments)
    writer = (
        rows.select(*columns, *alias_columns(partition_columns))
        # Ties may be stored in any order, so salt by input partition to let a hot key span ranges.
        .withColumn("_origin", spark_partition_id())
        .repartitionByRange(*partition_columns, *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*partition_columns, *order_by)
        .write.partitionBy(*partition_columns)
        .options(partitionOverwriteMode="static", maxRecordsPerFile=MAX_ROWS_PER_FILE)
    )
    with session_defaults(rows.sparkSession, MIN_COALESCE_SETTINGS):
        writer.parquet(folder.uri, "overwrite")


def read_clustered(folder: Location, schema: StructType) -> DataFrame:
    """Read a clustered table with each row's bucket (``segment``) and position in it (``ordinal``)."""
    df = _read_clustered_partitions(folder, schema).select(
        "*", "_metadata.file_path", "_metadata.row_index"
    )
    task_index = regexp_extract("file_path", r"/part-([0-9]+)[^/]*\z", 1).cast("int")
    file_index = regexp_extract("file_path", r"\.c([0-9]+)\.[^/]*\z", 1).cast("int")
    file_order_window = Window.partitionBy("segment").orderBy(
        "day", task_index, file_index
    )
    file_offsets = (
        df.groupBy("segment", "day", "file_path")
        .count()
        .select(
            "file_path",
            (F.sum("count").over(file_order_window) - col("count")).alias("_before"),
        )
    )
    return df.join(broadcast_if_small(file_offsets), "file_path").select(
        *schema.names,
        "segment",
        (col("_before") + col("row_index") + 1).alias("ordinal"),
    )


def read_time_range(
    folder: Location,
    schema: StructType,
    time_column: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Read rows in ``[start, end)`` from a clustered table written with this ``time_column``."""
    last_day = (end - timedelta(microseconds=1)).date()
    timestamp = col(time_column)
    pruned_df = _read_clustered_partitions(folder, schema).filter(
        col("day").between(start.date(), last_day)
    )
    in_range = (timestamp >= time_literal(start)) & (timestamp < time_literal(end))
    return pruned_df.filter(in_range).select(*schema.names)


def _read_clustered_partitions(folder: Location, schema: StructType) -> DataFrame:
    partition_fields = [StructField("day", DATE), StructField("segment", IntegerType())]
    return open_partitions(
        folder, StructType([*schema.fields, *partition_fields]), [folder]
    )
