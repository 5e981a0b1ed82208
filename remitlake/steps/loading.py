"""Ingestion steps from delivered transaction files to the staging table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    input_file_block_start,
    input_file_name,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
)

from remitlake.functions.times import format_seconds
from remitlake.jobs import job
from remitlake.operators.conform import validate_lines, is_accepted_line, is_data_line
from remitlake.operators.frames import union_all
from remitlake.plans.ingest import (
    is_after_watermark,
    load_checked_lines,
    restore_landing,
)
from remitlake.plans.upkeep import make_catalog_name
from remitlake.schemas import CURRENCIES, DATE, FILE_KEYS, TRANSACTIONS
from remitlake.sources.layout import bucket_id
from remitlake.sources.scratch import materialize
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import LOAD_ID_COLUMN
from remitlake.sources.warehouse import INITIAL_LOAD_ID, Warehouse


def _read_checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_lines(Snapshot(spark, data_dir).lines("transactions"), TRANSACTIONS)


def _is_new(spark: SparkSession, data_dir: str) -> Column:
    watermark = (
        Snapshot(spark, data_dir).transactions.agg(F.max("transaction_dt")).scalar()
    )
    return is_accepted_line() & is_after_watermark("transaction_dt", watermark)


@job
def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read accepted rows directly from the landing zone, with their source file and line number."""
    landing = restore_landing(Snapshot(spark, data_dir), "transactions")
    validated_df = landing.read_checked(
        "transactions", landing.deliveries("transactions")
    )
    return validated_df.filter(is_accepted_line()).select(
        *FILE_KEYS, "line_no", *TRANSACTIONS.columns
    )


@job
def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by validation status: accepted, or the rejection reason."""
    status = coalesce("reason", lit("accepted")).alias("verdict")
    by_status = (
        _read_checked_lines(spark, data_dir)
        .filter(is_data_line())
        .groupBy(*FILE_KEYS, status)
    )
    return by_status.agg(count("*").alias("line_count"))


@job
def delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted rows from all delivered files, including duplicates."""
    return (
        _read_checked_lines(spark, data_dir)
        .filter(is_accepted_line())
        .select(*TRANSACTIONS.columns)
    )


@job
def staging_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staging table's high watermark for the next incremental load."""
    snapshot = Snapshot(spark, data_dir)
    return union_all(
        df.agg(
            lit(spec.name).alias("table_name"), F.max(spec.time_column).alias("mark")
        )
        for spec, df in (
            (TRANSACTIONS, snapshot.transactions),
            (CURRENCIES, snapshot.rates),
        )
    )


@job
def printed_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the staging watermarks to whole seconds, as shown in reports."""
    return staging_marks(spark, data_dir).withColumn("mark", format_seconds("mark"))


@job
def rows_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted rows that are newer than the staging watermark."""
    new_df = _read_checked_lines(spark, data_dir).filter(_is_new(spark, data_dir))
    return new_df.select(*FILE_KEYS, *TRANSACTIONS.columns)


@job
def new_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines read and the rows newer than the staging watermark for each file."""
    return (
        _read_checked_lines(spark, data_dir)
        .withColumn("is_new", _is_new(spark, data_dir))
        .groupBy(*FILE_KEYS)
        .agg(
            count_if(is_data_line()).alias("lines_read"),
            count_if("is_new").alias("new_rows"),
        )
    )


@job
def staged_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries into an empty staging table and return rows with their delivery date."""
    warehouse = Warehouse.in_scratch(spark)
    load_checked_lines(
        warehouse.targets["transactions"],
        materialize(_read_checked_lines(spark, data_dir)),
    )
    delivery_date = col(LOAD_ID_COLUMN).cast(DATE).alias("delivery_date")
    return warehouse.transactions.read_stored().select(
        *TRANSACTIONS.columns, delivery_date
    )


@job
def idle_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that have no new rows and therefore write no staging data."""
    delivered_df = (
        Snapshot(spark, data_dir)
        .lines("transactions")
        .select("delivery_date")
        .distinct()
    )
    staged_df = staged_by_delivery(spark, data_dir).select("delivery_date").distinct()
    return delivered_df.join(staged_df, "delivery_date", "left_anti")


@job
def stored_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transactions to scratch staging and count total and out-of-order rows per day."""
    staging = Warehouse.in_scratch(spark).transactions
    staging.append(Snapshot(spark, data_dir).transactions, INITIAL_LOAD_ID)
    sort_key = struct(*TRANSACTIONS.cluster_by)
    position = struct(input_file_block_start(), monotonically_increasing_id())
    file_window = Window.partitionBy("file").orderBy("position")
    return (
        staging.read_stored()
        .withColumns({"file": input_file_name(), "position": position})
        .withColumn("is_misplaced", sort_key < lag(sort_key).over(file_window))
        .groupBy("day")
        .agg(
            count("*").alias("row_count"),
            count_if("is_misplaced").alias("misplaced_rows"),
        )
    )


@job
def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per bucket to check the distribution key for skew."""
    bucket = bucket_id(TRANSACTIONS.cluster_by).alias("segment")
    by_bucket = Snapshot(spark, data_dir).transactions.groupBy(bucket)
    return by_bucket.agg(count("*").alias("row_count"))


@job
def staging_through_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and load the staging table, then read it by qualified name as SQL users do."""
    warehouse = Warehouse.in_scratch(spark)
    prefix = make_catalog_name(warehouse.root)
    warehouse.recreate(prefix)
    warehouse.transactions.append(
        Snapshot(spark, data_dir).transactions, INITIAL_LOAD_ID
    )
    warehouse.update_catalog(prefix)
    return spark.table(f"{prefix}_staging.{TRANSACTIONS.name}").select(
        *TRANSACTIONS.columns
    )
