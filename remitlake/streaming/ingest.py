"""Streaming ingestion of transactions into staging from new files or Kafka."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.types import StructType

from remitlake.jobs import job
from remitlake.operators.conform import validate_messages, is_accepted_line
from remitlake.operators.frames import join_null_safe
from remitlake.operators.skew import filter_by_batch_keys
from remitlake.plans.ingest import quarantine_lines, restore_landing
from remitlake.schemas import FILE_KEYS, LINES, MESSAGES, TRANSACTIONS
from remitlake.sources.filesystem import Location
from remitlake.sources.landing import Landing
from remitlake.sources.scratch import materialize, scratch_folder
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.streams import REPLAY_BATCHES
from remitlake.sources.tables import LoadPartitionedTable, collect_distinct_days
from remitlake.sources.warehouse import Warehouse
from remitlake.streaming.runner import StreamJob

FILE_STAGING_SCHEMA = StructType(
    [*TRANSACTIONS.schema, *(LINES[name] for name in FILE_KEYS)]
)
MESSAGE_STAGING_SCHEMA = StructType(
    [
        *(MESSAGES[n] for n in ("msg_partition", "msg_offset", "received_at")),
        *TRANSACTIONS.schema,
    ]
)


def open_transactions_table(
    location: Location, schema: StructType = TRANSACTIONS.schema
) -> LoadPartitionedTable:
    """Open a transaction staging table.

    Pass `FILE_STAGING_SCHEMA` or `MESSAGE_STAGING_SCHEMA` to include source metadata columns.
    """
    return LoadPartitionedTable(
        location, schema, TRANSACTIONS.time_column, TRANSACTIONS.cluster_by
    )


def decode_accepted_messages(messages_df: DataFrame) -> DataFrame:
    """Decode messages and return those that contain a well-formed transaction."""
    validated_df = validate_messages(messages_df, TRANSACTIONS)
    return validated_df.filter(isnull("reason")).select(*MESSAGE_STAGING_SCHEMA.names)


def stage_files(
    landing: Landing,
    staging: LoadPartitionedTable,
    warehouse: Warehouse,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Build a stream that stages each new transaction file once and quarantines rejected lines.

    No watermark is applied, since it would drop rows from files with overlapping time ranges. A
    file overwritten at an already processed path is not read again; use the batch loaders instead.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        validated_df = landing.check_batch("transactions", batch_df)
        quarantine_lines(warehouse.targets["transactions"], validated_df, batch_id)
        staging.append(validated_df.filter(is_accepted_line()), batch_id)

    return StreamJob(landing.stream("transactions", files_per_batch), write_batch)


def stage_messages(
    messages_df: DataFrame,
    staging: LoadPartitionedTable,
    quarantine: LoadPartitionedTable,
) -> StreamJob:
    """Build a stream that quarantines malformed messages and stages the rest, keeping duplicates."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        validated_df = materialize(batch_df)
        quarantine.append(validated_df.filter(isnotnull("reason")), batch_id)
        staging.append(validated_df.filter(isnull("reason")), batch_id)

    return StreamJob(validate_messages(messages_df, TRANSACTIONS), write_batch)


def deduplicate_reports(
    messages_df: DataFrame, target_table: LoadPartitionedTable
) -> StreamJob:
    """Build a stream that appends each distinct record once, however late its duplicates arrive.

    Producer retries keep the original event time, so each batch is compared only with stored rows
    for the same operation IDs and days. Unlike a state store, this needs neither a watermark nor a
    second copy of every record.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        incoming_df = materialize(batch_df.distinct())
        days = collect_distinct_days(incoming_df, TRANSACTIONS.time_column)
        prior_partitions = [
            p for p in target_table.partitions(days) if p.load != batch_id
        ]
        existing_df = filter_by_batch_keys(
            target_table.read_partitions(prior_partitions), incoming_df, "operation_id"
        )
        target_table.append(
            join_null_safe(incoming_df, existing_df, TRANSACTIONS.columns, "left_anti"),
            batch_id,
        )

    return StreamJob(
        decode_accepted_messages(messages_df).select(*TRANSACTIONS.columns), write_batch
    )


@job
def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transaction files into staging, processing each new path exactly once."""
    landing = restore_landing(Snapshot(spark, data_dir), "transactions")
    num_files = len(landing.root.glob("transactions/*/*"))
    warehouse = Warehouse.in_scratch(spark)
    staging = open_transactions_table(
        warehouse.transactions.location, FILE_STAGING_SCHEMA
    )
    stream = stage_files(
        landing, staging, warehouse, max(1, math.ceil(num_files / REPLAY_BATCHES))
    )
    stream.catch_up(warehouse.root / "checkpoint")
    return staging.read()


@job
def stream_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage transactions from the message stream, parsing and validating each JSON payload."""
    warehouse = Warehouse.in_scratch(spark)
    staging = open_transactions_table(
        warehouse.transactions.location, MESSAGE_STAGING_SCHEMA
    )
    messages_df = Snapshot(spark, data_dir).stream_messages()
    stream = stage_messages(messages_df, staging, warehouse.rejected_messages)
    stream.catch_up(warehouse.root / "checkpoint")
    return staging.read()


@job
def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transaction records from the message stream to remove producer retries."""
    scratch_dir = scratch_folder(spark, "first_reports")
    target_table = open_transactions_table(scratch_dir / "reports")
    stream = deduplicate_reports(
        Snapshot(spark, data_dir).stream_messages(), target_table
    )
    stream.catch_up(scratch_dir / "checkpoint")
    return target_table.read()
