"""Sessionization of transactions by sender.

Spark's session windows require a watermark, which drops late rows, and process all of a sender's
rows in one task. This module instead represents sessions as intervals and merges each batch into
the stored sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, floor, lit

from remitlake.functions.times import epoch_micros
from remitlake.jobs import job
from remitlake.operators.frames import union_all
from remitlake.operators.skew import filter_by_batch_keys
from remitlake.plans.conversion import (
    filter_dated_transactions,
    filter_valid_transactions,
)
from remitlake.schemas import COUNT, TEXT, TIME, build_schema
from remitlake.sources.filesystem import Location
from remitlake.sources.scratch import materialize, scratch_folder
from remitlake.sources.snapshot import Snapshot
from remitlake.sources.tables import DayPartitionedTable, collect_distinct_days
from remitlake.streaming.runner import StreamJob

MAX_GAP = timedelta(minutes=30)


def open_sessions_table(folder: Location) -> DayPartitionedTable:
    """Open the `track_sessions` table, partitioned by session end date."""
    schema = build_schema(sender=TEXT, first_dt=TIME, last_dt=TIME, row_count=COUNT)
    return DayPartitionedTable(folder, schema, "last_dt", ["sender"])


def build_partial_sessions(
    transactions_df: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Pre-aggregate each sender's rows into one interval per time bucket.

    Buckets are ``max_gap`` wide, so a sender's rows in one bucket always share a session. This
    bounds the intervals per sender by the number of buckets, regardless of skew.
    """
    time_bucket = floor(
        epoch_micros("transaction_dt") / (max_gap // timedelta(microseconds=1))
    )
    partial_sessions_df = transactions_df.groupBy(
        "sender", time_bucket.alias("slot")
    ).agg(
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
        count("*").alias("row_count"),
    )
    return partial_sessions_df.drop("slot")


def assign_session_numbers(
    intervals_df: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Add a per-sender ``session`` number that increments after each gap longer than ``max_gap``."""
    sender_window = Window.partitionBy("sender").orderBy("first_dt", "last_dt")
    prev_max_end = F.max("last_dt").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "starts", col("first_dt") > prev_max_end + max_gap
    )
    return flagged_df.withColumn(
        "session", count_if("starts").over(sender_window)
    ).drop("starts")


def track_sessions(
    transactions_df: DataFrame,
    sessions_table: DayPartitionedTable,
    max_gap: timedelta = MAX_GAP,
) -> StreamJob:
    """Maintain a table of sessions. A late row may extend a session or merge two into one.

    Each batch considers only its own senders' sessions that end late enough to merge with it, and
    rewrites only the day partitions in which a session is added or removed.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if sessions_table.has_applied(batch_id):
            return
        partial_sessions_df = materialize(build_partial_sessions(batch_df, max_gap))
        lookback_start = partial_sessions_df.agg(F.min("first_dt") - max_gap).first()[0]
        if lookback_start is None:
            return
        recent_sessions_df = sessions_table.read(
            [day for day in sessions_table.days() if day >= lookback_start.date()]
        )
        candidate_sessions_df = filter_by_batch_keys(
            recent_sessions_df, partial_sessions_df, "sender"
        )
        intervals_df = union_all(
            [candidate_sessions_df, partial_sessions_df.withColumn("is_new", lit(True))]
        )
        has_new_rows = bool_or("is_new").over(Window.partitionBy("sender", "session"))
        affected_df = materialize(
            assign_session_numbers(intervals_df, max_gap)
            .withColumn("has_news", has_new_rows)
            .filter("has_news")
        )

        merged_df = affected_df.groupBy("sender", "session").agg(
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            F.sum("row_count").alias("row_count"),
        )
        affected_days = collect_distinct_days(affected_df, "last_dt")
        unchanged_df = sessions_table.read(affected_days).join(
            affected_df, ["sender", "first_dt"], "left_anti"
        )
        sessions_table.replace_days(
            unchanged_df.unionByName(merged_df.drop("session")), affected_days, batch_id
        )

    return StreamJob(
        filter_dated_transactions(filter_valid_transactions(transactions_df)).select(
            "sender", "transaction_dt"
        ),
        write_batch,
    )


@job
def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sender's incoming transactions into sessions with gaps of at most 30 minutes."""
    folder = scratch_folder(spark, "sender_sessions")
    sessions_table = open_sessions_table(folder / "sessions")
    stream_job = track_sessions(
        Snapshot(spark, data_dir).stream_transactions(), sessions_table
    )
    stream_job.catch_up(folder / "checkpoint")
    return sessions_table.read()
