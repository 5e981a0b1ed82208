"""Streaming sources: the Kafka topic and replays of stored Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from remitlake.functions.times import to_utc_timestamp_ntz
from remitlake.schemas import COUNT, TEXT
from remitlake.sources.filesystem import Location
from remitlake.sources.scratch import temporary_folder

REPLAY_BATCHES = 3
_FILES_PER_BATCH = 4


def read_topic(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream messages using the given Kafka source options. Requires the Kafka connector JAR."""
    return as_messages(spark.readStream.format("kafka").options(**options).load())


def as_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message archive schema, with the broker timestamp in UTC."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast(COUNT).alias("msg_partition"),
        to_utc_timestamp_ntz("timestamp").alias("received_at"),
        col("key").cast(TEXT).alias("msg_key"),
        col("value").cast(TEXT).alias("msg_value"),
    )


def replay(
    location: Location, schema: StructType, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream a whole Parquet table in about ``num_batches`` micro-batches, in arbitrary order.

    A table with enough files is read in place. Otherwise, it is first split into temporary files.
    """
    spark = location.spark
    df = spark.read.schema(schema).parquet(location.uri)
    num_files = len(df.inputFiles())
    if num_files < max(num_batches, 2):
        rows_per_file = math.ceil(df.count() / (num_batches * _FILES_PER_BATCH))
        location = temporary_folder(spark, "replay")
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            location.uri, "append"
        )
        num_files = len(location.glob("part-*"))
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option(
        "maxFilesPerTrigger", math.ceil(num_files / num_batches)
    ).parquet(location.uri)
