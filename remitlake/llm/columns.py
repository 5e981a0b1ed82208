"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from remitlake.operators.frames import alias_columns

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def extract_words(text: Column) -> Column:
    """Extract the words of a text, in order."""
    return regexp_extract_all(text, lit(WORD), 0)


def count_words(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(WORD)).cast("long")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def sample_by_hash(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most ``size`` rows by key hash, prefiltering so few extra rows are shuffled."""
    candidates = rows.filter(uniform(key) * rows.count() < 2 * size + 50)
    return candidates.orderBy(uniform(key)).limit(size)


def long_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array from a single string literal to keep the query plan small."""
    string_values = split(lit(",".join(map(str, values))), ",")
    return array_remove(string_values, "").cast("array<bigint>")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack_input_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with ``temp_cols``."""
    return rows.select(struct("*").alias("row"), *alias_columns(temp_cols))


def unpack_input_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo `pack_input_columns` and append ``result_cols``, replacing inputs of the same name."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *[col("row")[name].alias(name) for name in input_cols],
        *alias_columns(result_cols),
    )
