"""Schema inference for CSV files without declared column types.

With Spark's built-in inference, one truncated line can turn a whole column into strings, and a type
cannot be overridden before ``036`` is parsed as ``36``. This module excludes malformed lines from
inference and applies type overrides before parsing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    get,
    mode,
    posexplode,
    when,
)

from remitlake.functions.money import coalesce_zero
from remitlake.functions.text import (
    is_blank,
    parse_number,
    parse_whole,
    split_record,
    unquote,
    strip_byte_order_mark,
)
from remitlake.operators.frames import any_of, with_columns_evaluated_once
from remitlake.schemas import FILE_KEYS

_KINDS = ("empty", "whole", "decimal", "other")
_STRICT_PARSERS = {"bigint": parse_whole, "double": parse_number}


def infer_types(
    lines: DataFrame, num_columns: int, type_overrides: Mapping[int, str] | None = None
) -> DataFrame:
    """Return one row per file and column with its name, field counts by kind and read type.

    Only lines with ``num_columns`` fields are counted. ``type_overrides`` maps 1-based column
    ordinals to types.
    """
    is_header = col("line_no") == 1
    field = col("field")
    fields = array(*[get("_record", index) for index in range(num_columns)])
    kind = (
        when(~_is_complete_record(num_columns), None)
        .when(field.isNull(), "empty")
        .when(parse_whole(field).isNotNull(), "whole")
        .when(parse_number(field).isNotNull(), "decimal")
        .otherwise("other")
    )

    def count_fields_of_kind(name: str) -> Column:
        return coalesce_zero(F.sum(when(col("kind") == name, col("count")))).alias(
            f"{name}_fields"
        )

    counts = (
        _with_parsed_record(lines)
        .select("*", posexplode(fields).alias("index", "field"))
        .withColumn("field", unquote(field))
        .groupBy(
            *FILE_KEYS,
            (col("index") + 1).alias("ordinal"),
            kind.alias("kind"),
            when(is_header, field).alias("column_name"),
        )
        .count()
        .groupBy(*FILE_KEYS, "ordinal")
        .agg(
            F.max("column_name").alias("column_name"),
            *map(count_fields_of_kind, _KINDS),
        )
    )
    return _with_inferred_types(counts, type_overrides or {})


def read_inferred(
    lines: DataFrame, num_columns: int, type_overrides: Mapping[int, str] | None = None
) -> DataFrame:
    """Parse the lines into one DataFrame, using a schema inferred across all files.

    Each column takes its most common header name. Filter ``lines`` to read a single file. All lines
    except headers and blank lines are returned. A line with the wrong field count, or a value that
    cannot be cast to its overridden type, gets null values, a ``reason`` and its raw ``line_text``.
    """
    merged_counts = (
        infer_types(lines, num_columns)
        .groupBy("ordinal")
        .agg(
            mode("column_name", deterministic=True).alias("column_name"),
            *[F.sum(f"{name}_fields").alias(f"{name}_fields") for name in _KINDS],
        )
    )
    typed_columns, cast_failures = {}, []
    for column in sorted(
        _with_inferred_types(merged_counts, type_overrides or {}).collect()
    ):
        field = unquote(get("_record", column.ordinal - 1))
        parse = _STRICT_PARSERS.get(column.read_type)
        value = parse(field) if parse else field.try_cast(column.read_type)
        is_name_available = column.column_name not in (
            None,
            *typed_columns,
            *lines.columns,
            "reason",
        )
        typed_columns[
            column.column_name if is_name_available else f"column_{column.ordinal}"
        ] = value
        cast_failures.append(field.isNotNull() & value.isNull())

    reason = when(~_is_complete_record(num_columns), "field_count").when(
        any_of(cast_failures), "bad_value"
    )
    records = _with_parsed_record(
        lines.filter((col("line_no") != 1) & ~is_blank(col("line_text")))
    )
    is_valid = col("reason").isNull()
    return with_columns_evaluated_once(records, reason=reason).select(
        *FILE_KEYS,
        "line_no",
        *[when(is_valid, value).alias(name) for name, value in typed_columns.items()],
        "reason",
        when(~is_valid, col("line_text")).alias("line_text"),
    )


def _with_parsed_record(lines: DataFrame) -> DataFrame:
    line = col("line_text")
    text = when(col("line_no") == 1, strip_byte_order_mark(line)).otherwise(line)
    return with_columns_evaluated_once(lines, _record=split_record(text))


def _is_complete_record(num_columns: int) -> Column:
    return (col("line_no") != 1) & array_size("_record").eqNullSafe(num_columns)


def _with_inferred_types(
    counts: DataFrame, type_overrides: Mapping[int, str]
) -> DataFrame:
    inferred_type = (
        when(col("other_fields") > 0, "string")
        .when(col("decimal_fields") > 0, "double")
        .when(col("whole_fields") > 0, "bigint")
        .otherwise("string")
    )
    override_exprs = [
        when(col("ordinal") == ordinal, dtype)
        for ordinal, dtype in type_overrides.items()
    ]
    return counts.withColumn("inferred_type", inferred_type).withColumn(
        "read_type", coalesce(*override_exprs, "inferred_type")
    )
