"""Schema validation of ingested lines and messages against a table spec.

Validators keep every input row and add the table's typed columns and a ``reason`` column, which is
null for valid rows and otherwise names the first failed rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from remitlake.functions.text import (
    is_blank,
    parse_number,
    parse_time,
    parse_whole,
    split_record,
    unquote,
)
from remitlake.operators.frames import (
    any_of,
    alias_columns,
    with_columns_evaluated_once,
)
from remitlake.schemas import COUNT, NUMBER, TEXT, TIME, Field, TableSpec

BLANK = "blank"
_PARSERS = {
    TEXT: lambda text: text,
    NUMBER: parse_number,
    COUNT: parse_whole,
    TIME: parse_time,
}


def exceeds_max_length(spec: TableSpec) -> Column:
    """Return whether any text column exceeds its declared maximum length."""
    return any_of(length(f.name) > f.max_length for f in spec.fields if f.max_length)


def is_data_line() -> Column:
    """Return whether a validated line is neither a file header nor blank."""
    return (col("line_no") != 1) & ~col("reason").eqNullSafe(BLANK)


def is_accepted_line() -> Column:
    """Return whether a line is a data row that passed validation and can be loaded."""
    return is_data_line() & col("reason").isNull()


def is_rejected_line() -> Column:
    """Return whether a line is a data row that failed validation and should be quarantined."""
    return is_data_line() & col("reason").isNotNull()


def validate_lines(
    lines: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Run `validate_records` on comma-separated ``line_text`` for an incremental load.

    The timestamp is required even if the column is nullable, since incremental loads depend on it.
    """
    return validate_records(lines, spec.requiring_time(), columns)


def validate_records(
    lines: DataFrame,
    spec: TableSpec,
    columns: Sequence[str] | None = None,
    delimiter: str = ",",
    quote: str = '"',
) -> DataFrame:
    """Parse and validate ``line_text``, mapping fields by position to ``columns`` (default: all).

    Unlisted columns are null. Rejection reasons are ``blank``, ``field_count``, ``missing_value``,
    ``too_long``, ``bad_number`` and ``bad_time``. ``line_text`` is set to null for valid lines,
    since the typed columns replace it.
    """
    line = col("line_text")
    record = col("_record")
    input_columns = spec.column_list(columns)
    text_columns = dict.fromkeys(spec.columns, lit(None).cast(TEXT))
    text_columns |= {
        name: unquote(get(record, index), quote)
        for index, name in enumerate(input_columns)
    }
    split_df = with_columns_evaluated_once(
        lines, _record=split_record(line, delimiter, quote)
    )
    unquoted_df = with_columns_evaluated_once(
        split_df, _texts=struct(*alias_columns(text_columns))
    )
    raw_values = {name: col("_texts")[name] for name in text_columns}
    typed_df = with_columns_evaluated_once(
        unquoted_df,
        **{f.name: _parse_field(f, raw_values[f.name]) for f in spec.fields},
    )
    reason = (
        when(is_blank(line), BLANK)
        .when(~array_size(record).eqNullSafe(len(input_columns)), "field_count")
        .otherwise(_first_failed_rule(spec, raw_values))
    )
    return (
        with_columns_evaluated_once(typed_df, reason=reason)
        .withColumn("line_text", when(col("reason").isNotNull(), line))
        .drop("_record", "_texts")
    )


def validate_messages(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse and validate ``msg_value`` as a single JSON object, mapping fields to columns by name.

    Missing fields are null and unknown fields are ignored. Rejection reasons match
    `validate_lines`, with ``not_an_object`` replacing ``blank`` and ``field_count``. ``msg_value``
    is set to null for valid messages.
    """
    # Spark's JSON readers ignore anything after the first value. Wrap the message in an array with
    # its hash as a sentinel, so trailing text either fails to parse or displaces the sentinel.
    payload = col("msg_value")
    json_fields = col("_members")
    sentinel = xxhash64(payload)
    envelope = try_parse_json(concat(lit("["), payload, lit(","), sentinel, lit("]")))
    sentinel_matches = try_variant_get("_envelope", "$[1]", "long") == sentinel
    schema_ddl = ",".join(
        f.name + (":variant" if f.dtype == NUMBER else ":string") for f in spec.fields
    )
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(messages, _envelope=envelope),
        _members=when(
            sentinel_matches,
            try_variant_get("_envelope", "$[0]", f"struct<{schema_ddl}>"),
        ),
    )

    raw_values, typed_columns = {}, {}
    for field in spec.fields:
        value = json_fields[field.name]
        if field.dtype == NUMBER:
            # Serializing to JSON preserves quotes, so quoted numbers fail numeric parsing.
            raw_values[field.name], text = value.cast(TEXT), to_json(value)
        else:
            raw_values[field.name], text = when(value != "", value), value
        typed_columns[field.name] = _parse_field(field, text)
    failed_rule = _first_failed_rule(spec.requiring_time(), raw_values)
    reason = when(json_fields.isNull(), "not_an_object").otherwise(failed_rule)
    return (
        with_columns_evaluated_once(
            with_columns_evaluated_once(parsed_df, **typed_columns), reason=reason
        )
        .withColumn("msg_value", when(col("reason").isNotNull(), payload))
        .drop("_envelope", "_members")
    )


def _parse_field(field: Field, text: Column) -> Column:
    if field.dtype == NUMBER and not field.finite:
        return text.try_cast(NUMBER)
    return _PARSERS[field.dtype](text)


def _first_failed_rule(spec: TableSpec, raw_values: Mapping[str, Column]) -> Column:
    """Return the first failed validation rule, based on each field's raw text and typed column."""

    def has_parse_error(*dtypes) -> Column:
        names = [f.name for f in spec.fields if f.dtype in dtypes]
        return any_of(
            col(name).isNull() & raw_values[name].isNotNull() for name in names
        )

    return (
        when(
            any_of(raw_values[f.name].isNull() for f in spec.fields if f.required),
            "missing_value",
        )
        .when(exceeds_max_length(spec), "too_long")
        .when(has_parse_error(NUMBER, COUNT), "bad_number")
        .when(has_parse_error(TIME), "bad_time")
    )
