"""Strict parsing of raw input text. Malformed values become null instead of raising errors.

Quantifiers are possessive, so a field of any length is matched in one pass without recursion.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

from remitlake.schemas import COUNT, NUMBER, TIME

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} "
    r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?\z"
)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte-order mark (BOM) from a line."""
    return regexp_replace(line, "\\A\ufeff", "")


def split_record(line: Column, delimiter: str = ",", quote: str = '"') -> Column:
    """Split a line into fields, preserving quotes; null if the quoting is malformed."""
    delimiter_re = re.escape(delimiter)
    quote_re = re.escape(quote)
    field_re = f"(?:{quote_re}[^{quote_re}]*+(?:{quote_re}{quote_re}[^{quote_re}]*+)*+{quote_re}|(?!{quote_re})[^{delimiter_re}]*+)"
    fields = regexp_extract_all(
        concat(line, lit(delimiter)), lit(f"({field_re}){delimiter_re}")
    )
    return when(~line.contains(quote), split(line, delimiter_re)).when(
        line.rlike(rf"\A{field_re}(?:{delimiter_re}{field_re})*+\z"), fields
    )


def unquote(field: Column, quote: str = '"') -> Column:
    """Unquote a field from `split_record` without trimming it; null if it is empty."""
    content = field.substr(lit(2), length(field) - 2)
    return (
        when(field.isin("", quote * 2), None)
        .when(field.startswith(quote), replace(content, lit(quote * 2), lit(quote)))
        .otherwise(field)
    )


def finite(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(number) < math.inf, number)


def parse_whole(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(COUNT))


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal number with an optional exponent and no spaces."""
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast(NUMBER)))


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with up to six fractional digits."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIME))
