"""Round-trip-safe reading and writing of headerless delimited files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    replace,
    when,
)

from remitlake.functions.text import strip_byte_order_mark
from remitlake.operators.frames import any_of
from remitlake.schemas import TEXT, TableSpec
from remitlake.sources.filesystem import Location

# Files with multiline records are not splittable, so cap their size to keep reads parallel.
_MAX_RECORDS_PER_FILE = 250_000
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Dialect:
    """Delimiter and quoting rules. A quote inside a field is escaped by doubling it."""

    delimiter: str = ","
    quote: str = '"'
    quote_all_text: bool = False

    def render(self, text: Column) -> Column:
        """Format a string column as a delimited field, quoting and escaping it as needed."""
        special_chars = (self.delimiter, self.quote, "\n", "\r", _BYTE_ORDER_MARK)
        needs_quoting = (
            text != ""
            if self.quote_all_text
            else any_of(map(text.contains, special_chars))
        )
        quote = lit(self.quote)
        quoted = concat(quote, replace(text, quote, lit(self.quote * 2)), quote)
        return when(needs_quoting, quoted).otherwise(text)

    @property
    def read_options(self) -> dict[str, str]:
        """Spark CSV reader options that preserve backslashes, line endings and microseconds."""
        return {
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.quote,
            "charToEscapeQuoteEscaping": self.quote,
            "lineSep": "\n",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        }


CSV = Dialect()


def write_delimited(df: DataFrame, folder: Location, dialect: Dialect = CSV) -> None:
    """Overwrite ``folder`` with delimited files. Nulls and empty strings both become empty fields.

    Avoids Spark's CSV writer, which leaves a leading byte-order mark unquoted, so readers drop it.
    """
    folder.require_replaceable()
    fields = [
        dialect.render(df[f.name]) if f.dataType == TEXT else df[f.name].cast(TEXT)
        for f in df.schema
    ]
    records = df.select(
        array_join(array(*fields), dialect.delimiter, null_replacement="")
    )
    writer = records.write.mode("overwrite").option(
        "maxRecordsPerFile", _MAX_RECORDS_PER_FILE
    )
    writer.text(folder.uri, lineSep="\n")


def read_delimited(
    folder: Location,
    spec: TableSpec,
    columns: Sequence[str] | None = None,
    dialect: Dialect = CSV,
) -> DataFrame:
    """Read files with a table's schema, mapping fields by position to ``columns`` (default: all).

    Omitted columns and empty fields are null. A malformed record fails the read, which suits output
    from `write_delimited`. Use `read_records` for files that may be corrupt.
    """
    file_columns = list(columns or spec.columns)
    reader = folder.spark.read.schema(spec.schema_for(file_columns)).options(
        **dialect.read_options
    )
    df = reader.csv(folder.uri, multiLine=True, mode="FAILFAST")
    missing_columns = {
        f.name: lit(None).cast(f.dtype)
        for f in spec.fields
        if f.name not in file_columns
    }
    return df.withColumns(missing_columns).select(*spec.columns)


def read_records(
    folder: Location, dialect: Dialect = CSV, multi_line: bool = False
) -> DataFrame:
    """Read raw, unparsed records into a ``line_text`` column.

    By default each line is a record, and files of any size are read in parallel splits. With
    ``multi_line``, quoted fields may contain line breaks. Record boundaries then depend on all
    preceding content, so each file is read whole by one task and must fit in that task's memory.
    """
    if not multi_line:
        return folder.spark.read.text(folder.uri).toDF("line_text")
    sep = re.escape(dialect.delimiter)
    quote = re.escape(dialect.quote)
    quoted_pattern = (
        f"{quote}[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+{quote}(?={sep}|\r?\n|\\z)"
    )
    field_pattern = f"(?>{quoted_pattern}|(?:[^{sep}\r\n]++|\r(?!\n))*+)"
    record_pattern = rf"(?!\z)({field_pattern}(?:{sep}{field_pattern})*+)(?:\r?\n|\z)"
    content = strip_byte_order_mark(col("value"))
    records = explode(regexp_extract_all(content, lit(record_pattern))).alias(
        "line_text"
    )
    return folder.spark.read.text(folder.uri, wholetext=True).select(records)
