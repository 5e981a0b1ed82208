"""Builders for small test corpora. All text, including the low-quality samples, is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni mo ro".split(),
    "bb": "sch ung ber lich keit ach pf ü ei tz".split(),
    "cc": "eau oi ç é que lle eux ou vr gn".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "\n\nÉcole ÉCOLE    送金 \U0001f30d\0 x\r\n",
    "12 + 34 = 46",
]
# These names deliberately collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row size key kept words lines windows score shard slot cell node values list group count "
    "label block class before used draw mixture copies rate host digest original buckets"
).split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\r\x0b\x0c]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_text(rng: random.Random, word_count: int, lang: str = "aa") -> str:
    """Generate synthetic text with ten words per sentence and four sentences per line."""
    parts = []
    for word_number in range(1, word_count + 1):
        parts += rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))
        parts.append(
            ".\n" if word_number % 40 == 0 else ". " if word_number % 10 == 0 else " "
        )
    return "".join(parts).rstrip(". \n") + "."


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from texts, with IDs starting at 0 and other columns null."""
    return table(spark, enumerate(texts))


def table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from rows, padding missing trailing columns with nulls."""
    return make_df(
        spark, [(*row, None, None, None)[:5] for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
