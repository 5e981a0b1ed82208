"""Rule-based cleaning: remove lines that violate a rule, then documents that lose too much text.

All rules are row-level column expressions, so the corpus is read once and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_count,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from remitlake.llm.columns import (
    WORD,
    unpack_input_columns,
    count_words,
    pack_input_columns,
    text_or_empty,
    extract_words,
)
from remitlake.operators.frames import with_columns_evaluated_once

RULES = ("navigation", "boilerplate", "punctuation")

# Common phrases in site templates and legal footers, in lowercase.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "skip to content",
    "lorem ipsum",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>{}~^!]"
_SEPARATOR = r"[|>»›•·]"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(?:\s|\z)|[。！？।؟]"""
_WINDOW_WORDS = 3
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. A line is attributed to the first rule it violates.

    - *navigation*: two or more separators such as ``|``, at most ``menu_item_words`` words apart
      on average.
    - *boilerplate*: one of the ``phrases`` in a line of at most ``notice_chars`` characters.
      Longer lines are treated as prose that happens to mention the phrase.
    - *punctuation*: the line has no sentence terminator, or symbols and exclamation marks after
      the first make up more than ``max_noise_share`` of it.
    """

    menu_item_words: int = 4
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_chars: int = 160
    max_noise_share: float = 0.1
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def broken_by(self, line: Column) -> Column:
        """Return the name of the first rule the line violates, or null if it is valid or blank."""
        length = F.length(line)
        n_separators = regexp_count(line, lit(_SEPARATOR))
        is_navigation = (n_separators >= 2) & (
            count_words(line) - n_separators
            <= self.menu_item_words * (n_separators + 1)
        )
        phrase_pattern = (
            "|".join(re.escape(phrase.lower()) for phrase in self.phrases) or "(?!)"
        )
        is_boilerplate = (length <= self.notice_chars) & lower(line).rlike(
            phrase_pattern
        )
        is_noisy = regexp_count(line, lit(_NOISE)) - 1 > self.max_noise_share * length
        return (
            when(~line.rlike(WORD), None)
            .when(is_navigation, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
        )


def evaluate_documents(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add ``text`` statistics, the cleaned text and a pass/fail flag to each row.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and
      ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: whether the original text is too short or too repetitive.
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: lines removed by
      each rule.
    - ``clean_text``, ``lost_share``: the remaining lines, and the fraction of characters removed.
    - ``kept``: ``base_failed`` is false and ``lost_share`` is at most ``max_lost_share``.

    Null text is treated as empty; empty text has all-zero statistics and is not kept. Long texts
    are not truncated. Rows are evaluated independently, so duplicates get the same result. Other
    columns pass through, including nulls, unless overwritten by an output column of the same name.
    """
    df = pack_input_columns(docs, text=text_or_empty())
    df = _with_cleaned_lines(_with_word_counts(df), rules)
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    cleaning_cols = (*(f"n_{rule}_lines" for rule in RULES), "lost_share", "clean_text")
    return unpack_input_columns(
        df,
        **{name: col(name) for name in count_cols},
        base_failed=base_failed,
        kept=~base_failed & (col("lost_share") <= rules.max_lost_share),
        **{name: col(name) for name in cleaning_cols},
    )


def clean_documents(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return rows that pass `evaluate_documents`, with their input columns and cleaned ``text``."""
    kept_df = evaluate_documents(
        pack_input_columns(docs, text=col("text")), rules
    ).filter("kept")
    cleaned_row = col("row").withField("text", col("clean_text"))
    return kept_df.select(cleaned_row.alias("row")).select("row.*")


def _size(values: Column) -> Column:
    return array_size(values).cast("long")


def _adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def equals_neighbour(element: Column, index: Column) -> Column:
        return key(element).isin(
            *[key(get(sorted_array, index + offset)) for offset in (-1, 1)]
        )

    return F.filter(sorted_array, equals_neighbour)


def _with_word_counts(df: DataFrame) -> DataFrame:
    """Add word, character, symbol and repeated-word counts.

    Repeated n-grams are found by sorting, which is O(n log n) however repetitive the text is. They
    are first sorted as packed integers, with the hash in the high bits and the position in the low
    bits. Only those with a duplicate hash are built as strings and sorted again, so the count is
    exact even with hash collisions.
    """
    words = col("words")
    packed_keys = col("numbers")
    ngrams = col("windows")

    def encode_ngram(first_word: Column, start: Column) -> Column:
        next_words = [words[start + offset] for offset in range(1, _WINDOW_WORDS)]
        return shiftleft(xxhash64(first_word, *next_words), _POSITION_BITS).bitwiseOR(
            start
        )

    def decode_ngram(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        ngram = concat_ws(
            " ", *[words[start + offset] for offset in range(_WINDOW_WORDS)]
        )
        return struct(ngram.alias("words"), start.alias("start"))

    def get_positions(ngram: Column) -> Column:
        return array(*[ngram["start"] + offset for offset in range(_WINDOW_WORDS)])

    first_words = F.slice(
        words, 1, greatest(array_size(words) - _WINDOW_WORDS + 1, lit(0))
    )
    candidates = _adjacent_duplicates(
        packed_keys, lambda key: shiftright(key, _POSITION_BITS)
    )
    repeat_positions = flatten(
        transform(
            _adjacent_duplicates(ngrams, lambda ngram: ngram["words"]), get_positions
        )
    )
    df = with_columns_evaluated_once(df, words=extract_words(col("text")))
    df = with_columns_evaluated_once(
        df,
        n_words=_size(words),
        word_chars=F.length(concat_ws("", words)).cast("long"),
        numbers=sort_array(transform(first_words, encode_ngram)),
    )
    df = with_columns_evaluated_once(
        df, windows=sort_array(transform(candidates, decode_ngram))
    )
    df = with_columns_evaluated_once(
        df, n_repeat_words=_size(array_distinct(repeat_positions))
    )
    return df.withColumn("n_symbols", regexp_count("text", lit(_SYMBOL)).cast("long"))


def _with_cleaned_lines(df: DataFrame, rules: QualityThresholds) -> DataFrame:
    lines = col("lines")

    def evaluate_line(line: Column) -> Column:
        return struct(line.alias("text"), rules.broken_by(line).alias("broken"))

    def filter_by_violation(rule: str | None) -> Column:
        return F.filter(lines, lambda line: line["broken"].eqNullSafe(rule))["text"]

    def count_chars(texts: Column) -> Column:
        return F.length(concat_ws("", texts))

    nonblank_lines = F.filter(lines["text"], lambda line: line.rlike(WORD))
    removed_lines = F.filter(lines, lambda line: line["broken"].isNotNull())["text"]
    df = with_columns_evaluated_once(
        df, lines=transform(split("text", "\n"), evaluate_line)
    )
    return df.withColumns(
        {
            "n_dup_lines": _size(nonblank_lines)
            - _size(array_distinct(nonblank_lines)),
            **{f"n_{rule}_lines": _size(filter_by_violation(rule)) for rule in RULES},
            "lost_share": count_chars(removed_lines)
            / greatest(count_chars(lines["text"]), lit(1)),
            "clean_text": array_join(filter_by_violation(None), "\n"),
        }
    )
