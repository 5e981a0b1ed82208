"""Tests for line-level quality rules and text statistics, using synthetic spam and boilerplate."""

from __future__ import annotations

import random
import re
from collections import Counter

from remitlake.llm import queries
from remitlake.llm.quality_rules import (
    QualityThresholds,
    clean_documents,
    evaluate_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    uses_python_udf,
    table,
    with_conflicting_columns,
    words,
)

GOOD_TEXT = generate_text(random.Random(1), 120)
MENU = "Home | About us | Contact."
NOTICE = "© 2024 Example. All Rights Reserved."
SHOUTING = "BUY!! NOW!! CHEAP!! $$$ DEALS!!"
FRAGMENT = "click here"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_statistics(text: str | None) -> tuple:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_statistics_match_reference_on_edge_case_random_and_long_texts(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a", " ", "\n", "\t", "#", "é ", "\U0001f30d ", "\x01"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 150_000), "again " * 100_000]
    results = collect_by_doc_id(evaluate_documents(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert tuple(
            results[doc_id][name] for name in STATISTIC_COLUMNS
        ) == compute_expected_statistics(text)
        assert not (results[doc_id].kept and results[doc_id].base_failed)
    assert results[len(texts) - 2].kept


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about ten pairs collide on the 32 hash bits sorted first.
    text = " ".join(f"w{n}" for n in range(300_000))
    assert evaluate_documents(documents(spark, [text])).select(
        "n_repeat_words"
    ).first() == (0,)


def test_documents_exactly_at_base_thresholds_are_kept(spark):
    def make_text(num_repeated: int, num_unique: int) -> str:
        return (
            " ".join(["x"] * num_repeated + [f"w{n}" for n in range(num_unique)]) + "."
        )

    results = collect_by_doc_id(
        evaluate_documents(
            documents(spark, [make_text(25, 25), make_text(26, 25), make_text(0, 49)])
        )
    )
    assert [results[doc_id].kept for doc_id in range(3)] == [True, False, False]


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    prose_with_keyword = (
        f"{generate_text(random.Random(3), 39)} It was licensed under duress. 10.0.0.1"
    )
    text = "\n".join(
        [MENU, GOOD_TEXT, "", SHOUTING, prose_with_keyword, FRAGMENT, "Stop!", NOTICE]
    )
    [row] = evaluate_documents(documents(spark, [text])).collect()
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (1, 1, 2)
    assert row.clean_text == "\n".join([GOOD_TEXT, "", prose_with_keyword, "Stop!"])
    removed_chars = len(MENU + SHOUTING + FRAGMENT + NOTICE)
    assert row.kept and row.lost_share == removed_chars / len(text.replace("\n", ""))


def test_rejects_document_exceeding_max_lost_share(spark):
    navigation_line = " | ".join(words(generate_text(random.Random(4), 60)))
    docs = documents(spark, [f"{GOOD_TEXT}\n{navigation_line}"])
    [row] = evaluate_documents(docs).collect()
    assert not row.base_failed and not row.kept
    assert (
        evaluate_documents(docs, QualityThresholds(max_lost_share=row.lost_share))
        .first()
        .kept
    )


def test_cleaning_preserves_duplicates_null_ids_and_all_columns(spark):
    rows = [(1, f"{MENU}\n{GOOD_TEXT}")] * 2 + [(None, GOOD_TEXT), (2, None)]
    docs = with_conflicting_columns(table(spark, rows))
    cleaned_df = clean_documents(docs)
    assert cleaned_df.columns == docs.columns and not uses_python_udf(cleaned_df)
    assert Counter(cleaned_df.select("doc_id", "text", "kept").collect()) == {
        (1, GOOD_TEXT, "mine"): 2,
        (None, GOOD_TEXT, "mine"): 1,
    }
    result = collect_by_doc_id(evaluate_documents(docs))[1]
    assert (result.kept, result.words, result.row) == (True, "mine", "mine")


def test_empty_input_returns_empty_output(spark):
    assert evaluate_documents(documents(spark, [])).isEmpty()
    assert clean_documents(documents(spark, [])).isEmpty()


def test_query_matches_labels_on_documents_with_at_least_fifty_words(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    labelled_df = (
        queries.line_quality(spark, medium_dir)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    is_correct = [row.kept == bool(row.quality) for row in labelled_df.collect()]
    assert sum(is_correct) > 0.99 * len(is_correct)
