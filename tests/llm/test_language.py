"""Tests for language mixture estimation on synthetic languages, and for held-out accuracy."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from remitlake.llm import queries
from remitlake.llm.language import (
    fit_proportions,
    identify_languages,
    filter_by_language_score,
    train_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (1, generate_text(rng, 200, lang), lang)
        for lang in ["aa"] * 20 + ["bb", "cc"] * 3
    ]
    rows += [
        (None, "unlabelled", None),
        (2, "unknown", "und"),
        (3, "123", "dd"),
        (4, None, "ee"),
    ]
    return train_languages(with_conflicting_columns(table(spark, rows)))


def make_multilingual_text(**word_counts: int) -> str:
    return "\n".join(
        generate_text(random.Random(2), count, lang)
        for lang, count in word_counts.items()
    )


def test_training_uses_only_labelled_texts_with_letters(model):
    assert model.languages == list(SYLLABLES)
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(1, abs=1e-3)


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(3).random((2, 700), np.float32) ** 4
    proportions, log_likelihoods = fit_proportions(
        likelihoods, np.array([300, 400]), np.ones((2, 2))
    )
    grid = np.linspace(0, 1, 1001)
    for text_index, word_likelihoods in enumerate(np.split(likelihoods, [300], axis=1)):
        grid_log_likelihoods = np.log(
            np.column_stack([grid, 1 - grid]) @ word_likelihoods
        ).sum(axis=1)
        assert proportions[0, text_index] == pytest.approx(
            grid[grid_log_likelihoods.argmax()], abs=2e-3
        )
        assert log_likelihoods[text_index] == pytest.approx(
            grid_log_likelihoods.max(), abs=1e-2
        )


def test_recovers_language_proportions_and_ignores_single_loanword(spark, model):
    texts = [
        make_multilingual_text(bb=100, aa=1),
        make_multilingual_text(aa=30, cc=70),
        make_multilingual_text(aa=50, bb=30, cc=20),
    ]
    texts.append(make_multilingual_text(aa=100_000, bb=300_000))
    predictions = collect_by_doc_id(identify_languages(documents(spark, texts), model))
    expected = [{"bb": 1}, {"cc": 0.7, "aa": 0.3}, {"aa": 0.5, "bb": 0.3, "cc": 0.2}]
    for doc_id, proportions in enumerate([*expected, {"bb": 0.75, "aa": 0.25}]):
        row = predictions[doc_id]
        assert row.languages == list(proportions) and row.lang_pred == row.languages[0]
        assert row.proportions == pytest.approx(list(proportions.values()), abs=0.01)
        assert row.score == pytest.approx(row.proportions[0], abs=0.02)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_doc_id(
        identify_languages(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), model
        )
    )
    for row in predictions.values():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES, row.score > 0) == (has_letter, has_letter)
        assert (
            (row.lang_pred == "und") != has_letter
            and row.score <= 1
            and row.mixture == "mine"
        )
    assert len(predictions) == len(EDGE_CASE_TEXTS)


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_languages(
        table(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    )
    row = identify_languages(documents(spark, ["same"]), tied_model).first()
    assert (row.lang_pred, row.score) == ("yy", 0.5)


def test_filter_keeps_high_confidence_documents_unchanged(spark, model):
    confident_rows = [(1, make_multilingual_text(aa=60, bb=20))] * 2 + [
        (None, make_multilingual_text(cc=5))
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            [
                *confident_rows,
                (2, None),
                (3, make_multilingual_text(aa=30, bb=30, cc=30)),
            ],
        )
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert Counter(filtered_df.collect()) == Counter(
        with_conflicting_columns(table(spark, confident_rows)).collect()
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = train_languages(documents(spark, []))
    assert (
        identify_languages(documents(spark, ["words"]), empty_model).first().lang_pred
        == "und"
    )


def test_training_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="more than 256"):
        train_languages(table(spark, [(n, "text", str(n)) for n in range(300)]))


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    is_correct = [row.lang_pred == row.lang for row in held_out_df.collect()]
    assert len(is_correct) > 150 and sum(is_correct) > 0.97 * len(is_correct)
