"""Tests for the quality classifier and site priors, using synthetic sites and low-quality text."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from remitlake.llm import queries
from remitlake.llm.quality_model import (
    classify_quality,
    extract_host_and_path,
    with_site_priors,
)
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"
EVIDENCE_SCHEMA = "host long, path long, evidence double"


def classify(spark, docs, labels: list[tuple], **options):
    labels_df = with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA))
    return classify_quality(docs, labels_df, col("source"), col("lang"), **options)


def test_extracts_host_and_top_level_directory_from_url(spark):
    urls = [
        "https://WWW.Example.org/blog/a/1?x=/y/",
        "http://example.org/page",
        "not a url",
        None,
    ]
    sites = (
        make_df(spark, zip(urls), "url string")
        .select(*extract_host_and_path(col("url")))
        .collect()
    )
    assert sites == [
        ("example.org", "blog"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]


def test_priors_match_hand_computed_values(spark):
    # The mean is 1/2 and the variance 1/4. Host means of 7/8 and 1/8 give a between-host variance of
    # (16 * 9/64 - 1/4) / 8 = 1/4, so the corpus prior gets its minimum weight of one document.
    rows = [(1, 1, 1.0)] * 7 + [(1, 1, 0.0), (2, 2, 1.0)] + [(2, 2, 0.0)] * 7
    actual = with_site_priors(make_df(spark, rows, EVIDENCE_SCHEMA)).collect()
    priors = {(row.host, row.evidence): row.host_prior for row in actual}
    assert priors == {
        (1, 1): 6.5 / 8,
        (1, 0): 7.5 / 8,
        (2, 1): 0.5 / 8,
        (2, 0): 1.5 / 8,
    }
    assert all(row.path_prior == pytest.approx(row.host_prior) for row in actual)


def test_sparse_site_priors_shrink_towards_parent_level(spark, as_if_huge):
    rng, rows = random.Random(1), []
    for host in range(30):
        for path, rate in enumerate([0.2, 0.5] if host % 2 else [0.6, 0.9]):
            rows += [
                (host, 10 * host + path, float(rng.random() < rate)) for _ in range(150)
            ]
    rows += [(0, 5, 0.0), *[(50, 500, 1.0)] * 3, (51, 510, 1.0)]
    rows_by_path = {
        row.path: row
        for row in with_site_priors(make_df(spark, rows, EVIDENCE_SCHEMA)).collect()
    }
    global_mean = sum(row[2] for row in rows) / len(rows)
    assert rows_by_path[510].path_prior == pytest.approx(global_mean)
    assert (
        global_mean < rows_by_path[500].host_prior < rows_by_path[500].path_prior < 0.85
    )
    assert rows_by_path[5].path_prior == pytest.approx(rows_by_path[5].host_prior)
    large_site_priors = [rows_by_path[path].path_prior for path in (0, 1, 10, 11)]
    assert large_site_priors == pytest.approx([0.6, 0.9, 0.2, 0.5], abs=0.1)


def test_site_prior_determines_prediction_when_text_is_uninformative(spark):
    rows = [
        (n, "The same words.", "news", "good" if n % 2 else "bad") for n in range(200)
    ]
    predictions = collect_by_doc_id(
        classify(spark, table(spark, rows), [(n, n % 2) for n in range(100)])
    )
    assert (
        predictions[150].text_score == predictions[151].text_score == pytest.approx(0.5)
    )
    assert all(predictions[n].kept == bool(n % 2) for n in range(100, 200))


def test_separates_low_quality_text_from_prose_with_edge_case_rows(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(150)]
    texts[::3] = ["### ".join(words(text)) for text in texts[::3]]
    rows = [
        *enumerate([*texts, generate_text(rng, 400_000), *EDGE_CASE_TEXTS]),
        (None, texts[1]),
        (1, texts[1]),
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(100)] + [
        (None, 1),
        (1, 0),
        (2, None),
        (4, 7),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    predictions = classify(spark, docs, labels, max_training_rows=80).collect()
    assert len(predictions) == len(rows) and len(set(predictions)) == len(rows) - 1
    is_kept = {row.doc_id: row.kept for row in predictions}
    assert (
        all(is_kept[n] == (n % 3 > 0) for n in range(100, 150))
        and is_kept[150]
        and is_kept[None]
    )
    assert {row.doc_id for row in predictions if row.score == 0} == {151, 152, 153}


def test_handles_empty_labels_and_empty_input(spark):
    assert classify(spark, documents(spark, ["Some text."]), []).first()[1:] == (
        *[0.5] * 4,
        True,
    )
    assert classify(spark, documents(spark, []), [(1, 1)]).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    held_out_df = (
        queries.document_quality(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = [row.kept == bool(row.quality) for row in held_out_df.collect()]
    assert len(is_correct) > 50 and sum(is_correct) > 0.97 * len(is_correct)
