"""Tests for context-tree and unigram scores against textbook reference implementations."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from remitlake.llm import queries
from remitlake.llm.context_tree import compute_byte_log_probabilities
from remitlake.llm.scoring import score_documents
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    lower,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def compute_unigram_scores(rows: list[tuple], is_training_doc) -> list[tuple]:
    def tokenize(text):
        return [*words(lower(text)), None]

    counts = Counter(
        token
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for token in tokenize(text)
    )
    total, scores = counts.total(), []
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        scores.append(
            (
                doc_id,
                not is_training_doc(doc_id),
                len(frequencies),
                sum(map(bool, frequencies)),
                total,
                score,
            )
        )
    return scores


def build_context_tree_scorer(training_texts: list[str | None], depth: int):
    """Return a function that computes a text's log10 probability by context-tree weighting.

    Each bit's probability is the ratio of the root's weighted probability with and without it.
    """

    def iter_context_bits(text: str | None) -> Iterator[tuple[tuple, int]]:
        data = b"\xff" * depth + lower(text).encode() + b"\xff"
        for end in range(depth, len(data)):
            bits = f"{data[end]:08b}"
            for bit_index in range(8):
                yield (bits[:bit_index], *reversed(data[end - depth : end])), int(
                    bits[bit_index]
                )

    counts, children = Counter(), defaultdict(set)
    for path, bit in (
        context_bit
        for text in training_texts
        for context_bit in iter_context_bits(text)
    ):
        for length in range(1, len(path) + 1):
            counts[path[:length], bit] += 1
            children[path[: length - 1]].add(path[:length])

    @cache
    def weighted_log_prob(
        node: tuple, path: tuple = (), bit: int | None = None
    ) -> float:
        if path and path[: len(node)] != node:
            return weighted_log_prob(node)
        zeros, ones = (counts[node, value] + (value == bit) + 0.5 for value in (0, 1))
        kt_log_prob = (
            math.lgamma(zeros)
            + math.lgamma(ones)
            - math.lgamma(zeros + ones)
            - math.log(math.pi)
        )
        if len(node) > depth:
            return kt_log_prob
        child_nodes = children[node] | ({path[: len(node) + 1]} if path else set())
        return np.logaddexp(
            kt_log_prob,
            sum(weighted_log_prob(child, path, bit) for child in child_nodes),
        ) - math.log(2)

    def score_text(text: str | None) -> float:
        bit_log_probs = (
            weighted_log_prob(p[:1], p, bit) - weighted_log_prob(p[:1])
            for p, bit in iter_context_bits(text)
        )
        return sum(bit_log_probs) / math.log(10)

    return score_text


@pytest.mark.parametrize("depth, block_bytes", [(3, 700), (0, 1 << 20), (6, 1 << 20)])
def test_scores_match_reference_on_edge_case_rows(spark, depth, block_bytes):
    def is_training_doc(doc_id):
        return doc_id is not None and doc_id % 3 != 2

    rng = random.Random(1)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(rng, 25).title() for _ in range(12))]
        )
    ]
    rows += [rows[-1], (None, "no id"), (20, "kaki " * 8_000)]
    docs = with_conflicting_columns(table(spark, rows)).coalesce(2)
    scored = score_documents(docs, col("doc_id") % 3 != 2, depth, block_bytes).collect()
    assert_same_rows(
        [row[:6] for row in scored], compute_unigram_scores(rows, is_training_doc)
    )

    score_text = build_context_tree_scorer(
        [text for doc_id, text in rows if is_training_doc(doc_id)], depth
    )
    for row in scored:
        text = dict(rows)[row.doc_id] or ""
        assert row.score == pytest.approx(score_text(text), rel=1e-7)
        bits = -row.score * math.log2(10)
        assert row.bits_per_byte == pytest.approx(bits / (len(text.encode()) + 1))


def test_next_byte_probabilities_sum_to_one_in_seen_and_unseen_contexts(spark):
    text = b"abracadabra abracadabra arbor"
    counts = Counter(
        int.from_bytes(text[n : n + 3], "big") for n in range(len(text) - 2)
    )
    contexts = [int.from_bytes(context, "big") for context in (b"ab", b"zb", b"zz")]
    ngram_counts = {
        context * 256 + byte: 0 for context in contexts for byte in range(256)
    } | counts
    ngram_counts_df = make_df(spark, ngram_counts.items(), "gram long, count long")
    log_probs = dict(compute_byte_log_probabilities(ngram_counts_df, 2).collect())
    for context in contexts:
        assert sum(
            math.exp(log_probs[context * 256 + b]) for b in range(256)
        ) == pytest.approx(1)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = collect_by_doc_id(
        score_documents(documents(spark, ["word " * 600_000, None]), lit(False))
    )
    assert [scored[n].bits_per_byte for n in (0, 1)] == pytest.approx([8, 8])
    assert scored[0][2:6] == (600_001, 0, 0, 0.0)
    assert score_documents(documents(spark, []), lit(True)).isEmpty()


def test_query_scores_all_documents_and_compresses_held_out_text(spark, medium_dir):
    docs = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    scored = queries.document_likelihoods(spark, medium_dir).collect()
    expected = compute_unigram_scores(
        docs, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    assert_same_rows([[row[name] for name in BASE_COLUMNS] for row in scored], expected)
    assert np.median([row.bits_per_byte for row in scored if row.held_out]) < 2.8
