"""Tests for near-duplicate detection against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from remitlake.llm import queries
from remitlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from remitlake.llm.shingles import (
    SimilarityConfig,
    estimate_jaccard,
    find_local_components,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def brute_force_near_duplicates(
    texts: dict[int, str | None], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_size = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = words(lower(text))
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingle_sets[doc_id] = {
            " ".join(tokens[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and overlap >= threshold * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return [
        (n, len(shingle_sets[n]), min(components[n]), n == min(components[n]))
        for n in shingle_sets
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = words(text)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def test_jaccard_estimate_is_exact_for_small_sets_and_close_for_large_sets():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 10_000)
    left = [hashes[:30], hashes[:9_000]]
    right = [hashes[10:40], hashes[1_000:]]
    estimates = estimate_jaccard([*map(np.sort, left)], [*map(np.sort, right)], 256)
    assert estimates[0, 0] == 0.5 and estimates[0, 1] == 0
    assert estimates[1, 1] == pytest.approx(0.8, abs=0.08)


def test_shuffled_chain_forms_one_connected_component():
    chain = np.random.default_rng(2).permutation(np.arange(1, 200))
    assert find_local_components(201, chain[:-1], chain[1:]).tolist() == [
        0,
        *[1] * 199,
        200,
    ]


@pytest.mark.parametrize(
    "similarity, block", [(STRICT_SIMILARITY, 500_000), (SimilarityConfig(), 6_000)]
)
def test_clusters_chains_and_shared_passages_match_brute_force(
    spark, as_if_huge, similarity, block
):
    rng = random.Random(3)
    base_text = generate_text(rng, 160)
    passage = generate_text(rng, 70)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], rng.randint(1, 3)))
    texts = [
        *chain,
        *[apply_random_edits(rng, base_text, rng.randint(1, 7)) for _ in range(150)],
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 60))}" for _ in range(80)]
    texts += [
        *[generate_text(rng, 50)] * 130,
        *(generate_text(rng, 50) for _ in range(30)),
    ]
    rng.shuffle(texts)
    expected = brute_force_near_duplicates(dict(enumerate(texts)), similarity)
    assert_same_rows(
        find_near_duplicates(documents(spark, texts), similarity, block), expected
    )
    assert 100 < sum(is_kept for *_, is_kept in expected) < 270


def test_threshold_is_inclusive_and_edge_case_and_long_texts_are_compared_in_full(
    spark,
):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 2))

    rng = random.Random(4)
    long_text = generate_text(rng, 120_000)
    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    texts += ["TWO\twords", "ÉCOLE", "école", *EDGE_CASE_TEXTS * 2]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        long_text[:400_000] + generate_text(rng, 60_000),
    ]
    actual = sorted(
        find_near_duplicates(
            with_conflicting_columns(documents(spark, texts)), STRICT_SIMILARITY
        ).collect()
    )
    assert_same_rows(
        actual, brute_force_near_duplicates(dict(enumerate(texts)), STRICT_SIMILARITY)
    )
    assert [row.component_id for row in actual[:4]] == [0, 0, 2, 3]
    assert [row.kept for row in actual[-3:]] == [True, False, True]


def test_keeps_one_row_per_component_with_duplicate_ids(spark):
    rng = random.Random(5)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    rows = [
        (7, text),
        (7, text),
        (9, apply_random_edits(rng, text, 1)),
        (8, other_text),
        (None, other_text),
        (3, None),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    components_df = find_near_duplicates(docs).select("doc_id", "component_id", "kept")
    expected = [
        *[(7, 7, True)] * 2,
        (9, 7, False),
        (8, 8, True),
        (None, None, False),
        (3, 3, True),
    ]
    assert_same_rows(components_df, expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[0], rows[3], rows[5]]
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents").select("doc_id", "text")
    expected = brute_force_near_duplicates(dict(docs.collect()), STRICT_SIMILARITY)
    assert_same_rows(queries.duplicate_groups(spark, medium_dir), expected)
