"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from remitlake.llm.queries import get_tokenizer_path
from remitlake.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    languages = list(SYLLABLES)
    sources = ["a", "b", "b", None, None, None]
    rows = [
        (n, generate_text(rng, 100, languages[n % 3]), languages[n % 3], sources[n % 6])
        for n in range(60)
    ]
    rows += [
        (60, generate_text(rng, 3_000), None, "b"),
        (61, f"Home | Shop | Help\n{generate_text(rng, 99)}"),
    ]
    valid_ids = [row[0] for row in rows]
    rows += [
        (70, "\n".join(generate_text(rng, 40, lang) for lang in languages)),
        (71, f"{rows[0][1]} Kakiku."),
        rows[1],
        (None, generate_text(rng, 100)),
        *enumerate([*EDGE_CASE_TEXTS, "spam " * 200_000], 80),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    stage_outputs = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        stage_outputs[name] = docs.collect()

    doc_id_counts = {
        name: Counter(row.doc_id for row in output_rows)
        for name, output_rows in stage_outputs.items()
    }
    assert doc_id_counts["quality_rules"] == Counter([*valid_ids, 70, 71, 1, None])
    assert doc_id_counts["language_id"] == Counter([*valid_ids, 71, 1, None])
    assert doc_id_counts["near_dedup"] == Counter(valid_ids)
    assert all(
        "|" not in row.text and row.n_chars == len(row.text)
        for row in stage_outputs["mixing"]
    )

    source_word_counts = Counter()
    for row in stage_outputs["mixing"]:
        source_word_counts[row.source] += len(words(row.text))
    assert (
        source_word_counts["a"] == 2 * 1_000
        and abs(source_word_counts[None] - (1.5 * 9_099 - 2_000) / 3) <= 50
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokens_by_doc = {}
    for row in stage_outputs["mixing"]:
        tokens_by_doc[row.doc_id] = np.array(
            [*tokenizer.encode(row.text).ids, 1], "<u4"
        )
    packed_token_counts = Counter()
    for piece in stage_outputs["packing"]:
        expected = tokens_by_doc[piece.doc_id][piece.start :][: piece.length].tobytes()
        assert (piece.ids, piece.ids_crc32) == (expected, zlib.crc32(expected))
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {
        n: copies * len(tokens_by_doc[n])
        for n, copies in doc_id_counts["mixing"].items()
    }


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabelled(spark):
    docs = documents(
        spark, [generate_text(random.Random(2), 80), "送金", None, "", "12 + 34"]
    )
    filtered_df = corpus_pipeline.filter_languages(spark, docs, "")
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
