"""Tests for tokenization and harmonic bin packing against whole-text tokenizer output."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from remitlake.llm import queries, tokenizing
from remitlake.llm.packing import (
    HarmonicPackingConfig,
    assemble_sequences,
    tokenize_into_pieces,
    assign_sequences,
)
from remitlake.llm.tokenizing import Encoder, supports_word_splitting
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_by_sequence(pieces: list, capacity: int) -> list[list]:
    """Group pieces by sequence in offset order, asserting contiguous offsets and sequence IDs."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    return [sequences[sequence_id] for sequence_id in sorted(sequences)]


@pytest.mark.parametrize(
    "name, by_word", [("byte_bpe_50k", True), ("word_bpe_49k", False)]
)
def test_encoding_by_word_equals_encoding_whole_texts(name, by_word, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 150_000)
    tokenizer_json = (
        Path(queries.get_tokenizer_path()).with_stem(name).read_text(encoding="utf-8")
    )
    assert supports_word_splitting(tokenizer_json) == by_word
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [*"    \n\n\t\r\x0b\x1c\x85\xa0   　'sa1.,!éЖ×’送\0", "<|endoftext|>"]
    encoder = Encoder(tokenizer_json, by_word)
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)
        ]
        token_ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
        for text, (start, stop) in zip(texts, pairwise(offsets), strict=True):
            assert (
                token_ids[start:stop].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )
    assert encoder.encode(pa.array(["", ""]))[1].tolist() == [0, 0, 0]


def test_pieces_meet_min_fill_or_belong_to_smallest_size_class():
    default_config = HarmonicPackingConfig()
    no_min_fill_config = HarmonicPackingConfig(min_fill=0)
    for num_tokens in range(1, 10_001):
        lengths = default_config.cut(num_tokens)
        assert sum(lengths) == num_tokens and len(lengths) <= num_tokens // 2048 + 3
        assert all(
            n <= 2048 // 12 or n >= 0.95 * (2048 // (2048 // n)) for n in lengths
        )
        assert no_min_fill_config.cut(num_tokens)[-1] == (num_tokens - 1) % 2048 + 1


def test_sequences_are_packed_by_size_class_regardless_of_partitioning(spark):
    rng = random.Random(2)
    config = HarmonicPackingConfig(capacity=100, classes=6)
    rows = [(n, 0, 33 if n % 3 == 0 else rng.randint(1, 100)) for n in range(3000)]
    pieces_df = make_df(spark, rows, "doc_id long, start long, length long")
    assigned_rows = assign_sequences(pieces_df, config).collect()
    assert sorted(row[:3] for row in assigned_rows) == rows
    underfilled_counts = Counter()
    for sequence in group_by_sequence(assigned_rows, 100):
        [size_class] = {min(100 // piece.length, 6) for piece in sequence}
        num_tokens = sum(piece.length for piece in sequence)
        underfilled_counts[size_class] += (
            len(sequence) != size_class
            if size_class < 6
            else num_tokens <= 100 - 2 * 16
        )
    assert max(underfilled_counts.values()) <= 1

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    reassigned_df = assign_sequences(
        make_df(other_session, rows[::-1], pieces_df.schema), config
    )
    assert sorted(reassigned_df.collect()) == sorted(assigned_rows)


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    rng = random.Random(3)
    config = HarmonicPackingConfig(capacity=96)
    rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 40_000)]), (None, "no id")]
    rows += [(50, generate_text(rng, 30))] * 3
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(table(spark, rows)),
        queries.get_tokenizer_path(),
        1,
        config,
    )
    assigned_df = assign_sequences(with_conflicting_columns(pieces_df), config)
    sequences_by_id = {
        row.sequence_id: row
        for row in assemble_sequences(assigned_df, 7, config).collect()
    }

    actual = Counter()
    for sequence_id, sequence in enumerate(
        group_by_sequence(assigned_df.collect(), 96)
    ):
        token_ids = np.frombuffer(sequences_by_id[sequence_id].ids, "<u4").tolist()
        num_tokens = sequences_by_id[sequence_id].tokens
        assert token_ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [7] * (96 - num_tokens)
        )
        assert sequences_by_id[sequence_id].offsets == [
            piece.offset for piece in sequence
        ]
        for piece in sequence:
            piece_token_ids = token_ids[piece.offset : piece.offset + piece.length]
            actual.update(
                (piece.doc_id, *token)
                for token in enumerate(piece_token_ids, piece.start)
            )
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*ids_of(text), 1])
    )


def test_empty_input_returns_empty_output(spark):
    assigned_df = assign_sequences(
        tokenize_into_pieces(documents(spark, []), queries.get_tokenizer_path(), 1)
    )
    assert assigned_df.isEmpty() and assemble_sequences(assigned_df, 0).isEmpty()


def test_query_covers_every_token_with_little_padding(spark, medium_dir, ids_of):
    docs = queries.read_table(spark, medium_dir, "documents").collect()
    tokens_by_doc = {
        row.doc_id: np.array([*ids_of(row.text), 1], "<u4") for row in docs
    }
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    packed_token_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_token_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert packed_token_counts.total() > 0.96 * 2048 * len(
        group_by_sequence(pieces, 2048)
    )
