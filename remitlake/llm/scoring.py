"""Score a corpus with language models trained on a subset of it.

The models are tables that grow with the corpus, so they are never collected or broadcast. Instead,
the corpus is split into blocks, and each block emits its distinct byte n-grams and words with their
training counts. These are aggregated into the models and joined back, so each block is scored with
only the model entries it needs. A word costs one row per block regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.pandas.types import from_arrow_schema

from remitlake.llm.batches import (
    Tokens,
    slice_batches,
    encode_tokens,
    flatten_text_bytes,
    lengths_to_offsets,
    split_words,
)
from remitlake.llm.columns import text_or_empty
from remitlake.llm.context_tree import MAX_DEPTH, compute_byte_log_probabilities
from remitlake.operators.frames import union_all
from remitlake.sources.scratch import materialize, materialize_result

BLOCK_BYTES = 32 << 20

# Text boundary sentinels: this byte never occurs in UTF-8, and real words are never empty.
_BOUNDARY_BYTE = b"\xff"
_END_WORD = ""

_BLOCK_ROWS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_id": pa.int64(),
        "trains": pa.bool_(),
        "text": pa.string(),
        "gram": pa.int64(),
        "word": pa.string(),
        "count": pa.int64(),
    }
)
_SUMS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "trains": pa.bool_(),
        "n_bytes": pa.int64(),
        "log_p": pa.float64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
    }
)


def score_documents(
    docs: DataFrame, is_training: Column, depth: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each ASCII-lowercased ``text`` with models trained on the ``is_training`` rows.

    Each output row has ``doc_id``, ``held_out``, and:

    - ``score``: the log10 probability of the text's bytes plus an end marker, under context-tree
      weighting with ``depth`` bytes of context. ``bits_per_byte`` is their mean code length.
    - ``base_score``: the log10 probability of its ``n_tokens`` tokens (words plus an end marker),
      under an add-one smoothed unigram model trained on ``train_tokens`` tokens. ``n_known`` counts
      the text's in-vocabulary tokens.

    Null text is treated as empty, empty text is scored on its end marker alone, and long texts are
    not truncated. Duplicate rows and rows without an id are scored and used for training like any
    other. Rows with a null ``is_training`` are held out. Without training rows, all bytes are
    equally likely. Empty input gives empty output, and other columns are ignored. ``block_bytes``
    controls task size and does not affect the result.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from 0 to {MAX_DEPTH}")

    def emit_block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _emit_block_rows(batches, depth, block_bytes)

    def score_block(texts: pa.Table, model_entries: pa.Table) -> pa.Table:
        return _score_block(texts, model_entries, depth)

    texts_df = docs.select(
        col("doc_id").cast("long"),
        coalesce(is_training, lit(False)).alias("trains"),
        text_or_empty().alias("text"),
    )
    blocks_df = texts_df.mapInArrow(
        emit_block_rows, from_arrow_schema(_BLOCK_ROWS_SCHEMA)
    )
    block_rows = materialize(blocks_df, compression="zstd")
    word_counts, train_tokens, vocab_size = _join_word_counts(
        block_rows.where("word IS NOT NULL")
    )
    model_entries = union_all(
        [
            _join_gram_probabilities(block_rows.where("gram IS NOT NULL"), depth),
            word_counts,
        ]
    )
    sums_df = (
        block_rows.where("trains IS NOT NULL")
        .select("block", *texts_df.columns)
        .groupBy("block")
        .cogroup(model_entries.withColumnRenamed("block", "asker").groupBy("asker"))
        .applyInArrow(score_block, from_arrow_schema(_SUMS_SCHEMA))
    )
    log_total = math.log10(train_tokens + vocab_size + 1)
    return sums_df.select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        (col("log_p") / math.log(10)).alias("score"),
        (-col("log_p") / math.log(2) / col("n_bytes")).alias("bits_per_byte"),
    )


def _join_gram_probabilities(block_ngrams: DataFrame, depth: int) -> DataFrame:
    def build_model() -> DataFrame:
        counts = block_ngrams.groupBy("gram").agg(F.sum("count").alias("count"))
        return compute_byte_log_probabilities(materialize(counts), depth)

    model = materialize_result(block_ngrams.sparkSession, build_model)
    return block_ngrams.select("block", "gram").join(model, "gram")


def _join_word_counts(block_words: DataFrame) -> tuple[DataFrame, int, int]:
    """Return global counts of each block's known words, total training tokens and vocab size."""
    word_window = Window.partitionBy("word")
    totals_df = block_words.select(
        "block",
        "word",
        F.sum("count").over(word_window).alias("count"),
        (col("block") == F.min("block").over(word_window)).alias("is_first"),
    )
    word_counts = materialize(totals_df.where("count > 0"), compression="zstd")
    train_tokens, vocab_size = (
        word_counts.where("is_first").agg(F.sum("count"), count("*")).first()
    )
    return word_counts.drop("is_first"), train_tokens or 0, vocab_size


def extract_byte_ngrams(texts: pa.Array, depth: int) -> Tokens:
    """Return an n-gram for each byte and end marker, including the ``depth`` preceding bytes."""
    prefix, suffix, separator = pa.array(
        [_BOUNDARY_BYTE * depth, _BOUNDARY_BYTE, b""], pa.large_binary()
    )
    padded = pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()), suffix, separator
    )
    data, offsets = flatten_text_bytes(padded)
    ngrams = data.astype(np.int64)
    for lag in range(1, depth + 1):
        ngrams[lag:] |= np.left_shift(data[:-lag], 8 * lag, dtype=np.int64)
    is_predicted = np.ones(len(data), bool)
    is_predicted[np.add.outer(offsets[:-1], np.arange(depth))] = False
    return encode_tokens(
        pa.array(ngrams[is_predicted]), lengths_to_offsets(np.diff(offsets) - depth)
    )


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    block, size = [], 0
    for batch in slice_batches(slice_batches(batches, max_bytes)):
        if block and size + batch.nbytes > max_bytes:
            yield block
            block, size = [], 0
        block.append(batch)
        size += batch.nbytes
    if block:
        yield block


def _build_block_batch(block_id: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    provided = {"block": pa.repeat(block_id, n_rows), **columns}
    arrays = [
        provided.get(field.name, pa.nulls(n_rows)).cast(field.type)
        for field in _BLOCK_ROWS_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_BLOCK_ROWS_SCHEMA)


def _emit_block_rows(
    batches: Iterator[pa.RecordBatch], depth: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield three row types per block: lowercased texts, n-gram counts and word counts."""
    for block_index, block_batches in enumerate(
        _group_into_blocks(batches, block_bytes)
    ):
        block_id = TaskContext.get().partitionId() << 32 | block_index
        partial_counts: dict[str, list[pa.Table]] = {"gram": [], "word": []}
        for batch in block_batches:
            texts = pc.ascii_lower(batch["text"])
            is_training = batch["trains"]
            yield _build_block_batch(
                block_id,
                {"doc_id": batch["doc_id"], "trains": is_training, "text": texts},
            )
            is_training = is_training.to_numpy(zero_copy_only=False)
            for kind, tokens in (
                ("gram", extract_byte_ngrams(texts, depth)),
                ("word", split_words(texts)),
            ):
                partial_counts[kind].append(
                    pa.table({kind: tokens.distinct, "n": tokens.counts(is_training)})
                )
            end_counts = {
                "word": pa.array([_END_WORD], texts.type),
                "n": [int(is_training.sum())],
            }
            partial_counts["word"].append(pa.table(end_counts))
        for kind, tables in partial_counts.items():
            grouped = pa.concat_tables(tables).group_by(kind, use_threads=False)
            for totals in grouped.aggregate([("n", "sum")]).to_batches():
                yield _build_block_batch(
                    block_id, {kind: totals[kind], "count": totals["n_sum"]}
                )


def _look_up(
    tokens: pa.Array, keys: pa.ChunkedArray, values: pa.ChunkedArray
) -> np.ndarray:
    """Return the value for each token, or 0 if the token is not in ``keys``."""
    return values.take(pc.index_in(tokens, keys)).fill_null(0).to_numpy()


def _score_block(texts: pa.Table, model_entries: pa.Table, depth: int) -> pa.Table:
    log_probs = (
        model_entries.select(["gram", "log_p"]).drop_null().combine_chunks().columns
    )
    vocabulary = (
        model_entries.select(["word", "count"]).drop_null().combine_chunks().columns
    )
    [end_count] = _look_up(pa.array([_END_WORD], vocabulary[0].type), *vocabulary)
    result_batches = []
    for batch in slice_batches(texts.to_batches()):
        ngrams = extract_byte_ngrams(batch["text"], depth)
        words = split_words(batch["text"])
        counts = _look_up(words.distinct, *vocabulary)
        columns = {
            "doc_id": batch["doc_id"],
            "trains": batch["trains"],
            "n_bytes": np.diff(ngrams.offsets),
            "log_p": ngrams.totals(_look_up(ngrams.distinct, *log_probs)),
            "n_tokens": np.diff(words.offsets) + 1,
            "n_known": words.totals(counts > 0) + (end_count > 0),
            "log_counts": words.totals(np.log10(counts + 1))
            + math.log10(end_count + 1),
        }
        result_batches.append(pa.record_batch(columns, schema=_SUMS_SCHEMA))
    return pa.Table.from_batches(result_batches, _SUMS_SCHEMA)
