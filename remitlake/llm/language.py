"""Language identification with a mixture model, based on Lui, Lau and Baldwin (2014).

Each word in a text is assumed to come from one of several languages, with a likelihood computed
from its byte n-grams. Expectation-maximization (EM) estimates the language proportions. Languages
are then selected greedily, largest proportion first, as long as the log-likelihood gain exceeds a
penalty.

N-grams are hashed into a fixed number of buckets, so the model takes one megabyte per language
regardless of corpus size. Training shuffles only bucket counts, and prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from remitlake.llm.batches import (
    SLICE_BYTES,
    Tokens,
    slice_batches,
    flatten_text_bytes,
    lengths_to_offsets,
    segment_sums,
    split_words,
)
from remitlake.llm.columns import (
    unpack_input_columns,
    pack_input_columns,
    text_or_empty,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_ORDERS, _BUCKET_BITS = 4, 16
_BUCKETS = _ORDERS << _BUCKET_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_POOLED_SHARE = 0.01
# Any word may be a proper name or a loanword, so no single word should rule out a language.
_MIN_LIKELIHOOD = 1e-4
_PRIOR_WORDS = 0.5
_TOLERANCE = 1e-4
_MIXTURE_SCHEMA = (
    "lang_pred string, score double, languages array<string>, proportions array<double>"
)


class LanguageModel(NamedTuple):
    """Language labels in code point order, and each language's log-probability per bucket."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_languages(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of each full ``text``, grouped by ``lang``.

    Rows with a null or ``und`` language, or with no letters, are skipped. Duplicate rows count each
    time, and other columns are ignored. Raises ValueError for more than `MAX_LANGUAGES` languages.
    """
    labeled_docs = docs.select(col("lang").cast("string"), _valid_text().alias("text"))
    labeled_docs = labeled_docs.filter(col("lang") != UNDETERMINED)
    if labeled_docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the lang column has more than {MAX_LANGUAGES} values")
    partial_counts = labeled_docs.mapInArrow(
        _count_ngrams, "lang string, bucket long, count long"
    )
    table = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(table["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _BUCKETS), np.float32)
    language_indices = pc.index_in(
        table["lang"], pa.array(languages, table["lang"].type)
    )
    counts[language_indices.to_numpy(), table["bucket"].to_numpy()] = table[
        "count"
    ].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True)
    # Smooth towards the pooled distribution so rare n-grams do not favor low-resource languages.
    pooled_probs = probs.sum(axis=0) / max(len(languages), 1) + _POOLED_SHARE / _BUCKETS
    return LanguageModel(
        languages, np.log((1 - _POOLED_SHARE) * probs + _POOLED_SHARE * pooled_probs)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Add language predictions to each row, based only on its ``text`` column.

    ``languages`` and ``proportions`` describe the selected mixture, largest first. Each additional
    language must raise the log-likelihood by more than ``penalty`` plus half the log of the word
    count. ``lang_pred`` is the top language, and ``score`` (0 to 1) is its proportion in the
    mixture fitted over all languages. Ties go to the language that sorts first.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Long texts are not truncated, duplicate rows get the same prediction, and empty
    input gives empty output. Other columns pass through unless a result column has the same name,
    in which case it replaces them.
    """
    languages = model.languages
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    slice_bytes = 4 * SLICE_BYTES // max(len(languages), 4)

    @arrow_udf(_MIXTURE_SCHEMA)
    def predict_mixture(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(languages, broadcast_log_probs.value)
        slices = slice_batches([pa.record_batch({"text": texts})], slice_bytes)
        return pa.concat_arrays(
            [_identify_batch(chunk["text"], local_model, penalty) for chunk in slices]
        )

    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
    predictions = pack_input_columns(
        docs, mixture=predict_mixture.asNondeterministic()(_valid_text())
    )
    field_names = predictions.schema["mixture"].dataType.names
    return unpack_input_columns(
        predictions, **{name: col("mixture")[name] for name in field_names}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, where `identify_languages` scores a language at least ``min_score``."""
    predictions = identify_languages(pack_input_columns(docs, text=col("text")), model)
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_confident).select("row.*")


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _extract_normalized_words(texts: pa.Array) -> Tokens:
    """Extract words containing a letter, lowercased and stripped to Unicode letters and marks."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM]+", ""
    )
    encoded = normalized.dictionary_encode()
    codes = encoded.indices.to_numpy()[words.codes]
    has_letter = pc.match_substring_regex(encoded.dictionary, r"\pL")
    word_mask = has_letter.to_numpy(zero_copy_only=False)[codes]
    return Tokens(
        encoded.dictionary,
        codes[word_mask],
        lengths_to_offsets(segment_sums(word_mask, words.offsets)),
    )


def _ngram_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the n-gram ending at each byte, per order, and the word offsets.

    Each word is left-padded with spaces and has one trailing space.
    """
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    data, offsets = flatten_text_bytes(
        pc.binary_join_element_wise(words, space, separator)
    )
    position = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    ngram = np.zeros(len(data), np.uint32)
    buckets = np.empty((_ORDERS, len(data)), np.intp)
    for lag in range(_ORDERS):
        lagged_bytes = np.where(position >= lag, np.roll(data, lag), ord(" "))
        ngram |= lagged_bytes.astype(np.uint32) << 8 * lag
        buckets[lag] = (ngram * _GOLDEN_RATIO >> 32 - _BUCKET_BITS) + (
            lag << _BUCKET_BITS
        )
    return buckets, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique():
            counts = counts_by_language.setdefault(language.as_py(), np.zeros(_BUCKETS))
            for chunk in slice_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                words = _extract_normalized_words(chunk["text"])
                buckets, offsets = _ngram_buckets(words.distinct)
                occurrences = np.bincount(words.codes, minlength=len(words.distinct))
                weights = np.repeat(occurrences.astype(float), np.diff(offsets))
                for order_buckets in buckets:
                    counts += np.bincount(order_buckets, weights, _BUCKETS)
    for language, counts in counts_by_language.items():
        nonzero_buckets = np.flatnonzero(counts)
        columns = [
            pa.repeat(language, len(nonzero_buckets)),
            nonzero_buckets,
            counts[nonzero_buckets].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "bucket", "count"])


def _word_likelihoods(words: Tokens, model: LanguageModel) -> np.ndarray:
    """Return each word's likelihood per language, relative to its most likely language."""
    buckets, offsets = _ngram_buckets(words.distinct)
    byte_log_probs = sum(
        model.log_probabilities.take(order_buckets, axis=1) for order_buckets in buckets
    )
    word_log_probs = segment_sums(byte_log_probs, offsets) / _ORDERS
    return (np.exp(word_log_probs - word_log_probs.max(axis=0)) + _MIN_LIKELIHOOD).take(
        words.codes, axis=1
    )


def fit_proportions(
    likelihoods: np.ndarray, lengths: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all texts at once and return their language proportions and log-likelihoods.

    Rows are languages; columns are words in ``likelihoods`` and texts in ``initial_weights``.
    Languages with zero initial weight stay at zero. Convergence is checked separately per text.
    """
    prior = _PRIOR_WORDS * (initial_weights > 0) / (initial_weights > 0).sum(axis=0)
    proportions = (initial_weights / initial_weights.sum(axis=0)).astype(np.float32)
    active_texts = np.arange(len(lengths))
    active_likelihoods = likelihoods
    is_active = (initial_weights > 0).sum(axis=0) > 1
    while is_active.any():
        if not is_active.all():
            active_likelihoods = active_likelihoods.compress(
                is_active.repeat(lengths[active_texts]), axis=1
            )
            active_texts = active_texts[is_active]
        joint = np.repeat(
            proportions.take(active_texts, axis=1), lengths[active_texts], axis=1
        )
        joint *= active_likelihoods
        joint /= joint.sum(axis=0)
        starts = lengths_to_offsets(lengths[active_texts])[:-1]
        expected_counts = (
            np.add.reduceat(joint, starts, axis=1, dtype=float) + prior[:, active_texts]
        )
        new_proportions = expected_counts / expected_counts.sum(axis=0)
        is_active = (
            np.abs(new_proportions - proportions[:, active_texts]).max(axis=0)
            > _TOLERANCE
        )
        proportions[:, active_texts] = new_proportions
    mixture_likelihoods = (np.repeat(proportions, lengths, axis=1) * likelihoods).sum(
        axis=0
    )
    return proportions, segment_sums(
        np.log(mixture_likelihoods).astype(float), lengths_to_offsets(lengths)
    )


def _select_languages(
    likelihoods: np.ndarray,
    lengths: np.ndarray,
    full_mixture: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Greedily select languages from ``full_mixture`` and return their refitted proportions."""
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    best_mixture = np.zeros_like(full_mixture)
    best_scores = np.full(len(lengths), -np.inf)
    active_texts = np.arange(len(lengths))
    for num_languages in range(1, len(full_mixture) + 1):
        word_counts = lengths[active_texts]
        initial_weights = (full_mixture * (ranks < num_languages))[:, active_texts]
        proportions, log_likelihoods = fit_proportions(
            likelihoods, word_counts, initial_weights
        )
        penalized_scores = log_likelihoods - num_languages * (
            penalty + np.log(word_counts) / 2
        )
        improved = penalized_scores > best_scores[active_texts]
        if not improved.any():
            break
        active_texts = active_texts[improved]
        likelihoods = likelihoods.compress(improved.repeat(word_counts), axis=1)
        best_mixture[:, active_texts], best_scores[active_texts] = (
            proportions[:, improved],
            penalized_scores[improved],
        )
    return best_mixture


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    words = _extract_normalized_words(texts)
    lengths = np.diff(words.offsets)
    # Row 0 represents UNDETERMINED, so it ranks first when all proportions are zero.
    full_mixture, best_mixture = np.zeros(
        (2, len(model.languages) + 1, len(texts)), np.float32
    )
    if model.languages and lengths.any():
        has_words = lengths > 0
        likelihoods = _word_likelihoods(words, model)
        uniform_weights = np.ones((len(model.languages), has_words.sum()), np.float32)
        full_mixture[1:, has_words], _ = fit_proportions(
            likelihoods, lengths[has_words], uniform_weights
        )
        best_mixture[1:, has_words] = _select_languages(
            likelihoods, lengths[has_words], full_mixture[1:, has_words], penalty
        )

    labels = pa.array([UNDETERMINED, *model.languages])
    ranked_indices = np.argsort(-best_mixture.T, axis=1, kind="stable")
    proportions = np.take_along_axis(best_mixture.T, ranked_indices, axis=1).astype(
        float
    )
    offsets = lengths_to_offsets((proportions > 0).sum(axis=1)).astype(np.int32)
    columns = {
        "lang_pred": labels.take(ranked_indices[:, 0]),
        "score": full_mixture[ranked_indices[:, 0], np.arange(len(texts))].astype(
            float
        ),
        "languages": pa.ListArray.from_arrays(
            offsets, labels.take(ranked_indices[proportions > 0])
        ),
        "proportions": pa.ListArray.from_arrays(offsets, proportions[proportions > 0]),
    }
    return pa.record_batch(columns).to_struct_array()
