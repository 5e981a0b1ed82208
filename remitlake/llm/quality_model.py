"""Document quality classifier that combines text features with host- and path-level priors.

A logistic regression on text statistics scores each document. The scores are aggregated by host,
and by path within a host. Each group mean is shrunk towards its parent level, with the shrinkage
estimated from the between-group variance (empirical Bayes). The path posterior then replaces the
corpus mean as the document's prior, so the site matters most when the text score is inconclusive.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_parse_url,
    when,
    xxhash64,
)

from remitlake.llm.batches import (
    Tokens,
    slice_batches,
    flatten_text_bytes,
    encode_nonempty_parts,
    segment_sums,
    split_words,
)
from remitlake.llm.columns import sample_by_hash, text_or_empty
from remitlake.operators.skew import lookup_join
from remitlake.sources.scratch import materialize

MAX_TRAINING_ROWS = 200_000

_BYTE_CLASSES = {
    "stop_share": ".,",
    "symbol_share": "".join(sorted(set(string.punctuation) - set(".,"))),
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
}
FEATURES = (
    "log_words",
    "word_length",
    "repeated_pairs",
    "repeated_lines",
    *_BYTE_CLASSES,
)
_RIDGE = 1.0
_TOLERANCE = 1e-9
_MAX_STRENGTH = 1e12
_MIN_PRIOR = 1e-3


class TextModel(NamedTuple):
    """Logistic regression model that clips each feature to its training range."""

    weights: list[float]
    intercept: float
    lowest: list[float]
    highest: list[float]
    base_rate: float

    def log_odds(self) -> Column:
        terms = zip(FEATURES, self.weights, self.lowest, self.highest, strict=True)
        products = (w * _clip(col(name), low, high) for name, w, low, high in terms)
        return sum(products, lit(self.intercept))


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host without ``www.`` and its first path segment, or nulls if unparseable."""
    host = regexp_replace(F.lower(try_parse_url(url, lit("HOST"))), r"\Awww\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), r"\A/([^/]*)/", 1)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_training_rows: int = MAX_TRAINING_ROWS,
    min_score: float = 0.5,
) -> DataFrame:
    """Predict the probability that each ``text`` is high quality.

    ``labels`` must contain ``doc_id`` and ``quality``. Each output row has ``doc_id``,
    ``text_score`` (text only), ``host_prior`` and ``path_prior`` (from the site's other documents),
    ``score`` (all three combined) and ``kept`` (``score`` is at least ``min_score``).
    The regression is fitted on a hash-based sample of at most ``max_training_rows`` labelled rows.
    The priors use all documents, taking the label where available and the text score otherwise.

    Texts that are null or have no words score 0, and long texts are not truncated. A null host or
    path forms its own group. Label rows with a null or a quality other than 0 or 1 are ignored, and
    conflicting labels are averaged. Without labels, texts score 0.5. Duplicate rows are each
    counted and get the same result. Empty input gives empty output, and other columns are ignored.
    """
    host_key = xxhash64(host, host.isNull())
    texts_df = docs.select(
        col("doc_id").cast("long"),
        host_key.alias("host"),
        xxhash64(host_key, path, path.isNull()).alias("path"),
        text_or_empty().alias("text"),
    )
    schema = ", ".join(
        ["doc_id long, host long, path long", *(f"{n} double" for n in FEATURES)]
    )
    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    features_df = materialize(
        texts_df.mapInArrow(_extract_features, schema).join(
            valid_labels, "doc_id", "left"
        )
    )

    has_words = col("log_words") > 0
    training_df = features_df.filter(has_words & col("label").isNotNull())
    model = _fit_text_model(sample_by_hash(training_df, "doc_id", max_training_rows))
    text_score = when(has_words, _logistic(col("log_odds"))).otherwise(0.0)
    scored_df = features_df.withColumn("log_odds", model.log_odds()).withColumns(
        {"text_score": text_score, "evidence": coalesce("label", text_score)}
    )
    prior_offset = _logit(col("path_prior")) - _logit(lit(model.base_rate))
    score = when(has_words, _logistic(col("log_odds") + prior_offset)).otherwise(0.0)
    return (
        with_site_priors(scored_df)
        .select(
            "doc_id", "text_score", "host_prior", "path_prior", score.alias("score")
        )
        .withColumn("kept", col("score") >= min_score)
    )


def with_site_priors(df: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior mean of ``evidence`` for each row's ``host`` and ``path``."""
    evidence = col("evidence")
    path_stats = materialize(
        df.groupBy("host", "path").agg(
            F.count("*").alias("path_rows"),
            F.sum(evidence).alias("path_sum"),
            F.sum(evidence * evidence).alias("squares"),
        )
    )
    host_stats = path_stats.groupBy("host").sum("path_rows", "path_sum", "squares")
    host_stats = materialize(
        host_stats.toDF("host", "host_rows", "host_sum", "squares")
    )
    site_stats = materialize(
        lookup_join(path_stats.drop("squares"), host_stats.drop("squares"), ["host"])
    )

    count, total, sum_squares = (
        host_stats.groupBy().sum("host_rows", "host_sum", "squares").first()
    )
    mean = total / count if count else 0.0
    variance = sum_squares / count - mean**2 if count else 0.0
    hosts_with_totals = host_stats.withColumns(
        {"all_rows": lit(count or 1), "all_sum": lit(total or 0.0)}
    )

    def posterior_mean(level: str, prior: Column, strength: float) -> Column:
        other_count = col(f"{level}_rows") - 1
        other_sum = col(f"{level}_sum") - evidence
        return (other_sum + strength * prior) / (other_count + strength)

    host_prior = posterior_mean(
        "host",
        lit(mean),
        _estimate_prior_strength(hosts_with_totals, "host", "all", variance),
    )
    path_prior = posterior_mean(
        "path",
        host_prior,
        _estimate_prior_strength(site_stats, "path", "host", variance),
    )
    return lookup_join(df, site_stats.drop("host"), ["path"]).select(
        *df.columns, host_prior.alias("host_prior"), path_prior.alias("path_prior")
    )


def _estimate_prior_strength(
    group_stats: DataFrame, level: str, parent_level: str, variance: float
) -> float:
    """Estimate the parent prior's weight, as a document pseudo-count, by the method of moments.

    The weight is the ratio of per-document evidence variance to between-group variance. The latter
    is the observed variance of the group means minus the expected sampling variance
    (Bühlmann and Straub, 1970).
    """
    group_rows = col(f"{level}_rows")
    parent_rows = col(f"{parent_level}_rows")
    deviation = (
        col(f"{level}_sum") / group_rows - col(f"{parent_level}_sum") / parent_rows
    )
    degrees_of_freedom = 1 - group_rows / parent_rows
    excess_sum_squares = F.sum(
        group_rows * deviation * deviation - variance * degrees_of_freedom
    )
    [between_variance] = group_stats.agg(
        try_divide(excess_sum_squares, F.sum(group_rows * degrees_of_freedom))
    ).first()
    if between_variance is None or between_variance <= variance / _MAX_STRENGTH:
        return _MAX_STRENGTH
    return max(variance / between_variance - 1, 1.0)


def _clip(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    probability = _clip(probability, _MIN_PRIOR, 1 - _MIN_PRIOR)
    return log(probability / (1 - probability))


def _fit_text_model(training_df: DataFrame) -> TextModel:
    """Fit a ridge-penalised logistic regression on standardised features."""
    table = training_df.select("label", *FEATURES).toArrow()
    if not table.num_rows:
        zeros = [0.0] * len(FEATURES)
        return TextModel(zeros, 0.0, zeros, zeros, 0.5)
    labels = table["label"].to_numpy()
    features = np.column_stack([table[name] for name in FEATURES])
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-6)
    inputs = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    coefs = _solve_newton(inputs, labels)
    weights = coefs[:-1] / scale
    return TextModel(
        weights.tolist(),
        float(coefs[-1] - weights @ mean),
        features.min(axis=0).tolist(),
        features.max(axis=0).tolist(),
        float((labels.sum() + 1) / (len(labels) + 2)),
    )


def _solve_newton(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise the penalised log loss by Newton's method, halving any step that increases it."""

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        return (
            np.logaddexp(0, margins).sum()
            - labels @ margins
            + _RIDGE * weights @ weights / 2
        )

    coefs = np.zeros(inputs.shape[1])
    improvement = np.inf
    while improvement > _TOLERANCE:
        current_loss = loss(coefs)
        probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + _RIDGE * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, inputs.T @ (probs - labels) + _RIDGE * coefs)
        while (improvement := current_loss - loss(coefs - step)) < -_TOLERANCE:
            step /= 2
        coefs -= step
    return coefs


def _repeated_share(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's keys that repeat an earlier one. Keys must be < 2**40."""
    lengths = np.diff(offsets)
    sorted_keys = np.sort(np.repeat(np.arange(len(lengths)) << 40, lengths) | keys)
    return segment_sums(np.diff(sorted_keys, prepend=-1) == 0, offsets) / np.maximum(
        lengths, 1
    )


def _bigram_keys(words: Tokens) -> np.ndarray:
    """Encode each word and its predecessor in the same text as a bigram key."""
    codes = words.codes.astype(np.int64) + 1
    prev_codes = np.roll(codes, 1)
    prev_codes[words.offsets[words.offsets < len(codes)]] = 0
    return (prev_codes * (len(words.distinct) + 1) + codes) % (1 << 40)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(chars.encode())] = class_id
    for batch in slice_batches(batches):
        texts = batch["text"]
        words = split_words(texts)
        lines = encode_nonempty_parts(pc.split_pattern(texts, "\n"))
        data, offsets = flatten_text_bytes(texts)
        classes, byte_counts = byte_to_class.take(data), np.maximum(np.diff(offsets), 1)
        word_counts = np.diff(words.offsets)
        word_lengths = pc.utf8_length(words.distinct).to_numpy()
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "host", "path")},
                "log_words": np.log1p(word_counts),
                "word_length": words.totals(word_lengths) / np.maximum(word_counts, 1),
                "repeated_pairs": _repeated_share(_bigram_keys(words), words.offsets),
                "repeated_lines": _repeated_share(lines.codes, lines.offsets),
                **{
                    name: segment_sums(classes == class_id, offsets) / byte_counts
                    for class_id, name in enumerate(_BYTE_CLASSES, 1)
                },
            }
        )
