"""Anomaly scoring of transfers against each sender's historical behaviour.

Baselines are leave-one-out: a transfer is compared with its sender's *other* transfers, so an
outlier cannot bias its own baseline. To handle senders with little history, baselines are smoothed
towards the global statistics with a prior equivalent to a few average transfers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    expm1,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from remitlake.functions.text import finite
from remitlake.jobs import job
from remitlake.operators.frames import broadcast_if_small
from remitlake.operators.skew import lookup_join
from remitlake.plans.conversion import filter_dated_transactions, read_converted
from remitlake.sources.scratch import materialize

ANOMALY_THRESHOLD = 8.0
_PRIOR_TRANSFER_COUNT = 3
# Variance floor: avoids extreme z-scores for senders who always pay the same amount.
_MIN_LOG_VARIANCE = 0.05
_HOURS_PER_DAY_PART = 6
_CATEGORICAL_FEATURES = ("currency_code", "transaction_type", "day_part")
_IDENTITY_COLUMNS = [
    "operation_id",
    "sender",
    "receiver",
    "currency_code",
    "transaction_type",
]


def score_transfers(
    converted_df: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute an anomaly score for each distinct transfer with a timestamp and a USD amount.

    ``score`` is the transfer's surprisal in nats: the per-sender rarity of its currency, type and
    day part, plus half the square of ``size_z``, the z-score of its log size relative to
    ``usual_size``. Only positive z-scores contribute, since smaller transfers do not cause spikes.
    ``main_reason`` names the largest score component. ``excess_share_of_day`` is the fraction of
    daily gross due to the amount above the usual size, across all ``copies`` of the transfer; sort
    by it to explain a spike.
    """
    transfers = materialize(
        filter_dated_transactions(converted_df)
        .filter(finite(col("size")).isNotNull())
        .groupBy(*_IDENTITY_COLUMNS, "transaction_dt", "day", "size")
        .agg(count("*").alias("copies"))
        .withColumn("log_size", log1p("size"))
        .withColumn("day_part", floor(hour("transaction_dt") / _HOURS_PER_DAY_PART))
    )
    gross = col("size") * col("copies")
    daily_totals = broadcast_if_small(
        transfers.groupBy("day").agg(F.sum(gross).alias("day_gross"))
    )
    global_stats = transfers.agg(avg("log_size"), var_pop("log_size")).first()
    log_mean, log_stddev = _expected_log_size(*(stat or 0.0 for stat in global_stats))

    size_z = (col("log_size") - log_mean) / log_stddev
    score_terms = {"size": greatest(size_z, lit(0.0)) ** 2 / 2}
    score_terms |= {
        feature: _category_rarity(feature) for feature in _CATEGORICAL_FEATURES
    }
    reasons = [
        struct(term.alias("part"), lit(name).alias("name"))
        for name, term in score_terms.items()
    ]
    score = sum(score_terms.values())
    excess = greatest(gross - expm1(log_mean) * col("copies"), lit(0.0))
    return (
        lookup_join(
            transfers, materialize(build_sender_profiles(transfers)), ["sender"]
        )
        .join(daily_totals, "day")
        .select(
            *_IDENTITY_COLUMNS,
            "transaction_dt",
            "copies",
            "size",
            expm1(log_mean).alias("usual_size"),
            (col("transfers") - 1).alias("other_transfers"),
            size_z.alias("size_z"),
            score.alias("score"),
            greatest(*reasons)["name"].alias("main_reason"),
            (score >= threshold).alias("is_unusual"),
            try_divide(excess, "day_gross").alias("excess_share_of_day"),
        )
    )


def build_sender_profiles(transfers: DataFrame) -> DataFrame:
    """Aggregate log-size moments and categorical feature value counts per sender."""
    moment_columns = ("transfers", "log_sum", "log_squares")
    category_stats = (
        transfers.groupBy("sender", *_CATEGORICAL_FEATURES)
        .agg(count("*"), F.sum("log_size"), F.sum(col("log_size") ** 2))
        .toDF("sender", *_CATEGORICAL_FEATURES, *moment_columns)
        .select(
            "*",
            posexplode(array(*map(_category_key, _CATEGORICAL_FEATURES))).alias(
                "habit", "key"
            ),
        )
        .groupBy("sender", "habit", "key")
        .agg(*[F.sum(name).alias(name) for name in moment_columns])
    )

    def get_feature_stat(feature_index: int, name: str) -> Column:
        return when(col("habit") == feature_index, col(name))

    return category_stats.groupBy("sender").agg(
        *[F.sum(get_feature_stat(0, name)).alias(name) for name in moment_columns],
        *[
            F.max(get_feature_stat(i, "transfers")).alias(f"top_{feature}")
            for i, feature in enumerate(_CATEGORICAL_FEATURES)
        ],
        map_from_entries(collect_list(struct("key", "transfers"))).alias(
            "habit_counts"
        ),
    )


def _category_key(habit: str) -> Column:
    return concat_ws("=", lit(habit), habit)


def _expected_log_size(
    global_mean: float, global_variance: float
) -> tuple[Column, Column]:
    """Return the sender's smoothed leave-one-out mean and standard deviation of log size."""
    weight = col("transfers") - 1 + _PRIOR_TRANSFER_COUNT
    prior_squares = _PRIOR_TRANSFER_COUNT * (global_variance + global_mean**2)
    mean = (
        col("log_sum") - col("log_size") + _PRIOR_TRANSFER_COUNT * global_mean
    ) / weight
    variance = (
        col("log_squares") - col("log_size") ** 2 + prior_squares
    ) / weight - mean**2
    return mean, sqrt(greatest(variance, lit(_MIN_LOG_VARIANCE)))


def _category_rarity(habit: str) -> Column:
    """Return the smoothed log frequency ratio of the sender's mode to this transfer's value."""
    return log(
        (col(f"top_{habit}") + 1) / (col("habit_counts")[_category_key(habit)] + 1)
    )


@job
def unusual_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transfers against sender baselines to find the outliers behind turnover spikes."""
    return score_transfers(read_converted(spark, data_dir))
