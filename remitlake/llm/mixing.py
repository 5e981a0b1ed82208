"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate (its expected number of copies) such that every source meets its
target word count, while minimizing the KL divergence from taking each document once. The solution
is the exponential tilt ``min(max_copies, exp(tilt * size))``, with one multiplier per source. The
multipliers are found by applying Newton's method to the convex dual.

The mix is therefore described by one row per source. If that table can be broadcast, it is applied
without shuffling the texts; otherwise, large sources are salted. Every pass uses map-side
aggregation, so no single task limits the size or the number of sources.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    nanvl,
    struct,
    try_divide,
    when,
)

from remitlake.llm.columns import (
    unpack_input_columns,
    count_words,
    pack_input_columns,
    get_shuffle_partitions,
    text_or_empty,
    uniform,
)
from remitlake.operators.ordered import with_global_row_index
from remitlake.operators.skew import lookup_join
from remitlake.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
    materialize_result,
)

_TOLERANCE = 1e-6
_NO_COPIES_TILT = -1000.0
_MIN_PROBABILITY = 1e-9


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` per ``source``, cycling ``pattern`` in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    weight = lit([float(value) for value in pattern])[col("place") % len(pattern)]
    indexed = with_global_row_index(sources, "place", asc_nulls_last("source"))
    return indexed.select("source", weight.alias("weight"))


def plan_copies(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add the number of ``copies`` to sample for each row. Requires ``doc_id`` and ``source``.

    A budget of ``total_share`` times the corpus size is split across sources by ``weight``. Each
    ``target`` is capped at ``max_copies`` times its ``source_size``, and the excess is
    redistributed. ``size`` defaults to the word count of ``text``. ``copies`` is ``rate`` rounded
    up or down, and ``taken`` is copies times size, which sums to the target to within half a
    document. The result is deterministic.

    A null source is treated as a regular source. Sources without a positive weight and null or
    empty texts get no copies; long texts are not truncated. Rows with the same id (including null),
    source and size are counted separately but rounded identically. Empty input gives empty output.
    Other columns pass through unless an output column of the same name overwrites them.
    """
    if max_copies < 1 or total_share < 0:
        raise ValueError("max_copies must be at least 1 and total_share at least 0")
    size = (
        count_words(text_or_empty())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    rows = pack_input_columns(
        docs, group=_source_join_key(), size=size, draw=uniform(lit(seed), "doc_id")
    )

    def build_source_plan() -> DataFrame:
        sizes = materialize(rows.drop("row"))
        histogram = materialize(
            sizes.groupBy("group", "size").agg(F.sum("size").alias("words"))
        )
        targets = _allocate_word_targets(histogram, weights, total_share, max_copies)
        return _with_cutoffs(
            sizes, _balance(histogram, targets, max_copies), max_copies
        )

    rate = _sampling_rate(max_copies)
    should_round_up = (_pareto_priority(rate) < col("cutoff")) | (
        (_pareto_priority(rate) == col("cutoff")) & col("takes_cutoff")
    )
    copies = when(should_round_up, ceil(rate)).otherwise(floor(rate))
    return unpack_input_columns(
        lookup_join(
            rows, materialize_result(docs.sparkSession, build_source_plan), ["group"]
        ),
        **{name: col(name) for name in ("size", "source_size", "target")},
        taken=copies * col("size"),
        copies=copies.cast("int"),
        rate=rate,
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options: object) -> DataFrame:
    """Repeat each row, unchanged, by the copy count that `plan_copies` gives for ``options``."""
    rows = pack_input_columns(
        docs, doc_id=col("doc_id"), source=col("source"), text=col("text")
    )
    planned = plan_copies(rows, weights, **options)
    return planned.select(inline(array_repeat("row", col("copies"))))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").alias("source"))


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _exact_sum(values: Column, scale: int = 12) -> Column:
    """Sum as fixed-scale decimals so that the result does not depend on row order."""
    return F.sum(values.cast(f"decimal(38,{scale})")).cast("double")


def _allocate_word_targets(
    histogram: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weighted water-filling; ``level`` is words per unit of weight.

    Each iteration splits the budget left by the capped sources among the uncapped ones. This is
    Newton's method on a concave piecewise-linear function, so the level increases monotonically
    and converges exactly after a few aggregations.
    """
    weight = col("weight")
    size = col("source_size")
    group_weights = weights.groupBy(_source_join_key().alias("group")).agg(
        F.max(weight).alias("weight")
    )
    sources, max_weight = materialize_with_metrics(
        histogram.groupBy("group")
        .agg(F.sum("words").alias("source_size"))
        .join(group_weights, "group", "left")
        .withColumn(
            "weight", greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
        ),
        coalesce(F.max(weight), lit(0.0)),
    )
    weight = weight / (max_weight or 1.0)
    cap = size.cast("double") * max_copies
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size)),
            _exact_sum(when(~is_capped, weight), 28),
        ).first()
        remaining_words = total_share * (total_words or 0) - max_copies * (
            capped_words or 0
        )
        if not uncapped_weight or remaining_words / uncapped_weight <= level:
            return sources.select(
                "group", size, least(cap, level * weight).alias("target")
            )
        level = remaining_words / uncapped_weight


def _balance(histogram: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Add the ``tilt`` at which each source's expected word count equals its target.

    The dual's gradient is expected words minus target, and its Hessian is diagonal, so a single
    aggregation yields all Newton steps. Steps outside the root's bracket fall back to bisection.
    """
    target, tilt, low, high = map(col, ("target", "tilt", "low", "high"))
    gradient = col("gradient")
    expected_words = _sampling_rate(max_copies) * col("words")
    max_tilt = math.log(max_copies) + 1
    initial_tilt = (
        when(target <= 0, _NO_COPIES_TILT)
        .when(target >= max_copies * col("source_size"), max_tilt)
        .otherwise(0.0)
    )
    min_tilt = least(log(try_divide(target, col("source_size"))), lit(0.0)) - 1
    is_uncapped = tilt * col("size") <= math.log(max_copies)
    is_unconverged = F.abs(gradient) > _TOLERANCE * greatest(target, lit(1.0))
    newton_tilt = tilt - try_divide(gradient, col("curvature"))
    next_tilt = when((newton_tilt > low) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )

    loop = IterationState(histogram.sparkSession)
    initial_state = targets.withColumns(
        {"tilt": initial_tilt, "low": min_tilt, "high": lit(max_tilt)}
    )
    state, num_unconverged = loop.advance(initial_state, count("*"))
    while num_unconverged:
        derivatives = (
            histogram.join(state, "group")
            .groupBy(*initial_state.columns)
            .agg(
                (_exact_sum(expected_words) - target).alias("gradient"),
                _exact_sum(when(is_uncapped, expected_words * col("size"))).alias(
                    "curvature"
                ),
            )
        )
        bracketed = derivatives.withColumns(
            {
                "low": when(gradient < 0, tilt).otherwise(low),
                "high": when(gradient > 0, tilt).otherwise(high),
            }
        )
        next_state = bracketed.withColumn(
            "tilt", when(is_unconverged, next_tilt).otherwise(tilt)
        )
        state, num_unconverged = loop.advance(next_state, count_if(is_unconverged))
    return state.select(*targets.columns, "tilt")


def _pareto_priority(rate: Column) -> Column:
    """Return the Pareto sampling priority (Rosén, 1997); lower values are rounded up first.

    The priority is negative with probability equal to the fractional part of the rate.
    """

    def log_odds(probability: Column) -> Column:
        return log(
            (probability + _MIN_PROBABILITY) / (1 - probability + _MIN_PROBABILITY)
        )

    return log_odds(col("draw")) - log_odds(rate - floor(rate))


def _with_cutoffs(sizes: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Add the priority ``cutoff`` for rounding up that brings each source closest to its target.

    A histogram locates the narrow priority band containing the cutoff, so only that band is sorted.
    """
    rate = _sampling_rate(max_copies)
    size = col("size")
    band = floor(col("priority") * get_shuffle_partitions(sizes.sparkSession))
    rows = lookup_join(sizes, sources, ["group"]).select(
        "group",
        "target",
        _pareto_priority(rate).alias("priority"),
        (floor(rate) * size).alias("sure"),
        ((ceil(rate) - floor(rate)) * size).alias("words"),
    )
    band_totals = (
        rows.groupBy("group", "target", band.alias("band"))
        .agg(F.sum("words").alias("words"), F.sum("sure").alias("sure"))
        .withColumn(
            "wanted", col("target") - F.sum("sure").over(Window.partitionBy("group"))
        )
    )
    cutoff_bands = materialize(
        _find_cutoff_cells(band_totals, "band").select("group", "band", "wanted")
    )
    priority_totals = (
        lookup_join(rows.withColumn("band", band), cutoff_bands, ["group", "band"])
        .groupBy("group", "wanted", col("priority").alias("cutoff"))
        .agg(F.sum("words").alias("words"))
    )
    is_cutoff_inclusive = (2 * col("wanted") >= col("words")).alias("takes_cutoff")
    cutoffs = _find_cutoff_cells(priority_totals, "cutoff").select(
        "group", "cutoff", is_cutoff_inclusive
    )
    return sources.join(cutoffs, "group", "left")


def _find_cutoff_cells(cells: DataFrame, order_col: str) -> DataFrame:
    """Return each group's last cell starting within the ``wanted`` budget, with the budget left."""
    group_window = Window.partitionBy("group")
    preceding_words = F.sum("words").over(group_window.orderBy(order_col)) - col(
        "words"
    )
    return (
        cells.filter(col("words") > 0)
        .withColumn("wanted", greatest(col("wanted"), lit(0.0)) - preceding_words)
        .filter(col("wanted") >= 0)
        .withColumn("last", F.max(order_col).over(group_window))
        .filter(col(order_col) == col("last"))
    )
