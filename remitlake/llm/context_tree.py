"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) as grouped sums over byte n-grams.

A byte is predicted bit by bit. Each binary decision, identified by the byte's bit prefix, has a
tree whose nodes are the contexts of 0 to ``depth`` preceding bytes. A node averages its own
Krichevsky-Trofimov (KT) estimate and the product of its children, which yields a mixture over all
prunings of the tree. Sums are aggregated bottom-up by level, then predictions are mixed top-down.
Since a node has at most 256 children, no step has a hot key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    exp,
    explode,
    getbit,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from remitlake.sources.scratch import materialize

MAX_DEPTH = 6
_STIRLING_SHIFT = 8


def compute_byte_log_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute ``log_p``, the natural log-probability of the last byte of each stored ``gram``.

    A gram is ``depth + 1`` bytes packed into a big-endian integer. Each must appear once, with its
    ``count`` in the training texts. A gram with a count of 0 is scored without affecting the model.
    """
    gram, position = col("gram"), col("position")
    # A leading 1 bit marks the prefix length, so the prefix fits in place of the predicted byte.
    bit_prefix = call_function("shiftright", gram % 256 + 256, position + 1)
    decisions = ngrams.withColumn("position", explode(sequence(lit(0), lit(7)))).select(
        "gram",
        "count",
        (gram - gram % 256 + bit_prefix).alias("node"),
        (getbit(gram, position) == 1).alias("is_one"),
    )
    leaves = decisions.groupBy("node").agg(
        F.sum(when(col("is_one"), 0).otherwise(col("count"))).alias("zeros"),
        F.sum(when(col("is_one"), col("count")).otherwise(0)).alias("ones"),
    )
    bit_prob = when(col("is_one"), col("p_one")).otherwise(col("p_zero"))
    # Sum as decimals so that the order of the eight terms cannot affect the last digit.
    log_p = F.sum(log(bit_prob).cast("decimal(18,14)")).cast("double").alias("log_p")
    return (
        decisions.join(
            _mix_probabilities_top_down(_compute_weights_bottom_up(leaves, depth)),
            "node",
        )
        .groupBy("gram")
        .agg(log_p)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma to about ten digits using Stirling's series on a shifted argument."""
    z = x + _STIRLING_SHIFT
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    rising_factorial = math.prod(
        (x + step for step in range(1, _STIRLING_SHIFT)), start=x
    )
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )


def _log_kt_estimate() -> Column:
    """Return the Krichevsky-Trofimov log-probability of all bits observed at a node."""
    zeros = col("zeros") + 0.5
    ones = col("ones") + 0.5
    return (
        _log_gamma(zeros)
        + _log_gamma(ones)
        - _log_gamma(zeros + ones)
        - math.log(math.pi)
    )


def _ancestor(depth: int) -> Column:
    return col("node") % 256 ** (depth + 1)


def _compute_weights_bottom_up(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """Return the levels, root first. ``stop`` is the posterior that the tree ends at a node."""
    log_kt = col("own")
    log_children = col("children")
    log_sum_exp = greatest(log_kt, log_children) + log1p(
        exp(-F.abs(log_kt - log_children))
    )
    weights = {"weighted": log_sum_exp - math.log(2), "stop": exp(log_kt - log_sum_exp)}
    levels = [
        materialize(
            leaves.withColumns({"weighted": _log_kt_estimate(), "stop": lit(1.0)})
        )
    ]
    for level in reversed(range(depth)):
        parents = levels[0].groupBy(_ancestor(level).alias("node"))
        sums = parents.sum("zeros", "ones", "weighted").toDF(
            "node", "zeros", "ones", "children"
        )
        weighted_nodes = sums.withColumn("own", _log_kt_estimate()).withColumns(weights)
        levels.insert(0, materialize(weighted_nodes.drop("own", "children")))
    return levels


def _mix_probabilities_top_down(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's probabilities of a 0 and a 1 bit, mixed over the nodes on its path."""
    reach_prob = col("reach")
    stop_prob = col("stop")
    weight = reach_prob * stop_prob / (col("zeros") + col("ones") + 1)
    mixture_cols = [
        (col("p_zero") + weight * (col("zeros") + 0.5)).alias("p_zero"),
        (col("p_one") + weight * (col("ones") + 0.5)).alias("p_one"),
        (reach_prob * (1 - stop_prob)).alias("reach"),
    ]
    initial_cols = {"p_zero": lit(0.0), "p_one": lit(0.0), "reach": lit(1.0)}
    node_probs = levels[0].withColumns(initial_cols).select("node", *mixture_cols)
    for depth, level in enumerate(levels[1:]):
        parents = node_probs.withColumnRenamed("node", "parent")
        joined = level.withColumn("parent", _ancestor(depth)).join(parents, "parent")
        node_probs = joined.select("node", *mixture_cols)
    return node_probs
