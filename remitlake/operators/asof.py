"""Forward and backward as-of joins against events with the same key.

Probes and events are unioned into one timeline per key and scanned once. This avoids joining each
probe to every event with its key, and hot keys are split across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from remitlake.functions.times import epoch_micros
from remitlake.operators.frames import union_all
from remitlake.operators.ordered import (
    OrderedGroups,
    apply_to_ordered_groups,
    running_max,
    running_min,
)


def look_ahead(
    probes: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    time: str,
    inclusive: bool = False,
    skewed_like: DataFrame | None = None,
    probes_are_distinct: bool = False,
) -> DataFrame:
    """Return each distinct probe with the minimum of each value column over its later events.

    Both DataFrames must have non-null ``join_keys`` and ``time`` columns. With ``inclusive``,
    events at the probe's timestamp also match. Hot key sampling recomputes both inputs unless
    ``skewed_like`` provides a materialized DataFrame with the same key and time columns and similar
    skew to their union. Set ``probes_are_distinct`` to skip deduplication for non-hot keys when the
    probes are already unique.
    """
    return _asof_lookup(
        probes,
        events,
        join_keys,
        time,
        inclusive,
        ahead=True,
        skewed_like=skewed_like,
        probes_are_distinct=probes_are_distinct,
    )


def look_back(
    probes: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    time: str,
    inclusive: bool = False,
) -> DataFrame:
    """Like `look_ahead`, but return the maximum of each value column over earlier events."""
    return _asof_lookup(probes, events, join_keys, time, inclusive, ahead=False)


def _asof_lookup(
    probes: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    time: str,
    inclusive: bool,
    ahead: bool,
    skewed_like: DataFrame | None = None,
    probes_are_distinct: bool = False,
) -> DataFrame:
    is_probe = isnotnull("_is_probe")
    timeline = union_all([probes.withColumn("_is_probe", lit(True)), events])
    running_agg = running_min if ahead else running_max
    aggregates = {
        name: running_agg(col(name))
        for name in events.columns
        if name not in (*join_keys, time)
    }
    is_scanned_last = is_probe if inclusive else ~is_probe
    tie_breakers = [~is_scanned_last if ahead else is_scanned_last]

    def match_probes(groups: OrderedGroups) -> DataFrame:
        df = groups.with_repeats() if probes_are_distinct else groups.distinct()
        scanned_df = groups.scan(df, ties=tie_breakers, descending=ahead, **aggregates)
        return scanned_df.filter(is_probe).select(*probes.columns, *aggregates)

    return apply_to_ordered_groups(
        timeline, join_keys, epoch_micros(time), match_probes, skewed_like
    )
