"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence

from remitlake.operators.frames import join_null_safe


def fill_missing_days(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ensure every series has a row for each ``day`` in the date range across all series.

    Added rows have null values. Every row gets the global ``first_day`` and ``last_day``.
    ``daily_df`` is read several times, so it should be materialized.
    """
    date_spine = (
        daily_df.select(*keys)
        .distinct()
        .withColumn("first_day", daily_df.agg(F.min("day")).scalar())
        .withColumn("last_day", daily_df.agg(F.max("day")).scalar())
        .withColumn("day", explode(sequence("first_day", "last_day")))
    )
    return join_null_safe(date_spine, daily_df, [*keys, "day"], "left")
