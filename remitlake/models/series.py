"""Per-currency time series models of daily gross turnover, fitted for all currencies at once."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    datediff,
    isnotnull,
    median,
    sqrt,
    try_divide,
    when,
)

from remitlake.functions.money import coalesce_zero
from remitlake.functions.times import weekday_of
from remitlake.jobs import job
from remitlake.operators.calendar import fill_missing_days
from remitlake.plans.conversion import compute_daily_gross
from remitlake.sources.scratch import materialize, scratch_folder
from remitlake.sources.snapshot import Snapshot

log = logging.getLogger(__name__)

_MIN_DAYS_TO_FIT = 14


def build_daily_gross_series(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return daily gross turnover per currency, zero-filled where ``has_dollars`` is false."""
    daily = compute_daily_gross(transactions, rates).select(
        "day", "currency_code", "gross"
    )
    return (
        fill_missing_days(materialize(daily), ["currency_code"])
        .withColumns(
            {"has_dollars": isnotnull("gross"), "gross": coalesce_zero("gross")}
        )
        .withColumn("weekday", weekday_of("day"))
    )


def fit_trend(daily: DataFrame) -> DataFrame:
    """Fit a least squares linear trend with weekday intercepts to `build_daily_gross_series`.

    Centering on each weekday's means eliminates the intercepts, leaving a univariate regression
    with a closed-form solution.
    """
    by_currency = Window.partitionBy("currency_code")
    by_weekday = Window.partitionBy("currency_code", "weekday")
    t = datediff("day", "first_day")
    gross = col("gross")
    dt = col("dt")
    dg = col("dg")
    slope = col("slope")
    return (
        daily.filter(datediff("last_day", "first_day") + 1 >= _MIN_DAYS_TO_FIT)
        .withColumn("peak", F.max(gross).over(by_currency))
        .filter(col("peak") > 0)
        .withColumns(
            {
                "dt": t - avg(t).over(by_weekday),
                "dg": gross - avg(gross).over(by_weekday),
            }
        )
        .withColumn(
            "slope", F.sum(dt * dg).over(by_currency) / F.sum(dt * dt).over(by_currency)
        )
        .withColumn("rmse", sqrt(avg((dg - slope * dt) ** 2).over(by_currency)))
        .groupBy("currency_code", "weekday", "slope", "rmse")
        .agg(avg(gross - slope * t).alias("level"))
        .select("currency_code", "weekday", "level", "slope", "rmse")
    )


def forecast_held_out(
    daily: DataFrame, horizon_days: int = 14, level_days: int = 28
) -> DataFrame:
    """Forecast the last ``horizon_days`` of `build_daily_gross_series` from the preceding days.

    Each forecast is the weekday's training median, scaled by the median ratio of the last
    ``level_days`` training days to their weekday medians. Medians minimize absolute error and are
    robust to outliers. ``last_week`` is the seasonal naive baseline: the same weekday in the last
    seven training days.
    """
    by_currency = Window.partitionBy("currency_code")
    by_weekday = Window.partitionBy("currency_code", "weekday")
    age = datediff("last_day", "day") - horizon_days

    def keep_recent(days: int, value: Column) -> Column:
        return when(age.between(0, days - 1), value)

    gross = col("gross")
    level = median(keep_recent(level_days, try_divide(gross, "usual"))).over(
        by_currency
    )
    return (
        daily.withColumn(
            "is_known", bool_or((age >= 0) & col("has_dollars")).over(by_currency)
        )
        .filter("is_known")
        .withColumn("usual", median(when(age >= 0, gross)).over(by_weekday))
        .withColumn("overall", median(when(age >= 0, gross)).over(by_currency))
        .withColumn(
            "last_week", coalesce_zero(F.max(keep_recent(7, gross)).over(by_weekday))
        )
        .withColumn("forecast", coalesce(col("usual") * level, "usual", "overall"))
        .filter(age < 0)
        .select("day", "currency_code", gross.alias("actual"), "forecast", "last_week")
    )


def compute_forecast_errors(forecasts: DataFrame) -> dict[str, float]:
    """Compute the total absolute error of the ``forecast`` and of the ``last_week`` baseline."""
    prediction_cols = ("forecast", "last_week")
    errors = [
        coalesce_zero(F.sum(F.abs(col(c) - col("actual")))).alias(c)
        for c in prediction_cols
    ]
    return forecasts.agg(*errors).first().asDict()


@job
def turnover_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each currency's daily turnover into a linear trend and weekly seasonality."""
    snapshot = Snapshot(spark, data_dir)
    return fit_trend(build_daily_gross_series(snapshot.transactions, snapshot.rates))


@job
def turnover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a two-week forecast of each currency's daily turnover on the latest days."""
    snapshot = Snapshot(spark, data_dir)
    forecasts = materialize(
        forecast_held_out(
            build_daily_gross_series(snapshot.transactions, snapshot.rates)
        )
    )
    errors = compute_forecast_errors(forecasts)
    (scratch_folder(spark, "turnover_forecast") / "quality.json").write_json(errors)
    log.info(
        "forecast error %(forecast).2f; repeating the last week %(last_week).2f", errors
    )
    return forecasts.drop("last_week")
