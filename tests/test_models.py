"""Tests for model quality on held-out data, data leakage, and scoring with saved models."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, date_sub, when

from remitlake.functions.times import day_of
from remitlake.models import blocking, churn, segments, series, unusual
from remitlake.plans.conversion import (
    convert_to_dollars,
    filter_dated_transactions,
    read_converted,
    filter_valid_transactions,
)
from remitlake.sources.snapshot import Snapshot
from tests.builders import at, make_df, quote, make_rates_df, tx
from tests.comparison import assert_same_rows

START = at("2024-01-01 12:00")


def area_under_curve(labelled_scores: list[tuple[bool, float]]) -> float:
    positives = np.array([risk for label, risk in labelled_scores if label])[:, None]
    negatives = np.array([risk for label, risk in labelled_scores if not label])
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def in_last_four_weeks(df):
    return day_of("transaction_dt") > date_sub(
        df.agg(F.max(day_of("transaction_dt"))).scalar(), 28
    )


def test_fit_trend_matches_numpy_least_squares(spark):
    rng = random.Random(1)
    gross = [
        0 if t in (3, 9) else 50 + 2 * t + 20 * (t % 7) + rng.random()
        for t in range(25)
    ]
    df = make_df(
        spark, [tx(START + timedelta(days=t), -g) for t, g in enumerate(gross) if g]
    )
    design = np.array(
        [[t % 7 == weekday for weekday in range(7)] + [t] for t in range(25)], float
    )
    (*levels, slope), (rss,), *_ = np.linalg.lstsq(design, gross)
    expected = [
        ("840", n, level, slope, (rss / 25) ** 0.5) for n, level in enumerate(levels, 1)
    ]
    assert_same_rows(
        series.fit_trend(series.build_daily_gross_series(df, make_rates_df(spark))),
        expected,
    )

    short_history_df = df.filter(day_of("transaction_dt") < "2024-01-14")
    assert series.fit_trend(
        series.build_daily_gross_series(short_history_df, make_rates_df(spark))
    ).isEmpty()


def test_forecast_ignores_outliers_and_held_out_days(spark):
    def amount_for_day(t):
        return 1e6 if t == 40 or t >= 42 else 100 + 10 * (t % 7)

    rows = [tx(START + timedelta(days=t), amount_for_day(t)) for t in range(56)]
    rows.append(tx(START + timedelta(days=50), currency="997"))
    forecasts = series.forecast_held_out(
        series.build_daily_gross_series(make_df(spark, rows), make_rates_df(spark))
    )
    expected = [
        ((START + timedelta(days=t)).date(), "840", 1e6, 100.0 + 10 * (t % 7))
        for t in range(42, 56)
    ]
    assert_same_rows(forecasts.drop("last_week"), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, scale):
    snapshot = Snapshot(spark, str(data_root / scale))
    daily_gross = series.build_daily_gross_series(snapshot.transactions, snapshot.rates)
    errors = series.compute_forecast_errors(series.forecast_held_out(daily_gross))
    assert errors["forecast"] < errors["last_week"]


def test_blocking_model_meets_auc_threshold_without_label_leakage(
    spark, medium_dir, folder
):
    transactions = Snapshot(spark, medium_dir).transactions
    scored = blocking.train_and_test(transactions, folder / "model")
    auc = area_under_curve([row[1:] for row in scored.collect()])
    assert auc > 0.75
    assert (folder / "model/quality.json").read_json()["auc"] == pytest.approx(
        auc, abs=0.002
    )

    flipped_status = when(
        in_last_four_weeks(transactions) & (col("status") == "done"), "blocked"
    )
    is_held_out = col("operation_id").isin(scored.select("operation_id"))
    altered = transactions.withColumn(
        "status", coalesce(when(is_held_out, flipped_status), "status")
    )
    rescored = blocking.train_and_test(altered.union(altered), folder / "altered")
    assert_same_rows(rescored.drop("was_blocked"), scored.drop("was_blocked"))


def test_churn_model_meets_auc_threshold_without_test_period_leakage(
    spark, medium_dir, folder
):
    transactions = Snapshot(spark, medium_dir).transactions
    scored = churn.train_and_test(transactions, folder / "model")
    assert area_under_curve([row[2:] for row in scored.collect()]) > 0.8

    valid_df = filter_dated_transactions(filter_valid_transactions(transactions))
    flagged_df = valid_df.withColumn("recent", in_last_four_weeks(valid_df))
    sender_stats = flagged_df.groupBy("sender").agg(
        count_if(~col("recent")).alias("n"), ~bool_or("recent")
    )
    assert_same_rows(scored.drop("risk"), sender_stats.filter("n > 0"))

    altered_sender = when(col("recent"), "1").otherwise(col("sender"))
    rescored = churn.train_and_test(
        flagged_df.withColumn("account_number_from", altered_sender), folder / "altered"
    )
    assert_same_rows(rescored.drop("churned"), scored.drop("churned"))


def test_segments_have_low_inertia_and_match_saved_model(spark, medium_dir, folder):
    segmented = segments.segment_senders(read_converted(spark, medium_dir), folder)
    rows = segmented.collect()
    points = np.array(
        [[np.log(r.row_count), np.log1p(r.mean_size), r.idle_days] for r in rows]
    )
    points = (points - points.mean(0)) / points.std(0)
    labels = np.array([row.segment for row in rows])
    centroids = np.array([points[labels == segment].mean(0) for segment in range(5)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert np.mean(sq_distances.argmin(1) == labels) > 0.98
    assert sq_distances[np.arange(len(labels)), labels].sum() < 0.42 * (points**2).sum()

    assert_same_rows(
        segments.SegmentationModel.load(folder).assign(segmented.drop("segment")), rows
    )
    turnover = spark.read.parquet((folder / "turnover").uri)
    assert_same_rows(
        turnover.select("segment", "senders"), enumerate(np.bincount(labels).tolist())
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_assigns_one_segment_per_distinct_point_up_to_k(spark, folder, distinct_points):
    rows = [tx(amount=5, sender=str(n)) for n in range(10, 400)]
    rows += [
        tx(amount=5 + 1e-3 * 90**n, sender=str(n)) for n in range(1, distinct_points)
    ]
    segmented = segments.segment_senders(
        convert_to_dollars(make_df(spark, rows), make_rates_df(spark)), folder
    )
    assert {row.segment for row in segmented.collect()} == set(range(distinct_points))


def test_anomaly_detection_uses_per_sender_baseline(spark):
    rng = random.Random(2)
    rows = [
        tx(
            START + timedelta(days=day),
            base_amount * rng.uniform(0.7, 1.4),
            op=f"{base_amount}/{day}",
            sender=str(base_amount),
        )
        for base_amount in (10, 30, 100, 5000)
        for day in range(60)
    ]
    spike_tx = tx(START, 5000, op="spike", sender="10")
    atypical_tx = tx(
        "2024-01-01 03:00",
        30,
        op="odd",
        sender="30",
        currency="978",
        country="spain",
        kind="x",
    )
    edge_cases = [
        tx(amount=0, op="first", sender="7"),
        tx(amount=None),
        tx(None),
        tx(status="queued"),
    ]
    rates = make_rates_df(spark, [quote("978", "840", "2024-01-01", 1.0)])
    scores = unusual.score_transfers(
        convert_to_dollars(
            make_df(spark, [*rows, spike_tx, spike_tx, atypical_tx, *edge_cases]), rates
        )
    )

    scores_by_id = {row.operation_id: row for row in scores.collect()}
    assert len(scores_by_id) == len(rows) + 3
    assert {op_id for op_id, row in scores_by_id.items() if row.is_unusual} == {
        "spike",
        "odd",
    }
    assert (scores_by_id["spike"].main_reason, scores_by_id["spike"].copies) == (
        "size",
        2,
    )
    assert scores_by_id["spike"].excess_share_of_day > 0.5
    assert scores_by_id["odd"].main_reason != "size"
