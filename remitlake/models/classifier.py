"""Logistic regression risk model with persistence and holdout evaluation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, try_divide

from remitlake.functions.money import coalesce_zero
from remitlake.operators.frames import union_all
from remitlake.sources.filesystem import Location
from remitlake.sources.scratch import materialize

log = logging.getLogger(__name__)

_HASHED_FEATURES = 2**13
_RISK_BINS = 10_000


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression on numeric and categorical (string or boolean) features."""

    pipeline: PipelineModel

    @classmethod
    def train(
        cls, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> RiskModel:
        """Fit the model to training data with a boolean label.

        Duplicate examples are aggregated into one weighted row. With low-cardinality features,
        this bounds the size of the table that the optimizer scans on every iteration.
        """
        weighted_df = train_df.groupBy(
            *feature_cols, col(label_col).cast("double").alias("label")
        ).count()
        # Add one featureless example per class so the fit is defined even if a class is missing.
        prior_df = train_df.sparkSession.range(2).select(
            col("id").cast("double").alias("label"), lit(1).alias("count")
        )
        stages = [
            FeatureHasher(
                inputCols=feature_cols,
                outputCol="features",
                numFeatures=_HASHED_FEATURES,
            ),
            LogisticRegression(weightCol="count", regParam=0.005, maxIter=50, tol=1e-4),
        ]
        return cls(
            Pipeline(stages=stages).fit(materialize(union_all([weighted_df, prior_df])))
        )

    @classmethod
    def load(cls, model_dir: Location) -> RiskModel:
        return cls(PipelineModel.load((model_dir / "pipeline").uri))

    def save(self, model_dir: Location) -> None:
        self.pipeline.save((model_dir / "pipeline").uri)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk``, the positive-class probability, to rows with the model's features."""
        risk = vector_to_array(col("probability"))[1]
        return self.pipeline.transform(df).select(*df.columns, risk.alias("risk"))


def compute_holdout_metrics(
    scored: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Compute class counts, the Brier score and ROC AUC.

    AUC is approximated from a fine-grained score histogram, and is None unless both classes occur.
    """
    positives = col("positives")
    negatives = col("negatives")
    bins = scored.groupBy(floor(col("risk") * _RISK_BINS).alias("bin")).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
        F.sum((col("risk") - col(label_col).cast("int")) ** 2).alias("squared_error"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    metrics = bins.withColumn("outranked", negatives_below).agg(
        coalesce_zero(F.sum(positives)).alias("positives"),
        coalesce_zero(F.sum(negatives)).alias("negatives"),
        (F.sum("squared_error") / F.sum(positives + negatives)).alias("brier"),
        try_divide(F.sum(positives * col("outranked")), pair_count).alias("auc"),
    )
    return metrics.first().asDict()


def report_metrics(scored: DataFrame, label_col: str, model_dir: Location) -> None:
    """Log the result of `compute_holdout_metrics` and save it in the model directory."""
    metrics = compute_holdout_metrics(scored, label_col)
    (model_dir / "quality.json").write_json(metrics)
    log.info("held-out quality of the model in %s: %s", model_dir.uri, metrics)
