"""Segment senders by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    count,
    datediff,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from remitlake.functions.money import coalesce_zero
from remitlake.functions.text import finite
from remitlake.jobs import job
from remitlake.plans.conversion import filter_dated_transactions, read_converted
from remitlake.sources.filesystem import Location
from remitlake.sources.scratch import materialize, scratch_folder
from remitlake.sources.tables import write_table

log = logging.getLogger(__name__)

SEGMENTS = 5


def build_rfm_features(converted: DataFrame) -> DataFrame:
    """Compute each sender's row count, mean size and recency in days over rows with a USD value."""
    senders = materialize(
        filter_dated_transactions(converted)
        .filter(isnotnull("size"))
        .groupBy("sender")
        .agg(
            count("*").alias("row_count"),
            avg("size").alias("mean_size"),
            F.max("day").alias("last_day"),
        )
    )
    idle_days = datediff(senders.agg(F.max("last_day")).scalar(), "last_day")
    return materialize(senders.withColumn("idle_days", idle_days).drop("last_day"))


def _rfm_columns() -> list[Column]:
    log_size = coalesce_zero(finite(log1p("mean_size")))
    return [F.log("row_count"), log_size, col("idle_days").cast("double")]


@dataclass(frozen=True)
class SegmentationModel:
    """Standardization parameters for the RFM features, and the centroids in standardized space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, rfm_df: DataFrame, num_segments: int = SEGMENTS) -> SegmentationModel:
        """Cluster the output of `build_rfm_features` with k-means."""
        stddev_exprs = [
            when(F.min(c) < F.max(c), stddev_pop(c)).otherwise(0.0)
            for c in _rfm_columns()
        ]
        sender_count, means, stddevs = rfm_df.agg(
            count("*"),
            array(*(coalesce_zero(avg(c)) for c in _rfm_columns())),
            array(*stddev_exprs),
        ).first()
        model = cls(means, stddevs, centres=[[0.0] * len(means)])
        if not sender_count:
            return model
        features_df = rfm_df.select(
            array_to_vector(array(*model._point())).alias("features")
        )
        kmeans_model = KMeans(k=num_segments, seed=1, maxIter=100, tol=0.005).fit(
            features_df
        )
        centres = sorted(centre.tolist() for centre in kmeans_model.clusterCenters())
        return replace(model, centres=centres)._without_empty_segments(
            rfm_df, num_segments
        )

    @classmethod
    def load(cls, model_dir: Location) -> SegmentationModel:
        return cls(**(model_dir / "segmentation.json").read_json())

    def save(self, model_dir: Location) -> None:
        (model_dir / "segmentation.json").write_json(asdict(self))

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest centroid."""
        return rfm_df.withColumn("segment", self._nearest()["segment"])

    def _point(self) -> list[Column]:
        scaling = zip(_rfm_columns(), self.means, self.deviations, strict=True)
        return [
            (x - mean) / stddev if stddev else lit(0.0) for x, mean, stddev in scaling
        ]

    def _nearest(self) -> Column:
        point = self._point()
        candidates = [
            struct(
                sum((x - c) ** 2 for x, c in zip(point, centre, strict=True)).alias(
                    "distance"
                ),
                lit(segment).alias("segment"),
            )
            for segment, centre in enumerate(self.centres)
        ]
        return array_min(array(*candidates))

    def _without_empty_segments(
        self, rfm_df: DataFrame, num_segments: int
    ) -> SegmentationModel:
        """Reseed clusters that k-means left empty, using the points farthest from any centroid."""
        model = self
        while True:
            nearest = model._nearest()
            nonempty_segments, (max_distance, farthest_point) = rfm_df.agg(
                collect_set(nearest["segment"]),
                F.max(struct(nearest["distance"], array(*model._point()))),
            ).first()
            centres = [model.centres[segment] for segment in sorted(nonempty_segments)]
            if len(centres) == num_segments or max_distance == 0:
                return replace(model, centres=centres)
            model = replace(model, centres=[*centres, farthest_point])


def aggregate_segment_turnover(segmented: DataFrame) -> DataFrame:
    """Compute the sender count, row count and gross turnover of each segment."""
    return segmented.groupBy("segment").agg(
        count("*").alias("senders"),
        F.sum("row_count").alias("row_count"),
        F.sum(col("row_count") * col("mean_size")).alias("gross"),
    )


def segment_senders(converted: DataFrame, model_dir: Location) -> DataFrame:
    """Segment all senders and save the model and per-segment turnover to ``model_dir``."""
    rfm_df = build_rfm_features(converted)
    model = SegmentationModel.fit(rfm_df)
    model.save(model_dir)
    segmented = model.assign(rfm_df)
    for row in sorted(
        write_table(
            aggregate_segment_turnover(segmented), model_dir / "turnover"
        ).collect()
    ):
        log.info("segment %d: %d senders, %d rows, gross %.2f", *row)
    return segmented


@job
def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment senders by recency, frequency and monetary value, and report turnover by segment."""
    model_dir = scratch_folder(spark, "account_segments")
    return segment_senders(read_converted(spark, data_dir), model_dir)
