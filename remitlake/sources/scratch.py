"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from remitlake.operators.frames import alias_columns
from remitlake.session import is_local
from remitlake.sources.filesystem import Location, OwnedFolder

log = logging.getLogger(__name__)

_scope: ContextVar[list[OwnedFolder]] = ContextVar("temporary_scope")


def _get_scratch_root(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="remitlake-"))
        root = sc.getCheckpointDir()
    return Location(spark, root)


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create an empty job output folder that all executors can access. It is not cleaned up."""
    folder = OwnedFolder(_get_scratch_root(spark), label).location
    log.info("writing %s to %s", label, folder.uri)
    return folder


def temporary_folder(spark: SparkSession, label: str) -> Location:
    """Create a scratch folder, deleted when its `temporary_scope` or else the application exits."""
    folder = OwnedFolder(_get_scratch_root(spark), label)
    scope = _scope.get(None)
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.location


@contextmanager
def temporary_scope() -> Iterator[None]:
    """Delete the temporary folders created inside the block when it exits.

    Intended for long-running applications such as streaming jobs. DataFrames materialized inside
    the block must not be read afterwards.
    """
    created_folders: list[OwnedFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def _store(rows: DataFrame, folder: Location, **options: str) -> DataFrame:
    rows.write.options(**options).mode("append").parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a `temporary_folder` with the given Parquet ``options`` and read them back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it allows downstream
    column pruning and gives the planner accurate size statistics, so the result is broadcast when
    it is small and shuffled otherwise.
    """
    return _store(rows, temporary_folder(rows.sparkSession, "step"), **options)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    folder = temporary_folder(spark, "step")
    with temporary_scope():
        return _store(build(), folder)


def materialize_with_metrics(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and also return an aggregate (or a struct of them) observed on write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count."""
    return materialize_with_metrics(rows, count("*"))


class IterationState:
    """Materialized state of an iterative computation. Only the latest version is retained."""

    def __init__(self, spark: SparkSession) -> None:
        self._root = temporary_folder(spark, "loop")
        self._latest: OwnedFolder | None = None

    def advance(
        self, rows: DataFrame, *metrics: Column, drop: Sequence[str] = ()
    ) -> tuple:
        """Materialize ``rows`` as the new state, which may derive from the version it replaces.

        Returns the materialized DataFrame followed by the values of ``metrics``, one or more
        numeric aggregates. Columns in ``drop`` are used only by the metrics and are not written.
        """
        observation = Observation()
        folder = OwnedFolder(self._root, "step")
        named_metrics = {
            f"measure_{index}": metric for index, metric in enumerate(metrics)
        }
        materialized_df = _store(
            rows.observe(observation, *alias_columns(named_metrics)).drop(*drop),
            folder.location,
        )
        if self._latest is not None:
            self._latest.remove()
        self._latest = folder
        return materialized_df, *map(observation.get.get, named_metrics)
