"""Collect Spark execution metrics for a block of code using a dedicated event log."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of Spark execution metrics, populated when the block exits.

    ``jobs`` counts Spark jobs; ``read``, ``shuffled`` and ``written`` count rows.
    ``largest_task`` is the maximum number of shuffle records read by a single task, and
    ``widest_shuffle`` is the maximum number of tasks that read shuffle records in a single stage.
    """
    scala_sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    conf = scala_sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        scala_sc.hadoopConfiguration(),
    )
    scala_sc.listenerBus().waitUntilEmpty()
    listener.start()
    scala_sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        scala_sc.listenerBus().waitUntilEmpty()
        scala_sc.removeSparkListener(listener)
        listener.stop()
    tasks_by_stage = Counter()
    for event in map(json.loads, (log_dir / "block").read_bytes().splitlines()):
        metrics["jobs"] += event["Event"] == "SparkListenerJobStart"
        if task_metrics := event.get("Task Metrics"):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_records_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            tasks_by_stage[event["Stage ID"]] += shuffle_records_read > 0
            metrics["largest_task"] = max(metrics["largest_task"], shuffle_records_read)
    metrics["widest_shuffle"] = max(tasks_by_stage.values(), default=0)
