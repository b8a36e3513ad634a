"""Helpers for measuring data skew across Spark tasks.

Jobs run in a separate session with thresholds scaled down to the size of the test data, so that
Spark shuffles as it would on a cluster. Per-task shuffle read metrics come from its event log.
"""

import json
import multiprocessing
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Shuffle read (rows, bytes) for each task, grouped by stage.
Stages = list[list[tuple[int, int]]]

SCALED_DOWN_CONF = {
    "spark.shuffle.compress": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.shuffle.partitions": "24",
}


def measure_task_loads(
    build: Callable[[SparkSession, Path, str], DataFrame],
    tables: Path,
    names: list[str],
    log: Path,
) -> dict[str, Stages]:
    """Run each named query from ``build`` in a subprocess and return its shuffle read metrics."""
    context = multiprocessing.get_context("spawn")
    process = context.Process(target=_run_workloads, args=(build, tables, names, log))
    process.start()
    process.join()
    assert process.exitcode == 0

    stages_by_query = defaultdict(list)
    tasks_by_stage = {}
    with next(log.glob("local-*")).open(encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                tasks = tasks_by_stage[event["Stage Info"]["Stage ID"]] = []
                stages_by_query[event["Properties"]["query"]].append(tasks)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                metrics = event["Task Metrics"]["Shuffle Read Metrics"]
                bytes_read = metrics["Local Bytes Read"] + metrics["Remote Bytes Read"]
                tasks_by_stage[event["Stage ID"]].append(
                    (metrics["Total Records Read"], bytes_read)
                )
    return stages_by_query


def max_task_share(stages: Stages) -> float:
    """Return the largest fraction of a stage's shuffle input read by a single task.

    Both rows and bytes are checked, since a single row can be large.
    """
    return max(
        max(task_reads) / sum(task_reads)
        for tasks in stages
        for task_reads, min_total in zip(zip(*tasks), (5_000, 300_000))
        if sum(task_reads) >= min_total
    )


def _run_workloads(build: Callable, tables: Path, names: list[str], log: Path) -> None:
    spark = (
        SparkSession.builder.master("local[8]")
        .config(map=SCALED_DOWN_CONF)
        .config("spark.driver.memory", "4g")
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", str(log))
        .config("spark.eventLog.compress", "false")
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    for name in names:
        spark.sparkContext.setLocalProperty("query", name)
        build(spark, tables, name).write.format("noop").mode("append").save()
    spark.stop()
