"""Collect shuffle metrics for a block of code from the stage data in Spark's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Total shuffle bytes and rows written, and the maximum task count of any stage."""

    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    most_tasks: int = 0


@contextmanager
def traffic(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics for the jobs run in a ``with`` block, populated when the block exits."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.most_tasks = max(metrics.most_tasks, stage.numCompleteTasks())
