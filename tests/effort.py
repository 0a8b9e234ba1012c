"""Helpers for measuring the shuffle and input metrics of Spark jobs."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle records written by the jobs that ``action`` triggers."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def bytes_read_per_task(spark: SparkSession, action: Callable[[], object]) -> float:
    """Run ``action`` and return the highest per-stage mean of bytes read per task from files, caches and shuffles."""
    return max(
        (stage.inputBytes() + stage.shuffleReadBytes()) / stage.numTasks()
        for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = [
        stage_id for stage_id in stage_ids if sc.statusTracker().getStageInfo(stage_id)
    ]
    assert tracked_stage_ids
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]
