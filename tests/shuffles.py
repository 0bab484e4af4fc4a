"""Helpers for collecting input and shuffle metrics from Spark jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class ShuffleMetrics(NamedTuple):
    """Number of rows and bytes written to shuffle files."""

    rows: int
    bytes: int


def get_shuffle_metrics(spark: SparkSession, job_group: object) -> ShuffleMetrics:
    """Sum the shuffle writes of a completed job group. For a streaming query, pass its run id."""
    stages = _get_stages(spark, job_group)
    return ShuffleMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )


def count_input_rows(spark: SparkSession, job_group: object) -> int:
    """Count the rows a completed job group read from files, including scratch files."""
    return sum(stage.inputRecords() for stage in _get_stages(spark, job_group))


def _get_stages(spark: SparkSession, job_group: object) -> list:
    jvm_sc = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(job_group)))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
