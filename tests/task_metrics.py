"""Collect input and shuffle record counts from the Spark session's status store."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class QueryMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int


def measure_query(
    spark: SparkSession, build_query: Callable[[], DataFrame]
) -> QueryMetrics:
    """Build and run a query and sum metrics across its jobs, including any triggered while building it."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        build_query().write.format("noop").mode("append").save()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    executed_stages = [
        info
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]
    attempts = [
        jvm_sc.statusStore().lastStageAttempt(info.stageId) for info in executed_stages
    ]
    return QueryMetrics(
        sum(a.inputRecords() for a in attempts),
        sum(a.shuffleWriteRecords() for a in attempts),
    )
