"""Capture Spark shuffle and output metrics for a block of code."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4


@contextmanager
def measured(spark):
    """Yield a metrics object that is populated when the block exits.

    `rows` and `bytes` are the shuffle write totals; `rows_written` is the number of rows written to files.
    """
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    io_metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield io_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    assert stages
    io_metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    io_metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    io_metrics.rows_written = sum(stage.outputRecords() for stage in stages)
