"""Helpers for collecting input, shuffle and output metrics from Spark jobs."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager


def get_job_group_metrics(spark, group_id: str) -> Counter:
    """Return ``read`` (from files), ``shuffled`` and ``written`` row counts and ``shuffled_bytes`` for a group's finished jobs."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(group_id)
    )
    # Long-running sessions evict skipped stages immediately. They add nothing to the metrics, so they can be ignored.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    metrics = Counter()
    for stage in map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids):
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleReadRecords(),
            written=stage.outputRecords(),
        )
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())
    return metrics


@contextmanager
def measured(spark) -> Iterator[Counter]:
    """Collect metrics for the jobs run in the ``with`` block. The yielded Counter is populated on exit."""
    metrics, group_id = Counter(), uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield metrics
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    metrics.update(get_job_group_metrics(spark, group_id))
