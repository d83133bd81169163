"""Measure the shuffle writes of a block of code, excluding concurrent queries."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession

from acquaint.settings import BROADCAST_BYTES


def with_low_broadcast_threshold(spark: SparkSession) -> SparkSession:
    """Return a new session in which a graph of a few hundred arcs is too large to broadcast."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, 1_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield the block's shuffle write metrics; ``rows`` and ``bytes`` are set on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = list(map(store.lastStageAttempt, stage_ids))
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)
