"""Helpers for collecting Spark stage metrics and generating uniformly distributed test facts."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def metered(spark: SparkSession) -> Iterator[Counter]:
    """Collect stage metrics for the Spark jobs run inside the block.

    The counter is populated on exit with the ``read``, ``shuffled`` and ``written`` row counts
    and the shuffle write size in ``bytes``.
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    # In a long session Spark evicts skipped stages first. They did no work, so they are safe to ignore.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage for job in jobs for stage in job.stageIds},
    )
    for stage in map(scala_sc.statusStore().lastStageAttempt, retained_stage_ids):
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            bytes=stage.shuffleWriteBytes(),
            written=stage.outputRecords(),
        )


def generate_stored_facts(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate synthetic stored facts with distinct keys: 100 per forecast run and 1,000 per place."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "'velda40' AS dataprovider",
        "'1,2,3' AS namespace",
        "string(id DIV 1000) AS placename",
        "TIMESTAMP_NTZ '2001-01-01' + (id DIV 100 % 10) * INTERVAL 100 HOURS AS reference_time",
        "TIMESTAMP_NTZ '2001-01-01' + id % 1000 * INTERVAL 1 HOUR AS valid_from",
        "valid_from AS valid_to",
        "'wind strength' AS value_parameter",
        "string(NULL) AS level_parameter",
        "double(NULL) AS level_from",
        "double(NULL) AS level_to",
        "double(id % 7) AS value",
        "TIMESTAMP_NTZ '2014-02-01' AS stored_at",
    )
