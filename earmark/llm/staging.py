"""Intermediate tables for jobs whose shuffles are as large as the corpus."""

from pyspark.sql import DataFrame

from earmark.sources import scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it survives executor loss.

    Eager shuffle file cleanup is enabled for the write. If cleanup were left to the garbage collector,
    shuffle files from every step of a job would accumulate on the executors' disks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
