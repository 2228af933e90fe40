"""Spark session helpers and the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # AQE checks each join side's runtime size before broadcasting, and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With thousands of partitions Spark otherwise averages block sizes, which hides any skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their generated code, which the default cache of 100 classes would evict.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs ten JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit.

    The recommended settings only affect performance. Any other session gives the same results,
    except that MLlib's random forests depend on how their input is partitioned.
    """
    conf = SparkConf().setAll(
        list({**RECOMMENDED_SETTINGS, **(settings or {})}.items())
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("hazardcast").config(conf=conf).getOrCreate()


def get_task_count(spark: SparkSession, waves: int = 1) -> int:
    """Return the task count needed to run ``waves`` tasks per core.

    A cluster may still be scaling up, so outside local mode the configured number of shuffle
    partitions is a lower bound.
    """
    sc = spark.sparkContext
    num_tasks = waves * sc.defaultParallelism
    if sc.master.startswith("local"):
        return num_tasks
    return max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream started in the block keeps its own copy."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def in_waves(spark: SparkSession, waves: int) -> Iterator[None]:
    """Partition the scans and shuffles that run in the block into ``waves`` tasks per core.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory needed to sort their rows.
    Unlike a repartition, this preserves map-side reduction before the shuffle.
    """
    num_partitions = str(get_task_count(spark, waves))
    settings = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield
