"""File streaming and small-file I/O on any file system that Spark is configured to access."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from hazardcast.session import get_task_count

#: Backlog bytes read per core in each micro-batch, capped so that an interruption loses little work.
BATCH_BYTES_PER_TASK = 512 * 2**20


def arrivals(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader whose micro-batch size scales with the cluster."""
    return spark.readStream.option(
        "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * get_task_count(spark)
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def commit_path(spark: SparkSession, attempt: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, attempt)[1], hadoop_path
    ):
        raise OSError(f"Could not publish {attempt} as {path}")


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a single UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a single UTF-8 file. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
