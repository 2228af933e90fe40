"""Shared storage for intermediate data, and for results when no output directory is given."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hazardcast.sources.results import save_table


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may do without it. It gets a temporary folder of its own,
    which lasts as long as the program.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="hazardcast-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_job_dir(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path on shared storage."""
    return (
        output_dir
        or f"{get_shared_dir(spark)}/hazardcast/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, at half the size, for event-log-scale data."""
    return save_table(df, get_job_dir(df.sparkSession, "scratch"))


@contextmanager
def reused(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch across multiple writes, then unpersist it. Lost partitions are recomputed."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
