"""Parquet sinks for job results. Existing data is never overwritten or deleted."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back, so that downstream steps do not recompute it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently, so that small writes do not leave the cluster idle."""
    spark = next(iter(tables.values())).sparkSession
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {}
        for name, df in tables.items():
            save = inheritable_thread_target(spark)(save_table)
            futures[name] = pool.submit(save, df, f"{output_dir}/{name}")
    return {name: future.result() for name, future in futures.items()}


def append_run(rows: DataFrame, results_dir: str) -> DataFrame:
    """Append one run to a results directory and return that run's stored rows.

    Each run gets its own partition, so earlier runs are preserved and concurrent runs do not
    conflict.
    """
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    return save_table(rows, f"{results_dir}/run={run_id}")


def read_runs(spark: SparkSession, results_dir: str) -> DataFrame:
    """Read all runs in a results directory, merging schemas. ``run`` values sort by write time."""
    return spark.read.parquet(results_dir, mergeSchema=True)
