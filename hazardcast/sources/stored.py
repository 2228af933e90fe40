"""Crash-safe partitioned Parquet tables that are updated incrementally in batches.

Each batch is written to a new directory and becomes visible only once a rename commits it. Partial
writes are never read, replayed batches are skipped, and nothing is ever overwritten. A table
supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.operators.revisions import get_latest_records
from hazardcast.sources import files
from hazardcast.workspace import reused

#: Partitions rows by the month of ``day``, for tables where batches mostly update recent days.
MONTH_PARTITION_EXPR = "year(day) * 100 + month(day)"

#: Partitions reports by id range, since batches mostly contain recent ids. The ranges wrap around,
#: which bounds the partition count regardless of the id values.
ID_RANGE_PARTITION_EXPR = "pmod(event_id div 4000000, 1024)"


def hash_partition_expr(column: str, num_partitions: int = 16) -> str:
    """Build a hash partition expression for tables that are read or updated by one column."""
    return f"pmod(xxhash64({column}), {num_partitions})"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table, partitioned by ``batch_id``, that stores each batch exactly once."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, unless it is already committed."""
        partition_path = f"{self.path}/batch_id={batch_id}"
        if not files.exists(self.spark, partition_path):
            staging_path = f"{self.path}/_attempt-{uuid.uuid4().hex}"
            df.write.parquet(staging_path)
            files.commit_path(self.spark, staging_path, partition_path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return self.spark.read.schema(self.schema).parquet(*paths).drop("batch_id")


@dataclass
class KeyedTable:
    """A table with one row per key that supports inserts, updates and deletes.

    A batch reads and rewrites only the partitions that contain its keys. Batches are numbered from
    0, and the manifest ``versions/<batch>.json`` maps each partition to its directory as of that
    batch, so partition discovery needs no directory listing.

    Attributes:
        keys: The primary key columns.
        partition_by: A SQL expression that maps a key to one of a bounded set of integer partitions.
        newest_by: The ordering columns that determine a key's latest row. Ties go to the later batch.
        deleted: A SQL condition that marks a row as a tombstone. Tombstones are hidden from reads
            but retained, so that a late-arriving older row cannot restore a deleted key.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition_by: str
    newest_by: Sequence[str] = ()
    deleted: str = "false"
    _seen: int = field(default=-1, init=False, repr=False)

    def last_batch(self) -> int:
        """Return the latest committed batch id, or -1, by exponential search from the cached id."""
        step = 1
        while step:
            if files.exists(self.spark, self._version_file(self._seen + step)):
                self._seen, step = self._seen + step, 2 * step
            else:
                step //= 2
        return self._seen

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch with at most one row per key. An already committed batch id is a no-op."""
        order_by = [*self.newest_by, "batch_id"]
        self._merge(
            changes,
            batch_id,
            lambda df: get_latest_records(df, ["part", *self.keys], order_by),
        )

    def accumulate(
        self, changes: DataFrame, aggregations: Mapping[str, str], batch_id: int
    ) -> None:
        """Merge at most one row per key into the stored rows, using an aggregate per column."""
        agg_exprs = [
            F.expr(f"{func}({name}) AS {name}")
            for name, func in {**aggregations, "batch_id": "max"}.items()
        ]
        self._merge(
            changes, batch_id, lambda df: df.groupBy("part", *self.keys).agg(*agg_exprs)
        )

    def read(
        self, matching: DataFrame | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the table, excluding tombstones.

        Args:
            matching: Key values to filter on. Their columns must determine the partition, as they
                are used for partition pruning.
            as_of: Read the snapshot as of this batch id.
        """
        partition_dirs = self._folders(self.last_batch() if as_of is None else as_of)
        if matching is None or not partition_dirs:
            df = self._read(partition_dirs, partition_dirs)
        else:
            df = self._read(partition_dirs, self._partitions_of(matching))
            df = df.join(matching, matching.columns, "left_semi")
        return df.filter(f"({self.deleted}) IS NOT TRUE").drop("batch_id")

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows changed by a committed batch, including tombstones."""
        previous_dirs = self._folders(batch_id - 1)
        current_dirs = self._folders(batch_id)
        rewritten_partitions = [
            part
            for part, batch_dir in current_dirs.items()
            if batch_dir != previous_dirs.get(part)
        ]
        return (
            self._read(current_dirs, rewritten_partitions)
            .filter(f"batch_id = {batch_id}")
            .drop("batch_id")
        )

    def folders_in_use(self) -> list[str]:
        """Return the current snapshot's partition paths. A retention job may expire all others."""
        partition_dirs = self._folders(self.last_batch())
        return self._paths(partition_dirs, partition_dirs)

    def _merge(
        self, changes: DataFrame, batch_id: int | None, merge_fn: Callable
    ) -> None:
        last_batch_id = self.last_batch()
        if batch_id is not None and batch_id > last_batch_id + 1:
            raise ValueError(
                f"{self.path} lacks the batches from {last_batch_id + 1} to {batch_id - 1}"
            )
        if batch_id is not None and batch_id <= last_batch_id:
            return
        partition_dirs = self._folders(last_batch_id)
        batch_dir = f"{last_batch_id + 1:010d}-{uuid.uuid4().hex[:8]}"
        with reused(
            changes.selectExpr("*", f"{last_batch_id + 1}L AS batch_id")
        ) as batch_df:
            affected_partitions = self._partitions_of(batch_df)
            df = self._read(partition_dirs, affected_partitions).unionByName(batch_df)
            df = df.selectExpr("*", f"{self.partition_by} AS part")
            # Range partitioning splits large partitions across tasks and keeps small ones in few files.
            df = df.repartitionByRange("part", *self.keys)
            merge_fn(df).write.partitionBy("part").parquet(f"{self.path}/{batch_dir}")
        self._commit(
            last_batch_id + 1,
            partition_dirs | dict.fromkeys(affected_partitions, batch_dir),
        )

    def _commit(self, batch_id: int, partition_dirs: Mapping[str, str]) -> None:
        staging_path = f"{self.path}/versions/_attempt-{uuid.uuid4().hex}"
        manifest = {"partition_by": self.partition_by, "folders": partition_dirs}
        files.write_small_file(self.spark, staging_path, json.dumps(manifest))
        files.commit_path(self.spark, staging_path, self._version_file(batch_id))

    def _version_file(self, batch_id: int) -> str:
        return f"{self.path}/versions/{batch_id}.json"

    def _folders(self, batch_id: int) -> dict[str, str]:
        if batch_id < 0:
            return {}
        manifest = json.loads(
            files.read_small_file(self.spark, self._version_file(batch_id))
        )
        if manifest["partition_by"] != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {manifest['partition_by']}"
            )
        return manifest["folders"]

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [
            str(part)
            for (part,) in df.selectExpr(self.partition_by).distinct().collect()
        ]

    def _paths(
        self, partition_dirs: Mapping[str, str], partitions: Iterable[str]
    ) -> list[str]:
        return [
            f"{self.path}/{partition_dirs[part]}/part={part}"
            for part in partitions
            if part in partition_dirs
        ]

    def _read(
        self, partition_dirs: Mapping[str, str], partitions: Iterable[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, batch_id bigint")
        return reader.parquet(*self._paths(partition_dirs, partitions))
