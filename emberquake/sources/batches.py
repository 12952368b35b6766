"""Parquet tables with idempotent writes keyed by batch id."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberquake.session import batch_bytes
from emberquake.sources.folders import (
    OwnedFolders,
    exists,
    list_names,
    make_folder,
    staged,
)

_BATCH_PREFIX = "batch-"


class BatchLog:
    """An append-only table with one folder per batch. Committed batches are never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def folder(self, batch_id: int) -> str:
        """Return the folder path for a batch, whether or not it exists."""
        return f"{self.path}/{_BATCH_PREFIX}{batch_id:010d}"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return exists(self.spark, self.folder(batch_id))

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        names = list_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )

    def last_id(self) -> int:
        """Return the latest committed batch id, or -1 if the log is empty."""
        return max(self.batch_ids(), default=-1)

    def next_id(self) -> int:
        """Return the id for the next batch."""
        return self.last_id() + 1

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write rows as a batch unless it is already committed, and return the stored batch."""
        if batch_id is None:
            batch_id = self.next_id()
        if self.has(batch_id):
            # A stateful stream commits its state only when its batch is consumed.
            rows.write.format("noop").mode("append").save()
        else:
            with self._publish(self.folder(batch_id)) as staging_folder:
                rows.write.parquet(staging_folder, partitionBy=partition_by)
        return self.read_batch(batch_id, rows.schema)

    def read_batch(self, batch_id: int, schema: StructType | str) -> DataFrame:
        """Read a single batch."""
        return self.spark.read.schema(schema).parquet(self.folder(batch_id))

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all committed batches."""
        folder = make_folder(self.spark, self.path)
        return self.spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)

    def read_stream(self, schema: StructType | str) -> DataFrame:
        """Read the log as a stream that picks up new batches, oldest files first."""
        reader = self.spark.readStream.schema(schema)
        reader = reader.option("maxBytesPerTrigger", batch_bytes(self.spark))
        return reader.parquet(
            make_folder(self.spark, self.path), recursiveFileLookup=True
        )

    def _publish(self, target: str) -> AbstractContextManager[str]:
        return staged(self.spark, target)


class RollingLog(BatchLog):
    """A log whose later batches supersede the earlier ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._own = OwnedFolders(spark)

    def retire_before(self, batch_id: int) -> None:
        """Delete batches this instance wrote before ``batch_id``, keeping those from other runs."""
        self._own.remove(lambda folder: folder < self.folder(batch_id))

    def _publish(self, target: str) -> AbstractContextManager[str]:
        return self._own.publish(target)


class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    Batch ids are contiguous and start at 0. Each batch stores only its changes, so upsert cost
    scales with the change size rather than the table size. A full snapshot is written every
    ``snapshot_every`` batches to bound how much a reader has to merge. Only data superseded by the
    previous snapshot is then deleted, so active readers are unaffected.

    ``part`` is an integer partition expression over the keys, with a bounded range. It enables
    partition pruning when reading a small set of keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 25,
        part: Column | None = None,
    ) -> None:
        self._spark = spark
        self._stored_schema = StructType(list(schema)).add("_batch_id", "long")
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._part = part
        self._changes = RollingLog(spark, f"{path}/changes")
        self._snapshots = RollingLog(spark, f"{path}/snapshots")

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert a batch of changes, at most once per ``batch_id``, and return the stored rows."""
        if batch_id is None:
            batch_id = self._changes.next_id()
        elif batch_id > 0 and not self._changes.has(batch_id - 1):
            raise ValueError(
                f"Batch {batch_id - 1} is missing from {self._changes.path}"
            )
        stored_changes = self._store(self._changes, rows, batch_id)
        if (batch_id + 1) % self._snapshot_every == 0 and not self._snapshots.has(
            batch_id
        ):
            self._store(self._snapshots, self.read(), batch_id)
            self._snapshots.retire_before(batch_id - self._snapshot_every)
            self._changes.retire_before(batch_id - self._snapshot_every)
        return stored_changes

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest rows per key, optionally pruned to the partitions of keys in ``near``."""
        latest_first = Window.partitionBy(*self._keys).orderBy(F.desc("_batch_id"))
        ranked = self._versions(near).withColumn("_age", F.rank().over(latest_first))
        return ranked.filter(F.col("_age") == 1).drop("_age", "_batch_id")

    def keys(self) -> DataFrame:
        """Return the table's keys without a shuffle. The result may contain duplicates."""
        return self._versions(None).select(*self._keys)

    def _versions(self, near: DataFrame | None) -> DataFrame:
        snapshot_id = self._snapshots.last_id()
        folders = list(
            map(
                self._changes.folder,
                takewhile(self._changes.has, count(snapshot_id + 1)),
            )
        )
        if snapshot_id >= 0:
            folders.append(self._snapshots.folder(snapshot_id))
        if near is not None and self._part is not None:
            target_partitions = {
                f"part={part}" for part, in near.select(self._part).distinct().collect()
            }
            partitions_by_folder = {
                folder: target_partitions & set(list_names(self._spark, folder))
                for folder in folders
            }
            folders = [
                f"{folder}/{name}"
                for folder, names in partitions_by_folder.items()
                for name in names
            ]
        if not folders:
            return self._spark.createDataFrame([], self._stored_schema).limit(0)
        reader = self._spark.read.schema(self._stored_schema)
        return reader.parquet(*folders, recursiveFileLookup=True)

    def _store(self, log: BatchLog, rows: DataFrame, batch_id: int) -> DataFrame:
        versioned_rows = rows.withColumn("_batch_id", F.lit(batch_id).cast("long"))
        if self._part is None:
            return log.append(versioned_rows, batch_id).select(rows.columns)
        partitioned_rows = versioned_rows.withColumn("part", self._part).repartition(
            "part"
        )
        return log.append(partitioned_rows, batch_id, partition_by="part").select(
            rows.columns
        )
