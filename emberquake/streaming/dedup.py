"""Deduplicate events that appear in multiple feed polls.

Results are independent of micro-batch boundaries as long as polls arrive in ``polled_at``
order.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberquake.analytics.feed_health import cap_per_poll
from emberquake.functions.times import time_slot
from emberquake.operators.joins import prefilter_by_keys, anti_join
from emberquake.operators.keys import first_per_key
from emberquake.sources import fire_feed
from emberquake.sources.batches import KeyedTable, RollingLog
from emberquake.sources.folders import list_names
from emberquake.sources.polls import FEED_ORDER
from emberquake.streaming.runner import StreamJob, batch_sink

QUAKE_HORIZON = timedelta(hours=2)

_DAY_BUCKETS = 1024


class _StatefulFilter(ABC):
    """A micro-batch filter that stores its state in ``<folder>/memory``.

    Output is persisted per batch, so replaying a batch after a failure returns
    the same rows.
    """

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self._spark = stream.sparkSession
        self._stream = stream
        self._folder = folder
        self._emitted = RollingLog(self._spark, f"{folder}/emitted")

    @abstractmethod
    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Filter one micro-batch, then persist and return the emitted rows."""

    def job(self) -> StreamJob:
        """Build a job that only filters the stream."""
        return StreamJob(self._folder, {"emitted": batch_sink(self._stream, self)})

    def read(self) -> DataFrame:
        """Return all emitted rows that have not been released."""
        return self._emitted.read(self._stream.schema)

    def release_before(self, batch_id: int) -> None:
        """Release this run's batches before ``batch_id``. Call after delivering them downstream."""
        self._emitted.retire_before(batch_id)


class QuakeDeduplicator(_StatefulFilter):
    """Emits the first row for each id. The state holds only the ids, which never expire."""

    def __init__(self, quakes: DataFrame, folder: str) -> None:
        super().__init__(quakes, folder)
        self._memory = KeyedTable(
            self._spark, f"{folder}/memory", quakes[["id"]].schema, ["id"]
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        emitted = self.choose(batch, batch_id)
        self.remember(emitted, batch_id)
        return emitted

    def choose(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Persist and return the first row for each unseen id. Call :meth:`remember` afterwards."""
        deduplicated = first_per_key(batch, ["id"], FEED_ORDER)
        seen_ids = self._memory.keys()
        if batch_id > 0:
            seen_ids = prefilter_by_keys(seen_ids, batch, ["id"])
        return self._emitted.append(
            deduplicated.join(seen_ids, "id", "left_anti"), batch_id
        )

    def remember(self, emitted: DataFrame, batch_id: int) -> None:
        """Upsert the emitted ids into the state table."""
        self._memory.upsert(emitted.select("id"), batch_id)


class FireDeduplicator(_StatefulFilter):
    """Emits each fresh detection once per poller, optionally limited to ``cap`` per poll.

    With ``scope=()`` all pollers share the same state. Keys never expire, but the state is
    partitioned by acquisition day and each batch reads only the partitions for its own days, so
    its cost does not grow with the age of the stream.
    """

    def __init__(
        self,
        detections: DataFrame,
        folder: str,
        cap: int | None = None,
        scope: Sequence[str] = fire_feed.POLLER_COLUMNS,
    ) -> None:
        if cap is not None and tuple(scope) != fire_feed.POLLER_COLUMNS:
            raise ValueError("A cap applies to each poller by itself")
        super().__init__(detections, folder)
        self._cap = cap
        self._keys = [*scope, "detection"]

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        emitted = self.admit(self.waiting(batch, batch_id), batch_id)
        self.remember(emitted, batch_id)
        return emitted

    def waiting(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return fresh detections no earlier batch emitted; if uncapped, the first row per key."""
        fresh = fire_feed.fresh_detections(batch)
        if self._cap is None:
            fresh = first_per_key(fresh, self._keys, FEED_ORDER).checkpoint()
        state_paths = self._memory_folders(fresh)
        if not state_paths:
            return fresh
        schema = fresh.select(*self._keys).schema.add("batch_id", "long")
        seen_keys = (
            self._spark.read.schema(schema)
            .parquet(*state_paths)
            .filter(F.col("batch_id") < batch_id)
        )
        return anti_join(
            fresh, seen_keys, self._keys, unique=self._cap is None
        ).checkpoint()

    def admit(self, pending: DataFrame, batch_id: int) -> DataFrame:
        """Persist and return pending detections, up to any cap. Call :meth:`remember` afterwards."""
        admitted = pending if self._cap is None else cap_per_poll(pending, self._cap)
        return self._emitted.append(admitted, batch_id)

    def remember(self, emitted: DataFrame, batch_id: int) -> None:
        """Append the emitted keys to the state. Duplicates written by a replay are harmless."""
        batch_id_col = F.lit(batch_id).cast("long").alias("batch_id")
        keys = emitted.select(*self._keys, batch_id_col, _day_bucket())
        keys.write.parquet(
            f"{self._folder}/memory", mode="append", partitionBy="day_slot"
        )

    def _memory_folders(self, fresh: DataFrame) -> list[str]:
        existing_dirs = set(list_names(self._spark, f"{self._folder}/memory"))
        buckets = (
            fresh.select(_day_bucket()).distinct().collect() if existing_dirs else []
        )
        required_dirs = {f"day_slot={bucket}" for bucket, in buckets}
        return [
            f"{self._folder}/memory/{name}"
            for name in sorted(existing_dirs & required_dirs)
        ]


def _day_bucket() -> Column:
    """Bucket by acquisition day, bounding the partition count even if a feed has corrupt dates."""
    return F.pmod(F.unix_date(F.to_date("acquired_at")), F.lit(_DAY_BUCKETS)).alias(
        "day_slot"
    )


class ExpiringQuakeDeduplicator(_StatefulFilter):
    """Emits a quake when its id is new or has not been seen for longer than ``horizon``.

    The horizon acts as a state TTL: only unexpired ids are carried over to the next batch.
    """

    def __init__(
        self, quakes: DataFrame, folder: str, horizon: timedelta = QUAKE_HORIZON
    ) -> None:
        super().__init__(quakes, folder)
        self._horizon = horizon
        self._memory = RollingLog(self._spark, f"{folder}/memory")

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        # Gaps within a slot cannot exceed the horizon, so only a slot's first row can be new.
        with_slot = batch.withColumn("slot", time_slot("polled_at", self._horizon))
        last_seen = F.max("polled_at").alias("last_seen")
        slots = first_per_key(with_slot, ["id", "slot"], FEED_ORDER, last_seen)
        if batch_id > 0:
            previous_state = self._memory.read_batch(
                batch_id - 1, "id STRING, last_seen TIMESTAMP"
            )
            slots = slots.unionByName(previous_state, allowMissingColumns=True)
        id_window = Window.partitionBy("id").orderBy(F.asc_nulls_first("slot"))
        history = (
            slots.withColumn("seen_before", F.lag("last_seen").over(id_window))
            .withColumn("is_latest", F.lead("last_seen").over(id_window).isNull())
            .checkpoint()
        )

        horizon = F.lit(self._horizon)
        max_seen = history.agg(F.max("last_seen")).scalar()
        unexpired = history.filter(
            F.col("is_latest") & (F.col("last_seen") >= max_seen - horizon)
        )
        self._memory.append(unexpired.select("id", "last_seen"), batch_id)
        # Retain the previous batch's state, which is needed to replay this batch.
        self._memory.retire_before(batch_id - 1)
        is_new = F.coalesce(
            F.col("polled_at") > F.col("seen_before") + horizon, F.lit(True)
        )
        new_quakes = history.filter(F.col("slot").isNotNull() & is_new).select(
            *batch.columns
        )
        return self._emitted.append(new_quakes, batch_id)
