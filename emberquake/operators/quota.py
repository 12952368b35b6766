"""Admit each key once per source, subject to a limit on admissions per poll."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberquake.operators.joins import lookup_join, size_aware_join
from emberquake.operators.keys import first_per_key
from emberquake.sources.tables import materialize


@dataclass(frozen=True, kw_only=True)
class Quota:
    """A limit on the number of new keys admitted per poll.

    The polls of a ``source`` are ordered by the ``poll`` columns. Each admits, in ``position``
    order, the first ``limit`` keys that its source has not admitted yet.

    Most polls admit exactly the keys that first occur in them, which an aggregation finds. Polls
    only depend on each other after one exceeds the limit and creates a backlog. Each such run of
    polls (a *stretch*) is scanned sequentially and independently, using only its own new keys.

    A stretch ends once none of its keys occurs again, or once the remaining keys have had
    ``patience`` polls to be admitted or there has been no backlog for that many polls. If any of
    them is still pending at that point, the computation is retried with a larger ``patience``.
    A poll with more than ``task_sightings`` rows is ranked by several tasks. Neither setting
    affects the result.
    """

    source: Sequence[str]
    poll: Sequence[str]
    position: str
    key: str
    limit: int
    patience: int = 32
    task_sightings: int = 1_000_000

    def admit(self, df: DataFrame, with_deferred: bool = False) -> DataFrame:
        """Return the admitted rows. The input is read three times; checkpoint it if expensive.

        ``with_deferred`` also returns each poll's first occurrence of every key that it defers,
        and adds a ``deferred`` column that is true for those rows.
        """
        first_seen_df = self.first_sightings(df).checkpoint()
        max_wait = self.patience
        while (
            result_df := self._try_to_admit(df, first_seen_df, max_wait, with_deferred)
        ) is None:
            max_wait *= 8
        return result_df

    def first_sightings(self, df: DataFrame) -> DataFrame:
        """Return each key's first occurrence, with a surrogate ``_key`` and its ``_last`` poll."""
        last_poll = F.max(F.struct(*self.poll)).alias("_last")
        keys = [*self.source, self.key]
        order_by = [*self.poll, self.position]
        first_seen_df = first_per_key(df, keys, order_by, last_poll)
        return first_seen_df.withColumn("_key", F.monotonically_increasing_id())

    def stretches(
        self, df: DataFrame, first_seen_df: DataFrame, max_wait: int
    ) -> DataFrame:
        """Return polls that may have a backlog, with ``_stretch``, ``_turn`` and ``_end``."""
        current_poll = F.struct(*self.poll)
        poll_number = F.col("_number")
        source_window = Window.partitionBy(*self.source).orderBy(*self.poll)
        episode_window = Window.partitionBy(*self.source, "_episode").orderBy(
            *self.poll
        )
        last_seen = F.max("_until").over(source_window.rowsBetween(-max_wait, -1))
        surplus = F.col("_new") - self.limit
        # A backlog exists while the cumulative surplus is above its running minimum.
        has_backlog = F.col("_level") > F.min(F.col("_level") - surplus).over(
            episode_window
        )
        last_backlog = F.max(F.when(F.col("_backlog"), poll_number)).over(
            episode_window
        )
        totals = [F.sum(name).alias(name) for name in ("_sightings", "_new")]
        run_window = Window.partitionBy(*self.source, "_episode", "_run")
        return (
            df.select(*self._poll_key, F.lit(1).alias("_listed"))
            .unionByName(
                first_seen_df.select(*self._poll_key, "_last"), allowMissingColumns=True
            )
            .groupBy(*self._poll_key, "_last")
            .agg(F.count("_listed").alias("_sightings"), F.count("_last").alias("_new"))
            .repartition(*self.source)
            .groupBy(*self._poll_key)
            .agg(*totals, F.max("_last").alias("_until"))
            .withColumn("_number", F.row_number().over(source_window))
            .withColumn("_is_cut", last_seen < current_poll)
            .withColumn("_episode", F.count_if("_is_cut").over(source_window))
            .withColumn("_level", F.sum(surplus).over(episode_window))
            .withColumn("_backlog", has_backlog)
            .withColumn("_calm_turns", poll_number - last_backlog)
            .filter(F.col("_calm_turns") <= max_wait)
            .withColumn("_run", poll_number - F.row_number().over(episode_window))
            .withColumn("_id", F.monotonically_increasing_id())
            .select(
                *self._poll_key,
                "_sightings",
                "_new",
                "_until",
                F.min("_id").over(run_window).alias("_stretch"),
                (poll_number - F.min(poll_number).over(run_window) + 1)
                .cast("long")
                .alias("_turn"),
                F.max(current_poll).over(run_window).alias("_end"),
            )
        )

    @property
    def _poll_key(self) -> list[str]:
        return [*self.source, *self.poll]

    def _try_to_admit(
        self,
        df: DataFrame,
        first_seen_df: DataFrame,
        max_wait: int,
        with_deferred: bool,
    ) -> DataFrame | None:
        """Return the result, or None if a stretch ended with a pending key that occurs later."""
        polls_df = self.stretches(df, first_seen_df, max_wait).checkpoint()
        seen_after_end = F.bool_or(F.col("_until") > F.col("_end"))
        num_polls, num_keys, needs_check = polls_df.agg(
            F.count("*"), F.sum("_new"), seen_after_end
        ).first()
        if not num_polls:
            admitted_df = first_seen_df.select(*df.columns)
            return (
                _with_deferred_flag(admitted_df, deferred=False)
                if with_deferred
                else admitted_df
            )

        backlog_keys_df = size_aware_join(
            first_seen_df, polls_df, self._poll_key, num_polls
        )
        join_keys = ["_stretch", self.key]
        candidates_df = size_aware_join(df, polls_df, self._poll_key, num_polls)
        candidates_df = size_aware_join(
            candidates_df,
            backlog_keys_df.select(*join_keys, "_key"),
            join_keys,
            num_keys,
        )
        columns = [*df.columns, "_key"]
        queued_df = self._queues(candidates_df, columns)
        if with_deferred:
            queued_df = materialize(queued_df)
        dequeued_df = self._take_turns(queued_df, columns)
        if needs_check or with_deferred:
            dequeued_df = dequeued_df.checkpoint()
        if needs_check:
            seen_later_df = backlog_keys_df.filter(F.col("_last") > F.col("_end"))
            if not seen_later_df.join(dequeued_df, "_key", "left_anti").isEmpty():
                return None
        no_backlog_df = size_aware_join(
            first_seen_df, polls_df, self._poll_key, num_polls, "left_anti"
        )
        admitted_df = no_backlog_df.select(*df.columns).union(dequeued_df.drop("_key"))
        if not with_deferred:
            return admitted_df
        deferred_df = self._still_waiting(queued_df, dequeued_df).select(*df.columns)
        return _with_deferred_flag(admitted_df, deferred=False).union(
            _with_deferred_flag(deferred_df, deferred=True)
        )

    def _queues(self, candidates_df: DataFrame, columns: list[str]) -> DataFrame:
        """Keep each key's first occurrence per poll and add its ``_rank`` within a hash bucket."""
        bucket_keys = ["_stretch", "_turn", "_share"]
        bucket = F.pmod(
            F.xxhash64("_key"), F.ceil(F.col("_sightings") / self.task_sightings)
        )
        occurrence_no = F.row_number().over(
            Window.partitionBy(*bucket_keys, "_key").orderBy(self.position)
        )
        rank = F.row_number().over(
            Window.partitionBy(*bucket_keys).orderBy(self.position)
        )
        return (
            candidates_df.select(*columns, "_stretch", "_turn", bucket.alias("_share"))
            .repartition(*bucket_keys)
            .withColumn("_copy_no", occurrence_no)
            .filter(F.col("_copy_no") == 1)
            .withColumn("_rank", rank)
        )

    def _take_turns(self, queued_df: DataFrame, columns: list[str]) -> DataFrame:
        """Admit queued keys in poll order within each stretch.

        At most ``limit * (n - 1)`` keys are admitted before the n-th poll, so only the first
        ``limit * n`` keys in each of that poll's hash buckets need to be scanned.
        """
        admit_batches = partial(_admit_in_order, limit=self.limit, columns=columns)
        return (
            queued_df.filter(F.col("_rank") <= F.col("_turn") * self.limit)
            .repartition("_stretch")
            .sortWithinPartitions("_stretch", "_turn", self.position)
            .mapInArrow(admit_batches, queued_df.select(*columns).schema.toNullable())
        )

    def _still_waiting(self, queued_df: DataFrame, dequeued_df: DataFrame) -> DataFrame:
        """Return queued rows whose key was admitted later or never. Only stretches defer keys."""
        current_poll = F.struct(*self.poll)
        admissions_df = dequeued_df.select("_key", current_poll.alias("_taken_in"))
        joined_df = lookup_join(queued_df, admissions_df, ["_key"], "left")
        return joined_df.filter(
            F.col("_taken_in").isNull() | (F.col("_taken_in") > current_poll)
        )


def _with_deferred_flag(df: DataFrame, deferred: bool) -> DataFrame:
    return df.withColumn("deferred", F.lit(deferred))


def _admit_in_order(
    batches: Iterator[pa.RecordBatch], limit: int, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted batches poll by poll, tracking the keys admitted in the current stretch."""
    sentinel = np.array([np.iinfo(np.int64).max])
    admitted_keys = sentinel
    current_stretch = None
    current_poll = None
    remaining = 0
    for batch in batches:
        stretch_ids, poll_numbers, keys = (
            batch[name].to_numpy() for name in ("_stretch", "_turn", "_key")
        )
        poll_starts = np.flatnonzero(
            np.diff(stretch_ids, prepend=-1) | np.diff(poll_numbers, prepend=0)
        )
        keep_mask = np.zeros(len(keys), bool)
        for start, end in pairwise([*poll_starts, len(keys)]):
            if stretch_ids[start] != current_stretch:
                admitted_keys = sentinel
                current_stretch = stretch_ids[start]
                current_poll = None
            if poll_numbers[start] != current_poll:
                current_poll = poll_numbers[start]
                remaining = limit
            candidates = keys[start:end]
            new_indices = np.flatnonzero(
                admitted_keys[admitted_keys.searchsorted(candidates)] != candidates
            )[:remaining]
            admitted_keys = np.sort(
                np.append(admitted_keys, candidates[new_indices]), kind="stable"
            )
            keep_mask[start + new_indices] = True
            remaining -= len(new_indices)
        yield batch.select(columns).filter(keep_mask)
