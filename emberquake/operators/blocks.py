"""Skew-resistant join of searches to events on a blocking key.

Both sides have a ``block`` column. Events have a ``strength``, and searches have the exclusive
lower and upper strength bounds ``above`` and ``below``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.operators.joins import repartition_for_fan_out, size_aware_join

# Blocks are first counted in this many hash buckets to bound each task's aggregation state.
_HASH_SLOTS = 1 << 20


@dataclass(frozen=True)
class WorkLimits:
    """Tuning thresholds for partitioning the work. They never affect results."""

    task_pairs: int = 20_000_000
    """A block with more candidate pairs than this is split across tasks."""

    task_rows: int = 250_000
    """Target number of rows sorted per task; larger inputs get more tasks."""

    crowd: int = 128
    """A block is dense if its search count and event count both exceed this."""

    box_events: int = 1_024
    """A dense block is only worth subdividing into boxes if it has more events than this."""

    pass_pairs: int = 300_000_000
    """Number of pair comparisons that cost about as much as an extra pruning pass."""

    matrix_gain: int = 30
    """Speedup of matrix-based pair comparison over a join, used to scale the limits above."""

    def for_matrices(self) -> WorkLimits:
        """Return the limits scaled for matrix-based comparison."""
        names = ("task_pairs", "box_events", "pass_pairs")
        return replace(
            self, **{name: getattr(self, name) * self.matrix_gain for name in names}
        )


@dataclass(frozen=True)
class BlockedInputs:
    """Both join inputs, plus ``busy``: statistics of hot blocks (dense or too large for a task)."""

    searches: DataFrame
    events: DataFrame
    busy: DataFrame
    busy_count: int
    limits: WorkLimits
    row_count: int

    @classmethod
    def weigh(
        cls, searches: DataFrame, events: DataFrame, limits: WorkLimits
    ) -> BlockedInputs:
        """Detect hot blocks without keeping a counter for every block.

        A hot block always falls in a hot hash bucket, so only those buckets are counted by block.
        """
        counts = F.count("below").alias("searches"), F.count("strength").alias("events")
        is_oversized = (F.col("searches") + 1.0) * (
            F.col("events") + 1.0
        ) > limits.task_pairs
        is_hot = is_oversized | (F.least("searches", "events") > limits.crowd)
        combined = (
            searches.select("block", "below")
            .unionByName(events.select("block", "strength"), allowMissingColumns=True)
            .withColumn("slot", F.pmod(F.xxhash64("block"), F.lit(_HASH_SLOTS)))
        )
        buckets = combined.groupBy("slot").agg(*counts).checkpoint()
        totals = F.sum(F.col("searches") + F.col("events")), F.count_if(is_hot)
        row_count, hot_bucket_count = buckets.agg(*totals).first()
        hot_blocks = (
            combined.join(
                buckets.filter(is_hot).select("slot").hint("broadcast"),
                "slot",
                "left_semi",
            )
            .groupBy("block")
            .agg(
                *counts,
                F.min("below").alias("lowest_bound"),
                F.max("strength").alias("strongest"),
            )
            .filter(is_hot)
        )
        if not hot_bucket_count:
            return cls(searches, events, hot_blocks.limit(0), 0, limits, row_count or 0)
        hot_blocks = hot_blocks.checkpoint()
        return cls(searches, events, hot_blocks, hot_blocks.count(), limits, row_count)

    def crowded(self, min_pairs: int, min_events: int = 0) -> DataFrame | None:
        """Return the dense blocks if their total pair count exceeds ``min_pairs``, else None."""
        if self.busy_count == 0:
            return None
        is_dense = F.least("searches", "events") > self.limits.crowd
        dense_blocks = self.busy.filter(is_dense & (F.col("events") > min_events))
        n_pairs = dense_blocks.agg(
            F.sum(F.col("searches").cast("double") * F.col("events"))
        ).first()[0]
        return dense_blocks if (n_pairs or 0) > min_pairs else None

    def look_up(
        self, df: DataFrame, hot_blocks: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a subset of the hot blocks, using the known block count as a size hint."""
        return size_aware_join(df, hot_blocks, ["block"], self.busy_count, how)

    def pairs(self) -> DataFrame:
        """Join each search to the events in its block, pruning searches known to have no match."""
        searches, events, keys = self.shares(self.searches.columns)
        return searches.join(events.hint("merge"), keys)

    def shares(self, together: Sequence[str]) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt oversized blocks and return both repartitioned inputs with their join keys.

        Searches in a block get the same salt if they match on the ``together`` columns.
        """
        searches = self.searches
        events = self.events
        keys = ["block"]
        if self.busy_count:
            can_match = F.coalesce(F.col("strongest") > F.col("above"), F.lit(True))
            columns = [*searches.columns, *self._deal(together, "searches", "events")]
            searches = (
                self.look_up(searches, self.busy, "left")
                .filter(can_match)
                .select(columns)
            )
            columns = [
                *events.columns,
                *self._deal(events.columns, "events", "searches"),
            ]
            events = self.look_up(events, self.busy, "left").select(columns)
            keys += ["_searches_share", "_events_share"]
        n_tasks = self.row_count // self.limits.task_rows
        return (
            repartition_for_fan_out(searches, keys, n_tasks),
            repartition_for_fan_out(events, keys, n_tasks),
            keys,
        )

    def _deal(
        self, hash_cols: Sequence[str], side: str, other_side: str
    ) -> list[Column]:
        """Return columns that salt each row and replicate it for every salt of the other side."""
        task_pairs = self.limits.task_pairs

        def salt_count(count_col: str, other_count_col: str) -> Column:
            other_per_salt = F.least(
                F.col(other_count_col) + 1, F.lit(math.sqrt(task_pairs))
            )
            return F.greatest(
                F.ceil(F.col(count_col) * other_per_salt / task_pairs), F.lit(1)
            )

        return [
            F.pmod(F.xxhash64(*hash_cols), salt_count(side, other_side)).alias(
                f"_{side}_share"
            ),
            F.explode(F.sequence(F.lit(0), salt_count(other_side, side) - 1)).alias(
                f"_{other_side}_share"
            ),
        ]
