"""Admit an event only after a cooldown, or if it is stronger than the last admitted event."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberquake.functions.numbers import nan_to_null
from emberquake.functions.times import to_microseconds
from emberquake.operators.joins import union_all
from emberquake.operators.keys import first_per_key, last_per_key
from emberquake.operators.sequences import SLICE_COLUMN, with_ordered_slices
from emberquake.sources.tables import materialize

# State at the start of a slice: the count of the key's earlier events and the admission thresholds.
# An event is admitted if its time is at least ``_due`` or its strength exceeds ``_to_beat``.
_INITIAL_STATE = {"_before": 0, "_due": np.iinfo(np.int64).min, "_to_beat": np.inf}


@dataclass(frozen=True, kw_only=True)
class Throttle:
    """Rate-limits the events of each key, sorted by ``order``.

    An event is admitted if it is the first, if its ``time`` is at least ``quiet`` after the last
    admitted event, or if its ``strength`` exceeds that event's. Times must be non-null and, after a
    key's first event, non-decreasing. Any comparison with a null or NaN strength is false.

    Each decision depends on the previous one, but no task processes an entire hot key. Events are
    range-partitioned into slices, and the first slices of all keys are processed together. A key
    with more slices then skips to the next one whose latest time or peak strength admits an
    event, which takes one extra pass per such slice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    time: str
    strength: str
    quiet: timedelta

    def admit(self, events_df: DataFrame) -> DataFrame:
        """Return admitted events, each with its 1-based ``number`` among all events of its key."""
        measures = {
            "_time": F.unix_micros(self.time),
            "_strength": nan_to_null(self.strength),
        }
        sliced_df = with_ordered_slices(
            events_df.withColumns(measures), self.keys, self.order
        )
        # Only a slice's first key can continue from an earlier slice, which bounds both broadcasts.
        later_slices_df = F.broadcast(self._later_slices(sliced_df).checkpoint())
        first_slices_df = sliced_df.join(later_slices_df, self._in_slice, "left_anti")
        initial_state = {name: F.lit(value) for name, value in _INITIAL_STATE.items()}
        admitted_dfs = [self._decide(first_slices_df.withColumns(initial_state))]
        while not (
            state_df := materialize(
                self._next_entries(admitted_dfs[-1], later_slices_df)
            )
        ).isEmpty():
            admitted_dfs.append(
                self._decide(sliced_df.join(F.broadcast(state_df), self._in_slice))
            )
        return union_all(admitted_dfs).select(*events_df.columns, "number")

    @property
    def _in_slice(self) -> list[str]:
        return [*self.keys, SLICE_COLUMN]

    def _later_slices(self, sliced_df: DataFrame) -> DataFrame:
        """Summarize every slice of each key except the first."""
        cumulative_count = F.sum("_size").over(
            Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        )
        summaries_df = sliced_df.groupBy(*self._in_slice).agg(
            F.count("*").alias("_size"),
            F.max("_time").alias("_latest"),
            F.max("_strength").alias("_peak"),
        )
        return summaries_df.withColumn(
            "_before", cumulative_count - F.col("_size")
        ).filter("_before > 0")

    def _next_entries(
        self, admitted_df: DataFrame, later_slices_df: DataFrame
    ) -> DataFrame:
        """Return each key's next slice that admits an event, if any, with its starting state."""
        cooldown_end = (F.col("_time") + to_microseconds(self.quiet)).alias("_due")
        thresholds_df = admitted_df.select(
            *self.keys, "number", cooldown_end, F.col("_strength").alias("_to_beat")
        )
        candidates_df = last_per_key(thresholds_df, self.keys, ["number"]).join(
            later_slices_df, list(self.keys)
        )
        eligible_df = candidates_df.filter(
            "_before >= number AND (_latest >= _due OR _peak > _to_beat)"
        )
        return first_per_key(
            eligible_df.select(*self._in_slice, *_INITIAL_STATE),
            self.keys,
            [SLICE_COLUMN],
        )

    def _decide(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self._in_slice).orderBy(*self.order)
        )
        numbered_df = df.withColumn(
            "number", F.col("_before").cast("long") + row_number
        )
        apply_throttle = partial(_throttle_batches, to_microseconds(self.quiet))
        return numbered_df.mapInArrow(
            apply_throttle, numbered_df.schema.toNullable()
        ).checkpoint()


def _throttle_batches(
    quiet_us: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter sorted slices, skipping directly from one admitted event to the next."""
    cooldown_end = threshold = None
    for batch in batches:
        times, strengths, cooldown_ends, thresholds = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("_time", "_strength", "_due", "_to_beat")
        )
        is_slice_start = batch["number"].to_numpy() == batch["_before"].to_numpy() + 1
        keep_mask = np.zeros(len(times), bool)
        for i, end in pairwise(
            sorted({0, *np.flatnonzero(is_slice_start), len(times)})
        ):
            if is_slice_start[i]:
                cooldown_end = cooldown_ends[i]
                threshold = thresholds[i]
            while i < end:
                cooldown_strengths = strengths[
                    i : i + times[i:end].searchsorted(cooldown_end)
                ]
                i += np.append(cooldown_strengths > threshold, True).argmax()
                if i < end:
                    keep_mask[i], cooldown_end, threshold = (
                        True,
                        times[i] + quiet_us,
                        strengths[i],
                    )
                    i += 1
        yield batch.filter(keep_mask)
