"""Find the latest match for each search without enumerating its earlier matches.

Searches and events have the columns described in :mod:`~emberquake.operators.proximity`, plus a
numeric ``block``. A search has one row; an event is replicated to every block where it may match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from emberquake.functions.geo import COORDINATE_COLUMNS, unit_vector
from emberquake.operators.keys import first_per_key

# Using several buckets per task smooths out uneven hash partitioning.
_BUCKETS_PER_TASK = 8

_EVENT_COLUMNS = ("time_us", "strength", "label")


def latest_matches(
    searches: DataFrame, events: DataFrame, reach: float, rows_per_task: int
) -> DataFrame:
    """Return each matched ``search_id`` with the ``label`` of its latest match.

    Ties are broken by highest strength, then lowest label. ``reach`` is the maximum squared
    distance between unit vectors.

    Blocks are hashed into buckets whose number scales with the row count. If either side of a
    block exceeds ``rows_per_task``, it is salted into shards, each of which is paired with every
    shard of the other side.
    """
    block_rows = searches.select("block", F.lit(True).alias("is_search"))
    block_rows = block_rows.union(events.select("block", F.lit(False)))
    shard_counts = {
        "search_shares": F.ceil(F.count_if("is_search") / rows_per_task),
        "event_shares": F.ceil(F.count_if(~F.col("is_search")) / rows_per_task),
    }
    skewed_blocks = block_rows.groupBy("block").agg(
        *(count.alias(name) for name, count in shard_counts.items())
    )
    skewed_blocks = skewed_blocks.filter(F.greatest(*shard_counts) > 1).checkpoint()
    num_tasks = max(
        block_rows.count() // rows_per_task,
        searches.sparkSession.sparkContext.defaultParallelism,
    )

    def group_by_bucket(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        num_salts, num_replicas = (
            F.greatest(name, F.lit(1)) for name in (salt_col, replica_col)
        )
        bucket = F.pmod(
            F.xxhash64("block", *shard_counts), F.lit(num_tasks * _BUCKETS_PER_TASK)
        )
        return (
            df.join(skewed_blocks.hint("broadcast"), "block", "left")
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), num_salts))
            .withColumn(replica_col, F.explode(F.sequence(F.lit(0), num_replicas - 1)))
            .select(*df.columns, bucket.alias("bucket"))
            .repartition(num_tasks, "bucket")
            .withColumns(unit_vector())
            .drop(*COORDINATE_COLUMNS)
            .groupBy("bucket")
        )

    schema = events.select(*_EVENT_COLUMNS).schema.toNullable()
    schema.add("search_id", searches.schema["search_id"].dataType)
    buckets = group_by_bucket(searches, *shard_counts).cogroup(
        group_by_bucket(events, *reversed(shard_counts))
    )
    matches = buckets.applyInArrow(
        lambda left, right: _search_bucket(left, right, reach), schema
    )
    order_by = [-F.col("time_us"), -F.col("strength"), "label"]
    return first_per_key(matches, ["search_id"], order_by).select("search_id", "label")


def _search_bucket(searches: pa.Table, events: pa.Table, reach: float) -> pa.Table:
    """Return the latest match for each search in one bucket.

    Events are sorted so that a search's period is a contiguous range, with its best match last.
    """
    ascending_keys = [(name, "ascending") for name in ("block", "time_us", "strength")]
    events = events.sort_by([*ascending_keys, ("label", "descending")])
    blocks, block_ranks = np.unique(events["block"].to_numpy(), return_inverse=True)
    times, time_ranks = np.unique(events["time_us"].to_numpy(), return_inverse=True)
    event_keys = block_ranks * len(times) + time_ranks
    block_offsets = blocks.searchsorted(searches["block"].to_numpy()) * len(times)
    starts = event_keys.searchsorted(
        block_offsets + times.searchsorted(searches["from_us"].to_numpy())
    )
    ends = event_keys.searchsorted(
        block_offsets + times.searchsorted(searches["to_us"].to_numpy(), "right")
    )

    event_indices = _last_matches(searches, events, starts, ends, reach)
    matched_searches = np.flatnonzero(event_indices >= 0)
    matches = events.select(_EVENT_COLUMNS).take(event_indices[matched_searches])
    return matches.append_column(
        "search_id", searches["search_id"].take(matched_searches)
    )


def _last_matches(
    searches: pa.Table,
    events: pa.Table,
    starts: np.ndarray,
    ends: np.ndarray,
    reach: float,
) -> np.ndarray:
    """Return the index of the last matching event in each search's range, or -1 if there is none.

    An event matches if it is within the distance and strength bounds. Each search traverses the
    tree from right to left, skipping progressively larger subtrees while their bounding boxes
    rule out a match, and otherwise descending into the right child.
    """
    box_min, box_max = _build_bounding_box_tree(
        _stack_columns(events, "x", "y", "z", "strength")
    )
    num_leaves = box_min.shape[1] // 2
    queries = _stack_columns(searches, "x", "y", "z", "above", "below")
    event_indices = np.full(len(searches), -1)
    active = np.flatnonzero(starts < ends)
    node = num_leaves + ends[active] - 1
    node_size = np.ones(len(active), np.int64)
    while len(active):
        query = queries[:, active]
        node_min = box_min[:, node]
        node_max = box_max[:, node]
        gaps = np.maximum(node_min[:3] - query[:3], query[:3] - node_max[:3]).clip(
            min=0
        )
        may_match = (
            ((gaps**2).sum(axis=0) <= reach)
            & (node_max[3] > query[3])
            & (node_min[3] < query[4])
        )
        is_match = may_match & (node_size == 1)
        event_indices[active[is_match]] = node[is_match] - num_leaves

        is_left_child = 1 - node % 2
        node = np.where(may_match, 2 * node + 1, (node - 1) >> is_left_child)
        node_size = np.where(may_match, node_size // 2, node_size << is_left_child)
        still_active = ~is_match & (
            (node + 1) * node_size - num_leaves > starts[active]
        )
        active = active[still_active]
        node = node[still_active]
        node_size = node_size[still_active]
    return event_indices


def _build_bounding_box_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build an array-backed binary tree of bounding boxes and return their min and max corners.

    Node ``n`` has children ``2n`` and ``2n + 1``. The second half of each array holds the leaves,
    which are the individual points.
    """
    num_leaves = 1 << (points.shape[1] - 1).bit_length()
    padding = ((0, 0), (num_leaves, num_leaves - points.shape[1]))
    box_min, box_max = (
        np.pad(points, padding, constant_values=fill) for fill in (np.inf, -np.inf)
    )
    level_size = num_leaves
    while level_size := level_size // 2:
        for corner, combine in ((box_min, np.minimum), (box_max, np.maximum)):
            children = corner[:, 2 * level_size : 4 * level_size]
            corner[:, level_size : 2 * level_size] = combine(
                children[:, ::2], children[:, 1::2]
            )
    return box_min, box_max


def _stack_columns(table: pa.Table, *columns: str) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in columns], float)
