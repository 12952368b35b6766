"""Vectorized aggregation of proximity searches over the events of one dense block.

Searches and events use the schemas produced by :mod:`~emberquake.operators.proximity`.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

TOTALS_SCHEMA = """
    search_no LONG, weight LONG, early_weight LONG, time_us LONG, strength DOUBLE,
    distance DOUBLE"""

_MAX_MATRIX_CELLS = 1 << 17

_Columns = dict[str, np.ndarray]


def swarm_totals(
    searches: pa.Table, events: pa.Table, reach: float, nearest: bool
) -> pa.Table:
    """Return one ``TOTALS_SCHEMA`` row per ``search_no`` that has matches.

    ``distance`` is only computed if ``nearest`` is set. Both inputs are sorted by time, so each
    batch of searches is compared only with the events in its time range.
    """
    start_times = searches.group_by("search_no").aggregate([("from_us", "min")])
    search_cols = _sorted_columns(
        searches.join(start_times, "search_no"), "from_us_min", "search_no"
    )
    event_cols = _sorted_columns(events, "time_us")
    event_cols["rank"] = event_cols["strength"].argsort().argsort().astype(np.int32) + 1

    search_offsets = np.flatnonzero(np.diff(search_cols["search_no"], prepend=-1))
    batch_size = max(16, _MAX_MATRIX_CELLS // (len(events) + 1))
    results = []
    for start, end in pairwise([*search_offsets[::batch_size], len(searches)]):
        batch = {name: values[start:end, None] for name, values in search_cols.items()}
        low, high = event_cols["time_us"].searchsorted(
            [batch["from_us"].min(), batch["to_us"].max() + 1]
        )
        if low < high:
            candidate_events = {
                name: values[low:high] for name, values in event_cols.items()
            }
            results.append(_compute_totals(batch, candidate_events, reach, nearest))
    return pa.concat_tables(results) if results else pa.table({})


def _sorted_columns(table: pa.Table, *order_by: str) -> _Columns:
    table = table.sort_by([(name, "ascending") for name in order_by])
    return {name: table[name].to_numpy() for name in table.column_names}


def _compute_totals(
    searches: _Columns, events: _Columns, reach: float, nearest: bool
) -> pa.Table:
    """Aggregate the matching events per search. Matrix rows are searches; columns are events."""
    times = events["time_us"]
    strengths = events["strength"]
    squared_dist = _squared_distances(searches, events)
    matches = (
        (squared_dist <= reach)
        & (times >= searches["from_us"])
        & (times <= searches["to_us"])
    )
    matches &= (strengths > searches["above"]) & (strengths < searches["below"])
    search_offsets = np.flatnonzero(np.diff(searches["search_no"][:, 0], prepend=-1))
    min_squared_dist = np.zeros(len(search_offsets))
    if nearest:
        nearest_indices = np.where(matches, squared_dist, np.inf).argmin(axis=1)
        exact_squared_dist = sum(
            (searches[f"at_{axis}"][:, 0] - events[axis][nearest_indices]) ** 2
            for axis in "xyz"
        )
        min_squared_dist = np.minimum.reduceat(
            np.where(matches.any(axis=1), exact_squared_dist, np.inf), search_offsets
        )
    if len(search_offsets) < len(matches):
        matches = np.array(
            [rows.any(axis=0) for rows in np.split(matches, search_offsets[1:])]
        )

    weights = events["weight"].astype(float)
    should_count = ~searches["counted"][search_offsets, 0]
    early_matches = matches & (times <= searches["early_us"][search_offsets])
    totals = {
        "search_no": searches["search_no"][search_offsets, 0],
        "weight": (matches @ weights * should_count).astype(np.int64),
        "early_weight": (early_matches @ weights * should_count).astype(np.int64),
        "time_us": times[matches.argmax(axis=1)],
        "strength": strengths[(matches * events["rank"]).argmax(axis=1)],
        "distance": min_squared_dist,
    }
    return pa.table(totals).filter(matches.any(axis=1))


def _squared_distances(searches: _Columns, events: _Columns) -> np.ndarray:
    """Compute pairwise squared distances with a single matrix product.

    Coordinates are shifted to a nearby origin to preserve floating-point precision.
    """
    search_xyz = np.hstack([searches[f"at_{axis}"] - events[axis][0] for axis in "xyz"])
    event_xyz = np.stack([events[axis] - events[axis][0] for axis in "xyz"])
    left = np.column_stack(
        [-2 * search_xyz, (search_xyz**2).sum(axis=1), np.ones(len(search_xyz))]
    )
    return left @ np.vstack(
        [event_xyz, np.ones(event_xyz.shape[1]), (event_xyz**2).sum(axis=0)]
    )
