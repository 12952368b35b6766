"""Executor-side step of the nearest-site index: subdivide a cell until few candidates remain.

2D vectors are represented as complex numbers, with longitude as the real part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CELL_KEY_COLUMNS = ("level", "row", "col")

# Level 0 is four cells that meet at (0, 0). Each level halves the cell size, down to about 200 m.
ROOT_DEGREES = 256.0
FINEST_LEVEL = 17

# Sites that tie over a whole area, such as segments sharing an endpoint, can never be separated.
# Stop splitting once the active cells hold more than this multiple of the site count. Stopping
# early only results in longer candidate lists.
_MAX_GROWTH = 32

# Keeps every site within 1e-9 degrees of the nearest, and absorbs rounding error.
_TOLERANCE = 1e-8


def split_cell(cell: pa.Table, cell_sites: int, depth: int = FINEST_LEVEL) -> pa.Table:
    """Split a cell, given as one row per ``site``, into leaf cells with sorted ``sites`` arrays."""
    sites, start, direction = _distinct_sites(cell["site"].combine_chunks())
    has_segments = bool(direction.any())
    level, row, col = (cell[name][0].as_py() for name in CELL_KEY_COLUMNS)
    max_level = min(level + depth, FINEST_LEVEL)

    # ``candidates`` is a flat array of the site indices of all active cells, grouped by cell.
    corners = np.array([complex(col, row)])
    counts = np.array([len(sites)])
    candidates = np.arange(len(sites))
    leaf_tables = []
    while True:
        must_stop = level == max_level or len(candidates) > _MAX_GROWTH * len(sites)
        is_leaf = (counts <= cell_sites) | must_stop
        in_leaf = np.repeat(is_leaf, counts)
        leaf_tables.append(
            _build_cell_table(
                level,
                corners[is_leaf],
                counts[is_leaf],
                sites.take(candidates[in_leaf]),
            )
        )
        if is_leaf.all():
            return pa.concat_tables(leaf_tables)

        level += 1
        cell_size = ROOT_DEGREES / 2**level
        corners = np.concatenate(
            [2 * corners[~is_leaf] + quadrant for quadrant in (0, 1, 1j, 1 + 1j)]
        )
        counts = np.tile(counts[~is_leaf], 4)
        candidates = np.tile(candidates[~in_leaf], 4)
        centres = (corners + (0.5 + 0.5j)) * cell_size
        is_in_range = (abs(centres.imag) <= 90 + cell_size / 2) & (
            abs(centres.real) <= 180 + cell_size / 2
        )
        offset = np.repeat(centres, counts) - start[candidates]
        if has_segments:
            offset = _offset_from_segment(offset, direction[candidates])
        keep_mask = _may_be_nearest(
            offset, counts, cell_size, has_segments
        ) & np.repeat(is_in_range, counts)
        counts = np.add.reduceat(keep_mask, np.cumsum(counts) - counts)[is_in_range]
        corners, candidates = corners[is_in_range], candidates[keep_mask]


def _distinct_sites(
    sites: pa.StructArray,
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Deduplicate sites by geometry, keeping the lowest by the first field.

    Returns the sites, their start points and their start-to-end vectors.
    """
    sites = sites.sort(by=sites.type[0].name)
    start = end = sites.field("lon").to_numpy() + 1j * sites.field("lat").to_numpy()
    if sites.type.get_field_index("end_lat") >= 0:
        end = sites.field("end_lon").to_numpy() + 1j * sites.field("end_lat").to_numpy()
    geometry_order = np.lexsort((end, start))
    is_new_geometry = (np.diff(start[geometry_order]) != 0) | (
        np.diff(end[geometry_order]) != 0
    )
    unique_indices = np.sort(geometry_order[np.append(True, is_new_geometry)])
    return (
        sites.take(unique_indices),
        start[unique_indices],
        (end - start)[unique_indices],
    )


def _build_cell_table(
    level: int, corners: np.ndarray, counts: np.ndarray, sites: pa.Array
) -> pa.Table:
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    key_arrays = np.full(len(corners), level), corners.imag, corners.real
    columns = {
        name: values.astype(np.int64)
        for name, values in zip(CELL_KEY_COLUMNS, key_arrays)
    }
    return pa.table({**columns, "sites": pa.ListArray.from_arrays(offsets, sites)})


def _offset_from_segment(start_offset: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Convert offsets from the start of a segment to offsets from its nearest point."""
    projection = np.divide(
        start_offset, direction, out=np.zeros_like(direction), where=direction != 0
    ).real
    return start_offset - np.clip(projection, 0, 1) * direction


def _may_be_nearest(
    offset: np.ndarray, counts: np.ndarray, cell_size: float, has_segments: bool
) -> np.ndarray:
    """Return a mask of the candidates that could be the nearest site somewhere in their cell.

    Each candidate is compared with the site nearest to the cell's centre. For two point sites, the
    difference in squared distance is linear in the query point, so its extremum is at a corner. A
    segment can gain at most the squared half-diagonal on top of that.
    """
    squared_distances = offset.real**2 + offset.imag**2
    cell_starts = np.cumsum(counts) - counts
    min_squared_distances = np.repeat(
        np.minimum.reduceat(squared_distances, cell_starts), counts
    )
    nearest_indices = np.maximum.reduceat(
        np.where(squared_distances == min_squared_distances, np.arange(len(offset)), 0),
        cell_starts,
    )
    delta = offset - np.repeat(offset[nearest_indices], counts)
    max_gain = cell_size * (abs(delta.real) + abs(delta.imag)) + (
        cell_size**2 / 2 if has_segments else 0
    )
    return squared_distances <= min_squared_distances + max_gain + _TOLERANCE * (
        1 + min_squared_distances
    )
