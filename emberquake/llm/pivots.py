"""Find all 64-bit fingerprints within a small Hamming distance, using pivot distance tables.

Each fingerprint gets a vector of Hamming distances to fixed reference fingerprints, the pivots.
By the triangle inequality, no coordinate of two vectors differs by more than the distance between
their fingerprints. Pairs whose largest coordinate difference exceeds the limit are therefore
pruned, and the few remaining candidates are verified by exact Hamming distance.

To distribute the search across tasks, the bits are split into ``max_distance + 1`` bands. A
near-duplicate pair matches on at least one band, so its distances to all pivots are equal on that
band. A *cell* is a bucket of fingerprints that share the first few of these partial distances,
using only as many as are needed for the cell to fit in one task.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberquake.llm import batches
from emberquake.llm.corpus import materialize
from emberquake.operators.joins import repartition_for_fan_out, union_all

_PIVOTS = np.random.default_rng(0).integers(0, 1 << 64, 32, np.uint64)

# For uniformly distributed fingerprints, each extra pivot shrinks the largest cell by this factor.
_SHRINK_PER_PIVOT = 2.0


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int = 2048
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connectivity as all near-duplicate pairs.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. Each task returns a
    spanning forest of its pairs within ``max_distance`` instead of the pairs themselves. Cells
    with more than ``max_cell_size`` rows, such as those from large near-duplicate clusters, are
    split again on the bits that still vary within them.
    """
    initial_cell = {
        "cell": F.lit(0),
        "free": F.lit(-1),
        "size": F.lit(fingerprints.count()),
    }
    assignments = fingerprints.select("fingerprint").withColumns(initial_cell)
    finalized_cells = []
    while True:
        assignments = materialize(
            _split_cells(assignments, max_distance + 1, max_cell_size)
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        oversized_cells = materialize(
            assignments.groupBy("cell")
            .agg(
                F.count("*").alias("size"),
                varying_bits.bitwiseAND(F.bit_or("free")).alias("free"),
            )
            .filter(
                (F.col("size") > max_cell_size) & (F.bit_count("free") > max_distance)
            )
        )
        assignments = assignments.drop("free")
        if oversized_cells.isEmpty():
            break
        finalized_cells.append(assignments.join(oversized_cells, "cell", "left_anti"))
        assignments = assignments.join(oversized_cells, "cell")

    cells = union_all([*finalized_cells, assignments])
    cells = cells.withColumn(
        "table", F.pmod("cell", F.lit(1 + cells.count() // max_cell_size))
    )
    search = partial(_search_table, max_distance)
    tables = repartition_for_fan_out(cells, ["table"]).groupBy("table")
    return tables.applyInArrow(lambda table: search(table), "node long, root long")


def _split_cells(rows: DataFrame, n_bands: int, max_cell_size: int) -> DataFrame:
    """Split each cell's ``free`` bits into bands and assign every row to one subcell per band.

    A cell is responsible only for pairs that match on all of its non-free bits.
    """
    free_bits_sql = "filter(transform(sequence(0, 63), b -> shiftleft(1L, b)), bit -> (free & bit) != 0)"
    other_bands_sql = f"filter(bits, (bit, i) -> i % {n_bands} != part)"
    n_pivots = F.ceil(F.log(_SHRINK_PER_PIVOT, F.col("size") / max_cell_size)).cast(
        "int"
    )
    distances = F.transform(
        F.slice(F.lit(_PIVOTS.view(np.int64)), 1, F.greatest(n_pivots, F.lit(1))),
        lambda pivot: F.bit_count(
            pivot.bitwiseXOR(F.col("fingerprint")).bitwiseAND(F.bitwise_not("free"))
        ),
    )
    return (
        rows.withColumn("bits", F.expr(free_bits_sql))
        .withColumn("part", F.explode(F.lit(list(range(n_bands)))))
        .withColumn(
            "free",
            F.expr(f"aggregate({other_bands_sql}, 0L, (mask, bit) -> mask | bit)"),
        )
        .select(
            "fingerprint", "free", F.xxhash64("cell", "part", distances).alias("cell")
        )
    )


def _search_table(max_distance: int, rows: pa.Table) -> pa.Table:
    """Search complete cells in order of first-pivot distance, which bounds the lookahead."""
    fingerprints = rows["fingerprint"].to_numpy()
    distances = np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ _PIVOTS).view(
        np.int8
    )
    sort_keys = batches.factorize(rows["cell"].to_numpy())[1] * 256 + distances[:, 0]
    order = sort_keys.argsort()
    distances = distances[order]
    sort_keys = sort_keys[order]
    bits = fingerprints[order].view(np.uint64)
    window_ends = sort_keys.searchsorted(sort_keys + max_distance, "right") - 1

    nodes, node_indices = np.unique(fingerprints[order], return_inverse=True)
    roots = np.arange(len(nodes))
    active = np.arange(len(order))
    for lag in count(1):
        active = active[active + lag <= window_ends[active]]
        if not len(active):
            break
        deltas = np.abs(
            distances.take(active, axis=0) - distances.take(active + lag, axis=0)
        )
        candidates = active[deltas.max(axis=1) <= max_distance]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + lag]) <= max_distance
        ]
        _union_sets(roots, node_indices[matches], node_indices[matches + lag])
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, pointing every node at its set's smallest member."""
    while (roots[left] != roots[right]).any():
        root_pairs = np.stack([roots[left], roots[right]])
        np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
