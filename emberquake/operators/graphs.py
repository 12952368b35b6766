"""Connected-component labelling on a grid, and root finding in a forest."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.operators.components import component_roots
from emberquake.operators.joins import lookup_join
from emberquake.sources.tables import materialize

# Number of edges each task processes in memory, at 16 bytes per edge.
EDGES_PER_TASK = 1_000_000

# A node id is a packed integer that sorts like (layer, cell_lat, cell_lon), with this many bits per
# cell coordinate. The offsets make each field non-negative.
_CELL_BITS = 16
_CELL_OFFSET = 1 << (_CELL_BITS - 1)
_LAYER_BITS = 24
_LAYER_OFFSET = 1 << (_LAYER_BITS - 1)

# Tiles start at 64 nodes per side and become four times as wide on each pass.
_FIRST_TILE_BITS = 6
_TILE_GROWTH_BITS = 2


def label_connected_areas(
    cells: DataFrame, columns: int, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``area_layer``, ``area_lat`` and ``area_lon``: the smallest node in each component.

    Each row is a distinct node with integer ``layer``, ``cell_lat`` and ``cell_lon``. Nodes are
    adjacent if all three differ by at most one. ``cell_lon`` wraps around after ``columns`` cells.
    """
    layer = F.col("layer")
    row = F.col("cell_lat")
    col = F.col("cell_lon")
    nodes = cells.withColumn("node", _pack_node_id(layer, row, col)).checkpoint()
    forward_steps = [
        list(step) for step in product((-1, 0, 1), repeat=3) if step > (0, 0, 0)
    ]
    step = F.col("step")
    wrapped_col = F.pmod(col + step[2] + columns // 2, F.lit(columns)) - columns // 2
    edges = (
        nodes.withColumn("step", F.explode(F.lit(forward_steps)))
        .select(
            "node",
            _pack_node_id(layer + step[0], row + step[1], wrapped_col).alias("other"),
        )
        .join(nodes.select(F.col("node").alias("other")), "other")
    )
    roots = _connected_components(edges, _FIRST_TILE_BITS, task_edges)
    root_coords = _unpack(F.coalesce("root", "node"))
    offsets = {
        "area_layer": _LAYER_OFFSET,
        "area_lat": _CELL_OFFSET,
        "area_lon": _CELL_OFFSET,
    }
    return nodes.join(roots, "node", "left").select(
        *cells.columns,
        *(
            (coord - offsets[name]).cast("int").alias(name)
            for coord, name in zip(root_coords, offsets)
        ),
    )


def _pack_node_id(layer: Column, row: Column, col: Column) -> Column:
    high_bits = (
        F.shiftleft(layer.cast("long") + _LAYER_OFFSET, _CELL_BITS) + row + _CELL_OFFSET
    )
    return F.shiftleft(high_bits, _CELL_BITS) + col + _CELL_OFFSET


def _unpack(node: Column) -> list[Column]:
    mask = (1 << _CELL_BITS) - 1
    row = F.shiftright(node, _CELL_BITS).bitwiseAND(mask)
    return [F.shiftright(node, 2 * _CELL_BITS), row, node.bitwiseAND(mask)]


def _connected_components(
    edges: DataFrame, tile_bits: int, task_edges: int
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots may be omitted.

    Edges are partitioned by tile and each task runs a local union-find. A boundary node gets a root
    in each of its tiles, and those roots form a much smaller graph, which is solved recursively on
    larger tiles. The number of passes depends on the grid size, not on path length.
    """
    edges = edges.checkpoint()
    n_tasks = math.ceil(edges.count() / task_edges)
    if n_tasks <= 1:
        return edges.coalesce(1).mapInArrow(_union_find, "node LONG, root LONG")
    if tile_bits >= _LAYER_BITS:
        endpoints = F.greatest("node", "other").alias("node"), F.least(
            "node", "other"
        ).alias("root")
        return component_roots(edges.select(*endpoints))

    tile_keys = [F.shiftright(coord, tile_bits) for coord in _unpack(F.col("node"))]
    local_roots = edges.repartition(n_tasks, *tile_keys).mapInArrow(
        _union_find, "node LONG, root LONG"
    )
    local_roots = local_roots.checkpoint()
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("other"))
    root_edges = local_roots.join(min_roots, "node").filter(
        F.col("root") != F.col("other")
    )
    root_edges = root_edges.select(F.col("root").alias("node"), "other").distinct()
    merged = _connected_components(
        root_edges, tile_bits + _TILE_GROWTH_BITS, task_edges
    )
    relabelled = lookup_join(
        min_roots, merged.withColumnRenamed("node", "other"), ["other"], "left"
    )
    return relabelled.select("node", F.coalesce("root", "other").alias("root"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition: repeatedly link roots to smaller roots and compress paths."""
    pairs = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not pairs:
        return
    nodes, endpoints = np.unique(np.hstack(pairs), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})


def find_roots(edges: DataFrame) -> DataFrame:
    """Add ``root_id`` and ``steps`` (depth) to the (``id``, ``parent_id``) edges of a forest.

    Only internal nodes take part in the iterative pointer jumping. Each pass doubles the distance
    covered, so a path of n edges takes about log2(n) passes.
    """
    edges = edges.withColumns(
        {"root_id": F.col("parent_id"), "steps": F.lit(1)}
    ).checkpoint()
    parents = edges.select(F.col("parent_id").alias("id")).distinct()
    internal_edges = edges.join(parents, "id", "left_semi")
    while True:
        internal_edges = materialize(_jump_pointers(internal_edges, internal_edges))
        if internal_edges.filter("moved").isEmpty():
            return _jump_pointers(edges, internal_edges).drop("moved")


def _jump_pointers(edges: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Advance each edge's ``root_id`` to the furthest known ancestor of that node."""
    ancestor_lookup = ancestors.select(
        F.col("id").alias("root_id"),
        F.col("root_id").alias("_ancestor"),
        F.col("steps").alias("_further"),
    )
    return lookup_join(edges, ancestor_lookup, ["root_id"], "left").select(
        "id",
        "parent_id",
        F.coalesce("_ancestor", "root_id").alias("root_id"),
        (F.col("steps") + F.coalesce("_further", F.lit(0))).alias("steps"),
        F.col("_ancestor").isNotNull().alias("moved"),
    )
