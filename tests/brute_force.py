"""In-memory reference implementations for verifying the distributed iterative algorithms."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np

Node = tuple[int, int, int]


def flood_fill(nodes: set[Node], columns: int) -> list[list[Node]]:
    """Return the connected components of adjacent nodes, wrapping around on the last coordinate."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for layer, row, col in component:
            for d_layer, d_row, d_col in product((-1, 0, 1), repeat=3):
                wrapped_col = (col + d_col + columns // 2) % columns - columns // 2
                neighbour = layer + d_layer, row + d_row, wrapped_col
                if neighbour in unvisited:
                    unvisited.remove(neighbour)
                    component.append(neighbour)
        components.append(component)
    return components


def hotspot_centres(points: np.ndarray) -> list[tuple]:
    """Run ten k-means (Lloyd) iterations, seeded from the twelve densest five-degree cells."""
    cell_counts = Counter(map(tuple, np.floor(points / 5)))
    centroids = (
        np.array(sorted(cell_counts, key=lambda cell: (-cell_counts[cell], cell))[:12])
        + 0.5
    ) * 5
    for _ in range(10 if cell_counts else 0):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for label in np.unique(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return [
        (i + 1, *centroid, (labels == i).sum()) for i, centroid in enumerate(centroids)
    ]
