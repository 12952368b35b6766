"""Spatial joins from points to nearby fixed sites: points on the sphere, or lines in the plane.

Each site is indexed under every grid cell within range, and each point joins on its own cell.
The work per point is bounded by the site density, regardless of the number of points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.functions.geo import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    km_to_chord_length,
    great_circle_km,
    grid_cell,
    segment_distance,
    unit_vector,
)
from emberquake.functions.numbers import is_finite
from emberquake.operators.joins import size_aware_join

# A finer grid would replicate long segments across too many cells.
_MIN_CELL_DEGREES = 0.5


def sites_within_km(
    points_df: DataFrame, sites_df: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to every site (``lat``, ``lon``) in the radius, adding ``distance_km``."""
    chord = km_to_chord_length(radius_km)
    point_vector = {f"_spot_{axis}": coord for axis, coord in unit_vector().items()}
    site_vector = {
        f"_site_{axis}": coord for axis, coord in unit_vector("lat", "lon").items()
    }
    cube_cols = [f"_cube_{axis}" for axis in unit_vector()]
    points_df = points_df.withColumns(point_vector)
    index_df = sites_df.filter(is_finite("lat") & is_finite("lon")).withColumns(
        site_vector
    )
    squared_dist = F.lit(0.0)
    for cube_col, point, site in zip(
        cube_cols, map(F.col, point_vector), map(F.col, site_vector)
    ):
        points_df = points_df.withColumn(cube_col, F.floor(point / (2 * chord)))
        index_df = index_df.withColumn(
            cube_col, _explode_grid_indices(site - chord, site + chord, 2 * chord)
        )
        squared_dist += (point - site) * (point - site)

    # A search sphere overlaps eight cubes whose side equals its diameter.
    pairs_df = size_aware_join(points_df, index_df, cube_cols, 8 * sites_df.count())
    pairs_df = pairs_df.filter(squared_dist <= chord**2).withColumn(
        "distance_km", great_circle_km(squared_dist)
    )
    return pairs_df.drop(*cube_cols, *point_vector, *site_vector)


def lines_within_degrees(
    points_df: DataFrame, segments_df: DataFrame, line_id_col: str, max_distance: float
) -> DataFrame:
    """Join each point on the globe to every line with a segment within the planar distance.

    Segments run from ``lat``, ``lon`` to ``end_lat``, ``end_lon``. Each point-line pair appears
    once, even if several of the line's segments are in range.
    """
    segment = F.struct("lat", "lon", "end_lat", "end_lon")
    cell_size = max(max_distance, _MIN_CELL_DEGREES)
    cells_df = segments_df
    for cell_col, centre_col, start_col, limit in zip(
        CELL_COLUMNS, COORDINATE_COLUMNS, ("lat", "lon"), (90.0, 180.0)
    ):
        low = F.greatest(
            F.least(start_col, f"end_{start_col}") - max_distance, F.lit(-limit)
        )
        high = F.least(
            F.greatest(start_col, f"end_{start_col}") + max_distance, F.lit(limit)
        )
        cells_df = cells_df.filter(low <= high).withColumn(
            cell_col, _explode_grid_indices(low, high, cell_size)
        )
        cells_df = cells_df.withColumn(centre_col, (F.col(cell_col) + 0.5) * cell_size)
    # Pad the search distance by slightly more than half the cell diagonal.
    max_centre_distance = max_distance + 0.71 * cell_size
    index_df = (
        cells_df.filter(segment_distance(segment) <= max_centre_distance)
        .groupBy(
            *(F.col(name).cast("int").alias(name) for name in CELL_COLUMNS), line_id_col
        )
        .agg(F.collect_list(segment).alias("_segments"))
        .checkpoint()
    )
    index_size = index_df.agg(F.sum(F.size("_segments"))).first()[0] or 0
    return (
        size_aware_join(
            points_df.select("*", *grid_cell(cell_size)),
            index_df,
            CELL_COLUMNS,
            index_size,
        )
        .filter(
            F.exists(
                "_segments",
                lambda candidate: segment_distance(candidate) <= max_distance,
            )
        )
        .drop(*CELL_COLUMNS, "_segments")
    )


def _explode_grid_indices(low: Column, high: Column, cell_size: float) -> Column:
    """Explode an interval into one row per grid cell that it overlaps."""
    return F.explode(F.sequence(F.floor(low / cell_size), F.floor(high / cell_size)))
