"""Grid cells and distances for rows with ``latitude`` and ``longitude`` in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

COORDINATE_COLUMNS = ("latitude", "longitude")
CELL_COLUMNS = ("cell_lat", "cell_lon")


def has_valid_coordinates(
    lat_col: str = "latitude", lon_col: str = "longitude"
) -> Column:
    """Return true where both coordinates are in range, which excludes null and NaN."""
    return F.col(lat_col).between(-90.0, 90.0) & F.col(lon_col).between(-180.0, 180.0)


def grid_cell(cell_degrees: float, wrap: bool = False) -> list[Column]:
    """Return square-grid indices ``cell_lat`` and ``cell_lon``. ``wrap`` maps longitude 180 to -180."""
    longitude = F.col("longitude")
    if wrap:
        longitude = F.when(longitude == 180, -180.0).otherwise(longitude)
    return [
        F.floor(F.col("latitude") / cell_degrees).try_cast("int").alias("cell_lat"),
        F.floor(longitude / cell_degrees).try_cast("int").alias("cell_lon"),
    ]


def unit_vector(
    lat_col: str = "latitude", lon_col: str = "longitude"
) -> dict[str, Column]:
    """Convert a point to Cartesian ``x``, ``y``, ``z`` on the unit sphere.

    This avoids special cases at the antimeridian and the poles.
    """
    lat, lon = F.radians(lat_col), F.radians(lon_col)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def km_to_chord_length(distance_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def great_circle_km(squared_chord: Column) -> Column:
    """Convert a squared chord length on the unit sphere to a great-circle distance in km."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(squared_chord) / 2)


def segment_distance(segment: Column) -> Column:
    """Return the planar distance in degrees from the row's point to a line segment.

    ``segment`` is a struct with ``lat``, ``lon``, ``end_lat`` and ``end_lon`` fields.
    """
    seg_dlat = segment["end_lat"] - segment["lat"]
    seg_dlon = segment["end_lon"] - segment["lon"]
    point_dlat = F.col("latitude") - segment["lat"]
    point_dlon = F.col("longitude") - segment["lon"]
    projection = F.try_divide(
        point_dlat * seg_dlat + point_dlon * seg_dlon,
        seg_dlat * seg_dlat + seg_dlon * seg_dlon,
    )
    # A zero-length segment gives a null projection. ``greatest`` skips it, selecting the start point.
    fraction = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    dlat = point_dlat - fraction * seg_dlat
    dlon = point_dlon - fraction * seg_dlon
    return F.sqrt(dlat**2 + dlon**2)
