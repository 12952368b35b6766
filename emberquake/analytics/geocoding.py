"""Reverse geocoding: map coordinates to the nearest gazetteer place and its country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberquake.functions.numbers import is_finite
from emberquake.functions.text import UNKNOWN
from emberquake.operators.nearest import SiteIndex, nearest_point


class Geocoder:
    """Reverse geocoder over a gazetteer with columns ``place_id``, ``lat``, ``lon`` and ``cc``.

    Distances are planar, in degrees, with no cutoff and no wrapping at the antimeridian. Ties go
    to the lowest ``place_id``. The saved ``index`` of another geocoder can be passed as ``places``.
    """

    def __init__(self, places: DataFrame | SiteIndex) -> None:
        if isinstance(places, SiteIndex):
            self.index = places
        else:
            valid_places = places.filter(is_finite("lat") & is_finite("lon"))
            self.index = SiteIndex.build(
                valid_places.select("place_id", "lat", "lon", "cc")
            )

    def with_place(self, points: DataFrame) -> DataFrame:
        """Add ``place_id``, ``country`` and ``distance_deg`` to a batch or streaming DataFrame."""
        return nearest_point(points, self.index).select(
            *points.columns,
            "site.place_id",
            F.coalesce("site.cc", F.lit(UNKNOWN)).alias("country"),
            "distance_deg",
        )

    def with_country(self, points: DataFrame) -> DataFrame:
        """Add ``country``, set to ``Unknown`` for missing coordinates or an empty gazetteer."""
        return self.with_place(points).drop("place_id", "distance_deg")
