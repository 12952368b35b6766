"""Detect quakes that the catalogue lists under multiple ids."""

from __future__ import annotations

import math
import sys
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberquake.analytics.catalogue import deduplicate_quakes
from emberquake.functions.geo import (
    COORDINATE_COLUMNS,
    km_to_chord_length,
    has_valid_coordinates,
    unit_vector,
)
from emberquake.functions.numbers import is_finite
from emberquake.functions.times import to_microseconds
from emberquake.operators.components import component_roots
from emberquake.operators.joins import lookup_join, prefilter_by_keys
from emberquake.operators.proximity import Neighbourhood
from emberquake.sources.tables import materialize

# Magnitudes are compared to six decimal places.
_ROUNDING_TOLERANCE = 5e-7


def duplicate_quakes(
    history: DataFrame,
    radius_km: float = 10.0,
    max_time_diff: timedelta = timedelta(seconds=2),
    max_magnitude_diff: float = 0.3,
) -> DataFrame:
    """Return transitively matching quake ids, each with its group size and canonical id.

    Two ids match if they are close in location, time and magnitude; a missing magnitude matches
    any value. The canonical id is that of the earliest quake with a magnitude, falling back to
    the earliest overall. Ties are broken by id.

    Quakes are first bucketed into grid cells small enough that all quakes in a cell match. Only
    edges between cells are kept, so many reports of one quake produce few edges. Unmatched quakes
    are never grouped.
    """
    magnitude = F.when(is_finite("magnitude"), F.col("magnitude")).alias("magnitude")
    time_us = F.unix_micros("event_time")
    cell = F.struct(
        F.floor(time_us / to_microseconds(max_time_diff)),
        *(
            F.floor(axis / (km_to_chord_length(radius_km) / 2))
            for axis in unit_vector().values()
        ),
        F.rint(F.col("magnitude") / max_magnitude_diff) + 0.0,
    )
    quakes = deduplicate_quakes(
        history.filter(has_valid_coordinates()),
        *COORDINATE_COLUMNS,
        "event_time",
        magnitude,
    )
    quakes = quakes.withColumns({"node": cell, "time_us": time_us}).checkpoint()

    reports = quakes.select(
        "node", *COORDINATE_COLUMNS, "time_us", "magnitude"
    ).distinct()
    tolerance = max_magnitude_diff + _ROUNDING_TOLERANCE
    searches = reports.select(
        F.col("node").alias("search_id"),
        *COORDINATE_COLUMNS,
        (F.col("time_us") - to_microseconds(max_time_diff)).alias("from_us"),
        (F.col("time_us") + to_microseconds(max_time_diff)).alias("to_us"),
        F.coalesce(F.col("magnitude") - tolerance, F.lit(-math.inf)).alias("above"),
        F.coalesce(F.col("magnitude") + tolerance, F.lit(math.inf)).alias("below"),
    )
    # A quake with a null magnitude finds all its matches through its own search. The sentinel
    # makes it visible only to searches from quakes that also have a null magnitude.
    strength = F.coalesce("magnitude", F.lit(-sys.float_info.max)).alias("strength")
    events = reports.select(
        F.col("node").alias("label"), *COORDINATE_COLUMNS, "time_us", strength
    )
    edges = Neighbourhood(radius_km, 2 * max_time_diff).labels(searches, events)
    edges = edges.filter("search_id != label").select(
        F.greatest("search_id", "label").alias("node"),
        F.least("search_id", "label").alias("root"),
    )

    roots = component_roots(edges)
    multi_quake_cells = quakes.groupBy("node").count().filter("count > 1")
    self_loops = (
        roots.select("root")
        .union(multi_quake_cells.select("node"))
        .select("root", "root")
    )
    cell_roots = materialize(
        roots.union(self_loops).groupBy("node").agg(F.min("root").alias("root"))
    )
    members = lookup_join(
        prefilter_by_keys(quakes, cell_roots, ["node"]), cell_roots, ["node"]
    )
    canonical_id = F.min(F.struct(F.isnull("magnitude"), "event_time", "id"))["id"]
    groups = members.groupBy("root").agg(
        canonical_id.alias("kept_id"), F.count("*").alias("group_size")
    )
    duplicates = lookup_join(members, groups.filter("group_size > 1"), ["root"])
    return duplicates.select("id", "event_time", "kept_id", "group_size")
