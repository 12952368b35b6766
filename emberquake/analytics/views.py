"""Datasets for the dashboard's maps and charts, built from the cleaned tables of recent events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberquake.functions.bins import EqualWidthBins, range_labels, right_closed_range
from emberquake.functions.geo import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    grid_cell,
    has_valid_coordinates,
)
from emberquake.functions.numbers import is_finite, is_number
from emberquake.functions.times import floor_minute
from emberquake.hazards import FIRE, QUAKE
from emberquake.operators.ranking import top_k
from emberquake.operators.sampling import stratified_sample

MAGNITUDE_EDGES = (-1, 1, 2, 3, 4, 5)
DEPTH_BINS = 30
TOP_COUNT = 10

# Cell size of the finest heat grid, and the cell size multiplier for each zoom level.
FINEST_CELL_DEGREES = 0.125
ZOOM_FACTORS = (64, 16, 4, 1)


def map_center(events: DataFrame) -> DataFrame:
    """Return the mean coordinates as ``center_lat`` and ``center_lon``; no row for empty input."""
    means = F.avg("latitude").alias("center_lat"), F.avg("longitude").alias(
        "center_lon"
    )
    return events.agg(*means).filter(F.col("center_lat").isNotNull())


def heat_map(events: DataFrame, *weight_cols: str) -> DataFrame:
    """Return one point per event, with an optional weight column and the map's centre."""
    center = map_center(events).select(F.struct("*")).scalar().alias("center")
    return events.select(*COORDINATE_COLUMNS, *weight_cols, center).select(
        *COORDINATE_COLUMNS, *weight_cols, "center.*"
    )


def heat_grid(quakes: DataFrame, fires: DataFrame) -> DataFrame:
    """Aggregate events to a grid per zoom level, weighting quakes by magnitude and fires by 1.

    Events are aggregated once on the finest grid, then rolled up to the coarser grids.
    """
    quakes = quakes.filter(is_finite("magnitude")).withColumn(
        "hazard", F.lit(QUAKE.name)
    )
    fires = fires.withColumns({"hazard": F.lit(FIRE.name), "magnitude": F.lit(1.0)})
    finest_grid = (
        quakes.select("hazard", "magnitude", *COORDINATE_COLUMNS)
        .union(fires.select("hazard", "magnitude", *COORDINATE_COLUMNS))
        .filter(has_valid_coordinates())
        .groupBy("hazard", *grid_cell(FINEST_CELL_DEGREES))
        .agg(F.count("*").alias("points"), F.sum("magnitude").alias("weight"))
    )
    return (
        finest_grid.withColumn("factor", F.explode(F.lit(list(ZOOM_FACTORS))))
        .groupBy(
            "hazard",
            (F.col("factor") * FINEST_CELL_DEGREES).alias("cell_deg"),
            *(
                F.floor(F.col(axis) / F.col("factor")).cast("int").alias(axis)
                for axis in CELL_COLUMNS
            ),
        )
        .agg(
            F.sum("points").alias("point_count"),
            F.round(F.sum("weight"), 6).alias("weight"),
        )
    )


def magnitude_histogram(
    quakes: DataFrame, edges: Sequence[float] = MAGNITUDE_EDGES
) -> DataFrame:
    """Count quakes per right-closed magnitude bin, ordered by ``bin_no``, including empty bins.

    Magnitudes outside the edges are excluded; end the edges with infinity for an overflow bin.
    """
    bin_label = right_closed_range(F.col("magnitude"), edges)
    bins = [
        F.struct(
            F.lit(bin_no).alias("bin_no"),
            F.lit(label).alias("magnitude_range"),
            F.count_if(F.col("label") == label).alias("quake_count"),
        )
        for bin_no, label in enumerate(range_labels(edges), start=1)
    ]
    bin_counts = quakes.select(bin_label.alias("label")).agg(
        F.array(*bins).alias("bins")
    )
    return bin_counts.select(F.inline("bins"))


def quakes_per_minute(quakes: DataFrame) -> DataFrame:
    """Count quakes per minute for the timeline. Minutes with no quakes are omitted."""
    minute = floor_minute("event_time").alias("minute_start")
    return quakes.groupBy(minute).agg(F.count("*").alias("quake_count"))


def region_counts(quakes: DataFrame) -> DataFrame:
    """Count quakes per region, treating ``Unknown`` and the empty string as regular regions."""
    return quakes.groupBy("region").agg(F.count("*").alias("quake_count"))


def country_counts(fires: DataFrame) -> DataFrame:
    """Count geocoded fire detections per country."""
    return fires.groupBy("country").agg(F.count("*").alias("fire_count"))


def top_regions(quakes: DataFrame, k: int = TOP_COUNT) -> DataFrame:
    """Return the ``k`` regions with the most quakes, breaking ties by name."""
    return top_k(region_counts(quakes), [F.desc("quake_count"), "region"], k)


def top_countries(fires: DataFrame, k: int = TOP_COUNT) -> DataFrame:
    """Return the ``k`` countries with the most fire detections, breaking ties by country code."""
    return top_k(country_counts(fires), [F.desc("fire_count"), "country"], k)


def depth_histogram(quakes: DataFrame, max_bins: int = DEPTH_BINS) -> DataFrame:
    """Count quakes per non-empty depth bin, deriving the bin width from the observed range."""
    depths = quakes.filter(is_finite("depth")).select("depth")
    min_depth, max_depth = depths.agg(F.min("depth"), F.max("depth")).first()
    bins = EqualWidthBins.covering(min_depth or 0.0, max_depth or 0.0, max_bins)
    counts = depths.groupBy(bins.number(F.col("depth")).alias("number")).count()
    return counts.select(
        bins.edge(F.col("number")).alias("bin_start"),
        bins.edge(F.col("number") + 1).alias("bin_end"),
        F.col("count").alias("quake_count"),
    )


def magnitude_vs_depth(quakes: DataFrame) -> DataFrame:
    """Return scatter plot points for quakes with a depth, plus region and time for the tooltip."""
    return quakes.filter(is_number("depth")).select(
        "depth", "magnitude", "region", "event_time"
    )


def scatter_sample(quakes: DataFrame, per_stratum: int = 100) -> DataFrame:
    """Downsample the scatter plot, stratifying by integer magnitude to retain strong quakes."""
    stratum = F.floor("magnitude").try_cast("int").alias("stratum")
    points = quakes.filter(is_finite("magnitude") & is_finite("depth"))
    points = points.select(stratum, "id", "depth", "magnitude", "event_time")
    return stratified_sample(points, "stratum", per_stratum)
