"""Aggregate satellite detections into wildfire locations, durations and extents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberquake.analytics.geocoding import Geocoder
from emberquake.analytics.recent import (
    HORIZON,
    is_recent,
    filter_fires_with_coordinates,
)
from emberquake.functions.evaluation import evaluate_once
from emberquake.functions.geo import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    grid_cell,
    has_valid_coordinates,
)
from emberquake.functions.numbers import is_finite
from emberquake.functions.times import acquisition_time
from emberquake.operators.graphs import label_connected_areas

# Natural key of a detection in the archive; it does not include the satellite.
DETECTION_KEY_COLUMNS = ("acq_date", "acq_time", *COORDINATE_COLUMNS)

CELLS_PER_DEGREE = 16

# 2^14 registers: 8 KiB per sketch and a standard error of 0.8 percent.
_SKETCH_BITS = 14


def geocode_fire_locations(fires: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Return each distinct location with its detection count and nearest place."""
    valid_fires = fires.filter(is_finite("latitude") & is_finite("longitude"))
    return geocoder.with_place(
        valid_fires.groupBy(*COORDINATE_COLUMNS).agg(
            F.count("*").alias("detection_count")
        )
    )


def trailing_day_by_country(
    fires: DataFrame, geocoder: Geocoder, as_of: datetime
) -> DataFrame:
    """Count detections per country in the 24 hours before ``as_of``, by acquisition minute."""
    # Valid dates sort lexicographically, which allows predicate pushdown on the stored column.
    start_date = F.date_format(F.lit(as_of - HORIZON), "yyyy-MM-dd")
    recent_fires = (
        filter_fires_with_coordinates(fires.filter(F.col("acq_date") >= start_date))
        .select(
            *COORDINATE_COLUMNS, evaluate_once(acquisition_time()).alias("acquired_at")
        )
        .filter(is_recent(as_of, time="acquired_at"))
    )
    is_before_today = F.col("acquired_at") < F.date_trunc("day", F.lit(as_of))
    return (
        geocoder.with_country(recent_fires)
        .groupBy("country")
        .agg(
            F.count("*").alias("fire_count"),
            F.count_if(is_before_today).alias("yesterday_count"),
            F.max("acquired_at").alias("last_acquired_at"),
        )
    )


def _aggregate_by_cell_and_day(fires: DataFrame, wrap: bool) -> DataFrame:
    brightness = F.when(is_finite("brightness"), F.col("brightness"))
    return (
        fires.filter(has_valid_coordinates() & F.col("event_time").isNotNull())
        .groupBy(
            F.to_date("event_time").alias("day"), *grid_cell(1 / CELLS_PER_DEGREE, wrap)
        )
        .agg(F.count("*").alias("detections"), F.max(brightness).alias("brightness"))
    )


def burning_streaks(fires: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with detections in a grid cell."""
    row_num = F.row_number().over(Window.partitionBy(*CELL_COLUMNS).orderBy("day"))
    return (
        _aggregate_by_cell_and_day(fires, wrap=False)
        .withColumn("streak", F.unix_date("day") - row_num)
        .groupBy(*CELL_COLUMNS, "streak")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("detections").alias("detection_count"),
            F.max("brightness").alias("max_brightness"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("streak")
    )


def find_fire_complexes(fires: DataFrame) -> DataFrame:
    """Group burning cells adjacent in space and time, keyed by each group's first day and cell."""
    layer = F.unix_date("day").alias("layer")
    nodes = _aggregate_by_cell_and_day(fires, wrap=True).select(
        layer, *CELL_COLUMNS, "detections"
    )
    return (
        label_connected_areas(nodes, columns=360 * CELLS_PER_DEGREE)
        .groupBy(
            F.date_from_unix_date("area_layer").alias("first_date"),
            "area_lat",
            "area_lon",
        )
        .agg(
            F.date_from_unix_date(F.max("layer")).alias("last_date"),
            F.count_distinct(*CELL_COLUMNS).alias("cell_count"),
            F.sum("detections").alias("detection_count"),
        )
        .withColumnsRenamed({"area_lat": "cell_lat", "area_lon": "cell_lon"})
    )


def daily_sketches(fires: DataFrame) -> DataFrame:
    """Compute daily row counts and HyperLogLog sketches of detections and locations."""
    valid_fires = fires.filter(is_finite("latitude") & is_finite("longitude"))
    return (
        valid_fires.dropna(subset=["event_time", *DETECTION_KEY_COLUMNS])
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*DETECTION_KEY_COLUMNS), _SKETCH_BITS).alias(
                "detections"
            ),
            F.hll_sketch_agg(F.xxhash64(*COORDINATE_COLUMNS), _SKETCH_BITS).alias(
                "spots"
            ),
        )
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct detections and locations per day, plus an overall row labelled ``all``."""

    def estimate_distinct(sketch_col: str) -> Column:
        # An unmerged sketch's estimate depends on update order. A union with itself removes
        # that dependency, so partitioning and duplicate rows cannot change the result.
        merged = F.hll_union_agg(sketch_col)
        return F.coalesce(F.hll_sketch_estimate(F.hll_union(merged, merged)), F.lit(0))

    aggregations = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        estimate_distinct("detections").alias("approx_detections"),
        estimate_distinct("spots").alias("approx_spots"),
    ]
    daily_estimates = sketches.groupBy(
        F.date_format("day", "yyyy-MM-dd").alias("day_label")
    ).agg(*aggregations)
    return daily_estimates.union(
        sketches.agg(F.lit("all").alias("day_label"), *aggregations)
    )
