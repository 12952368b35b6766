"""Geographic impact of events in the live archives: countries, places, regions and nearby fires."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberquake.analytics.geocoding import Geocoder
from emberquake.functions.evaluation import evaluate_once
from emberquake.functions.geo import COORDINATE_COLUMNS, has_valid_coordinates
from emberquake.functions.numbers import is_finite
from emberquake.functions.text import extract_region
from emberquake.functions.times import acquisition_time, to_microseconds
from emberquake.hazards import is_fire_alert, is_quake_alert
from emberquake.operators.joins import lookup_join
from emberquake.operators.proximity import Neighbourhood
from emberquake.operators.radius import sites_within_km

NEARBY_KM = 100.0
FIRE_FOLLOW_UP = timedelta(hours=48)


def _filter_valid_alerts(quakes: DataFrame) -> DataFrame:
    return quakes.dropna(subset="id").filter(
        is_quake_alert() & is_finite("magnitude") & has_valid_coordinates()
    )


def daily_by_country(
    quakes: DataFrame, fires: DataFrame, geocoder: Geocoder
) -> DataFrame:
    """Aggregate quakes, fires and their alerts by country and day."""
    quakes = quakes.filter(is_finite("magnitude")).select(
        *COORDINATE_COLUMNS, "event_time", "magnitude"
    )
    fires = fires.select(
        *COORDINATE_COLUMNS, "event_time", is_fire_alert().alias("fire_alert")
    )
    events = quakes.unionByName(fires, allowMissingColumns=True).filter(
        is_finite("latitude") & is_finite("longitude") & F.col("event_time").isNotNull()
    )
    return (
        geocoder.with_country(events)
        .groupBy("country", F.to_date("event_time").alias("event_date"))
        .agg(
            F.count("magnitude").alias("quake_count"),
            F.count_if(is_quake_alert()).alias("quake_alerts"),
            F.max("magnitude").alias("max_magnitude"),
            F.count_if(F.col("magnitude").isNull()).alias("fire_count"),
            F.count_if("fire_alert").alias("fire_alerts"),
        )
    )


def places_near_alerts(
    quakes: DataFrame, places: DataFrame, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Summarize distinct alert-level quakes within ``radius_km`` for each place that has any.

    Only a quake reported at multiple locations can match a place twice. All other quakes are
    pre-aggregated without their ids before the shuffle.
    """
    max_magnitude = F.max("magnitude").alias("magnitude")
    reports = (
        _filter_valid_alerts(quakes)
        .groupBy("id", *COORDINATE_COLUMNS)
        .agg(max_magnitude)
    )
    relocated = reports.groupBy("id").count().filter(F.col("count") > 1)
    epicentres = (
        lookup_join(
            reports, relocated.withColumn("moved_id", F.col("id")), ["id"], "left"
        )
        .groupBy("moved_id", *COORDINATE_COLUMNS)
        .agg(F.count("*").alias("quakes"), max_magnitude)
    )
    single_location_count = F.sum(
        F.when(F.col("moved_id").isNull(), F.col("quakes")).otherwise(0)
    )
    sites = places.select("place_id", F.col("cc").alias("country"), "lat", "lon")
    return (
        sites_within_km(epicentres, sites, radius_km)
        .groupBy("place_id", "country")
        .agg(
            (single_location_count + F.count_distinct("moved_id")).alias("quake_count"),
            F.max("magnitude").alias("max_magnitude"),
            F.min("distance_km").alias("nearest_km"),
        )
    )


def fires_after_alerts(
    quakes: DataFrame,
    fires: DataFrame,
    neighbourhood: Neighbourhood = Neighbourhood(NEARBY_KM, FIRE_FOLLOW_UP),
) -> DataFrame:
    """Summarize the distinct nearby fire detections that followed each alert-level quake."""
    event_time_us = F.unix_micros("event_time")
    searches = (
        _filter_valid_alerts(quakes.dropna(subset="event_time"))
        .select(
            F.col("id").alias("search_id"),
            *COORDINATE_COLUMNS,
            (event_time_us + 1).alias("from_us"),
            (event_time_us + to_microseconds(neighbourhood.longest_period)).alias(
                "to_us"
            ),
        )
        .distinct()
        .withColumns({"above": F.lit(-math.inf), "below": F.lit(math.inf)})
    )
    detections = (
        fires.filter(has_valid_coordinates())
        .select(
            *COORDINATE_COLUMNS,
            evaluate_once(F.unix_micros(acquisition_time())).alias("time_us"),
        )
        .dropna(subset="time_us")
        .distinct()
        .withColumns({"strength": F.lit(0.0), "weight": F.lit(1)})
    )
    return neighbourhood.summarize(searches, detections, nearest=True).select(
        F.col("search_id").alias("id"),
        F.col("event_count").alias("fire_count"),
        F.timestamp_micros("first_us").alias("first_fire_at"),
        "nearest_km",
    )


def rate_spikes(quakes: DataFrame, min_count: int = 3, factor: int = 3) -> DataFrame:
    """Find hours when a region's count exceeds ``factor`` times its prior 24-hour hourly mean."""
    hour, day = 3600, 24 * 3600
    trailing_window = (
        Window.partitionBy("region")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-day, -hour)
    )
    count = F.col("quake_count")
    return (
        quakes.dropna(subset=["id", "event_time"])
        .withColumn("region", extract_region())
        .groupBy("region", F.date_trunc("hour", "event_time").alias("hour_start"))
        .agg(F.count_distinct("id").alias("quake_count"))
        .withColumn(
            "previous_day_count",
            F.coalesce(F.sum(count).over(trailing_window), F.lit(0)),
        )
        .filter(
            (count >= min_count) & (24 * count > factor * F.col("previous_day_count"))
        )
    )


def frequent_places(quakes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find ``place`` values in at least ``min_share`` of the rows, using fixed-size sketches.

    All such places are returned, and none below half that share. The error in each count is less
    than a quarter of ``min_share`` times the row count. Raw ``place`` values are not shuffled.
    """
    max_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    # Merge sketches in two stages so that no task receives one from every input task.
    sketches = (
        quakes.dropna(subset="place")
        .withColumn("merger", F.shiftright(F.spark_partition_id(), 10))
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(place, {max_tracked})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty partitions do not emit an untyped sketch.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_rows"
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_rows"))
        .withColumnsRenamed({"item": "place", "count": "approx_count"})
    )
