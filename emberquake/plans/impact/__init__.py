"""Analyses of the full live archives: geographic impact and fire clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberquake.analytics import impact, wildfires
from emberquake.plans.recording import load_geocoder
from emberquake.sources.folders import create_working_folder
from emberquake.sources.tables import load_table, write_table


def geocode_fire_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode each archived fire location to the nearest gazetteer place and country."""
    return wildfires.geocode_fire_locations(
        _load_fire_archive(spark, data_dir), load_geocoder(spark, data_dir)
    )


def country_hazard_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quakes, fires and their alerts by country and day."""
    geocoder = load_geocoder(spark, data_dir)
    return impact.daily_by_country(
        _load_quake_archive(spark, data_dir),
        _load_fire_archive(spark, data_dir),
        geocoder,
    )


def places_near_quake_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the alert-level quakes within 100 km of each gazetteer place."""
    places = load_table(spark, data_dir, "places")
    return impact.places_near_alerts(_load_quake_archive(spark, data_dir), places)


def fires_after_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fires detected within 100 km and two days after each alert-level quake."""
    return impact.fires_after_alerts(
        _load_quake_archive(spark, data_dir), _load_fire_archive(spark, data_dir)
    )


def region_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each region's hourly quake count relative to its preceding day."""
    return impact.rate_spikes(_load_quake_archive(spark, data_dir))


def frequent_quake_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent quake locations using bounded memory."""
    return impact.frequent_places(_load_quake_archive(spark, data_dir))


def persistent_fire_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells burning on consecutive days, such as gas flares, which inflate maps and counts."""
    return wildfires.burning_streaks(_load_fire_archive(spark, data_dir))


def fire_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster detections into fire complexes connected in space and across consecutive days."""
    return wildfires.find_fire_complexes(_load_fire_archive(spark, data_dir))


def approx_distinct_fires(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a mergeable sketch per day, and estimate distinct detections per day and overall."""
    sketches = wildfires.daily_sketches(_load_fire_archive(spark, data_dir))
    stored_sketches = write_table(
        sketches, f"{output or create_working_folder(spark)}/sketches"
    )
    return wildfires.distinct_estimates(stored_sketches)


def _load_quake_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "quake_archive")


def _load_fire_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fire_archive")
