"""Dashboard queries: two cleaned tables, eight views, and variants for large inputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberquake.analytics import views, wildfires
from emberquake.analytics.recent import filter_recent_fires, filter_recent_quakes
from emberquake.hazards import FIRE, QUAKE
from emberquake.jobs import dashboard
from emberquake.operators.joins import union_all
from emberquake.plans.recording import (
    RECORDED_AT,
    ensure_archive_folders,
    load_geocoder,
)
from emberquake.sources.folders import create_working_folder
from emberquake.sources.tables import load_table


def load_recent_quakes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = RECORDED_AT,
) -> DataFrame:
    """Load the CSV archive's complete quake records from the last 24 hours, adding the region."""
    output_dir = f"{output or create_working_folder(spark)}/recent_quakes"
    archives = ensure_archive_folders(spark, data_dir, output_dir, [QUAKE])
    return dashboard.load_quakes(spark, archives, as_of, output_dir)


def load_recent_fires(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = RECORDED_AT,
) -> DataFrame:
    """Load the current day's fires with coordinates from the CSV archive, adding the country."""
    output_dir = f"{output or create_working_folder(spark)}/recent_fires"
    archives = ensure_archive_folders(spark, data_dir, output_dir, [FIRE])
    places_df = load_table(spark, data_dir, "places")
    return dashboard.load_fires(spark, archives, as_of, output_dir, places_df)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = RECORDED_AT,
) -> DataFrame:
    """Load both CSV archives once, publish all eight views, and return a summary of them."""
    output_dir = output or create_working_folder(spark)
    archives = ensure_archive_folders(spark, data_dir, output_dir)
    places_df = load_table(spark, data_dir, "places")
    return dashboard.summarize(
        dashboard.refresh_views(spark, archives, places_df, as_of, output_dir)
    )


def quake_heat_map(
    spark: SparkSession, data_dir: str, as_of: datetime = RECORDED_AT
) -> DataFrame:
    """Return one magnitude-weighted point per recent quake, along with the map centre."""
    return views.heat_map(_load_recent_quakes(spark, data_dir, as_of), "magnitude")


def fire_heat_map(
    spark: SparkSession, data_dir: str, as_of: datetime = RECORDED_AT
) -> DataFrame:
    """Return one point per recent fire detection, along with the map centre."""
    return views.heat_map(_load_recent_fires(spark, data_dir, as_of))


def magnitude_histogram(
    spark: SparkSession, data_dir: str, as_of: datetime = RECORDED_AT
) -> DataFrame:
    """Count quakes from the last 24 hours in five magnitude bins."""
    return views.magnitude_histogram(_load_recent_quakes(spark, data_dir, as_of))


def quakes_per_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = RECORDED_AT
) -> DataFrame:
    """Count quakes per minute over the last 24 hours for the timeline view."""
    return views.quakes_per_minute(_load_recent_quakes(spark, data_dir, as_of))


def top_quake_regions(
    spark: SparkSession, data_dir: str, as_of: datetime = RECORDED_AT
) -> DataFrame:
    """Return the ten regions with the most quakes in the last 24 hours."""
    return views.top_regions(_load_recent_quakes(spark, data_dir, as_of))


def top_fire_countries(
    spark: SparkSession, data_dir: str, as_of: datetime = RECORDED_AT
) -> DataFrame:
    """Return the ten countries with the most fire detections today."""
    return views.top_countries(_load_geocoded_fires(spark, data_dir, as_of))


def depth_histogram(
    spark: SparkSession, data_dir: str, as_of: datetime = RECORDED_AT
) -> DataFrame:
    """Count quakes from the last 24 hours in about 30 depth bins."""
    return views.depth_histogram(_load_recent_quakes(spark, data_dir, as_of))


def magnitude_vs_depth(
    spark: SparkSession, data_dir: str, as_of: datetime = RECORDED_AT
) -> DataFrame:
    """Return each recent quake's magnitude and depth for the scatter plot."""
    return views.magnitude_vs_depth(_load_recent_quakes(spark, data_dir, as_of))


def map_center(
    spark: SparkSession, data_dir: str, as_of: datetime = RECORDED_AT
) -> DataFrame:
    """Return only the initial map centre for each hazard, omitting hazards with no events."""
    events_by_hazard = {
        QUAKE: _load_recent_quakes(spark, data_dir, as_of),
        FIRE: _load_recent_fires(spark, data_dir, as_of),
    }
    return union_all(
        views.map_center(events_df).select(F.lit(hazard.name).alias("hazard"), "*")
        for hazard, events_df in events_by_hazard.items()
    )


def region_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = RECORDED_AT
) -> DataFrame:
    """Count quakes from the last 24 hours for every region, not just the top ten."""
    return views.region_counts(_load_recent_quakes(spark, data_dir, as_of))


def country_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = RECORDED_AT
) -> DataFrame:
    """Count today's fire detections for every country, not just the top ten."""
    return views.country_counts(_load_geocoded_fires(spark, data_dir, as_of))


def hazard_heat_grid(
    spark: SparkSession, data_dir: str, as_of: datetime = RECORDED_AT
) -> DataFrame:
    """Bin both heat maps into grids at four zoom levels, for inputs too large for a browser."""
    return views.heat_grid(
        _load_recent_quakes(spark, data_dir, as_of),
        _load_recent_fires(spark, data_dir, as_of),
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, as_of: datetime = RECORDED_AT
) -> DataFrame:
    """Return a weighted sample for the scatter plot that retains the rare strong quakes."""
    return views.scatter_sample(_load_recent_quakes(spark, data_dir, as_of))


def fire_countries_trailing_day(
    spark: SparkSession, data_dir: str, as_of: datetime = RECORDED_AT
) -> DataFrame:
    """Count fires per country over a trailing 24 hours, so the view does not reset at midnight."""
    fires_df = load_table(spark, data_dir, "fire_archive")
    return wildfires.trailing_day_by_country(
        fires_df, load_geocoder(spark, data_dir), as_of
    )


def _load_recent_quakes(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return filter_recent_quakes(load_table(spark, data_dir, "quake_archive"), as_of)


def _load_recent_fires(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return filter_recent_fires(load_table(spark, data_dir, "fire_archive"), as_of)


def _load_geocoded_fires(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return load_geocoder(spark, data_dir).with_country(
        _load_recent_fires(spark, data_dir, as_of)
    )
