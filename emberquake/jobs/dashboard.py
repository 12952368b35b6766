"""Load the CSV archives and publish the dashboard tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberquake.analytics import views
from emberquake.analytics.geocoding import Geocoder
from emberquake.analytics.recent import (
    HORIZON,
    filter_recent_fires,
    filter_recent_quakes,
)
from emberquake.functions.numbers import format_decimal
from emberquake.hazards import FIRE, QUAKE, Hazard
from emberquake.jobs.maintenance import build_archive_conversion_job, read_converted
from emberquake.operators.joins import union_all
from emberquake.session import run_concurrently
from emberquake.sources.batches import BatchLog
from emberquake.sources.folders import exists, move, staged


def load_quakes(
    spark: SparkSession, archive_dir: str, as_of: datetime, output_dir: str
) -> DataFrame:
    """Load recent quakes from the CSV archive via a date-partitioned table in ``<output_dir>/tables``."""
    return filter_recent_quakes(
        _load_recent_partitions(spark, QUAKE, archive_dir, as_of, output_dir), as_of
    )


def load_fires(
    spark: SparkSession,
    archive_dir: str,
    as_of: datetime,
    output_dir: str,
    places: DataFrame,
) -> DataFrame:
    """Load and geocode recent fires from the CSV archive via a table in ``<output_dir>/tables``."""
    fires, geocoder = run_concurrently(
        spark,
        lambda: _load_recent_partitions(spark, FIRE, archive_dir, as_of, output_dir),
        lambda: Geocoder(places),
    )
    return geocoder.with_country(filter_recent_fires(fires, as_of))


def read_rejected_lines(
    spark: SparkSession, hazard: Hazard, output_dir: str
) -> DataFrame:
    """Read all lines rejected so far while loading the hazard's archive, with their source files."""
    return read_converted(spark, hazard, f"{output_dir}/tables").quarantined


def _load_recent_partitions(
    spark: SparkSession,
    hazard: Hazard,
    archive_dir: str,
    as_of: datetime,
    output_dir: str,
) -> DataFrame:
    """Ingest new files incrementally, then read only the partitions that can hold recent events."""
    build_archive_conversion_job(
        spark, archive_dir, f"{output_dir}/tables", [hazard]
    ).run()
    valid_rows = read_converted(spark, hazard, f"{output_dir}/tables").passed
    start_date = F.to_date(F.lit(as_of - HORIZON))
    return valid_rows.filter(F.col("event_date") >= start_date).select(
        *hazard.archive_schema.names
    )


def refresh_views(
    spark: SparkSession,
    archive_dir: str,
    places: DataFrame,
    as_of: datetime,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Publish a snapshot of all eight views to ``<output_dir>/views/<name>`` and read them back.

    The views are written to a staging directory and swapped in together, so a failed refresh
    leaves the previous snapshot in place. Replaced views are kept under ``<output_dir>/editions``.
    """
    quakes, fires = run_concurrently(
        spark,
        lambda: load_quakes(spark, archive_dir, as_of, output_dir),
        lambda: load_fires(spark, archive_dir, as_of, output_dir, places),
    )
    tables = {
        "quake_heat_map": views.heat_map(quakes, "magnitude"),
        "fire_heat_map": views.heat_map(fires),
        "magnitude_histogram": views.magnitude_histogram(quakes),
        "quakes_per_minute": views.quakes_per_minute(quakes),
        "top_quake_regions": views.top_regions(quakes),
        "top_fire_countries": views.top_countries(fires),
        "depth_histogram": views.depth_histogram(quakes),
        "magnitude_vs_depth": views.magnitude_vs_depth(quakes),
    }
    snapshots = BatchLog(spark, f"{output_dir}/editions")
    current_dir = f"{output_dir}/views"
    backup_dir, new_snapshot_dir = (
        snapshots.folder(snapshots.next_id() + offset) for offset in (0, 1)
    )
    with staged(spark, new_snapshot_dir) as staging_dir:
        writes = [
            partial(view.write.parquet, f"{staging_dir}/{name}")
            for name, view in tables.items()
        ]
        run_concurrently(spark, *writes)
    if exists(spark, current_dir):
        move(spark, current_dir, backup_dir)
    move(spark, new_snapshot_dir, current_dir)
    return {
        name: spark.read.schema(view.schema).parquet(f"{current_dir}/{name}")
        for name, view in tables.items()
    }


def read_view(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a currently published view from ``output_dir``."""
    return spark.read.parquet(f"{output_dir}/views/{name}")


def summarize(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize a dashboard snapshot as event counts per view and item."""
    depth_label = F.regexp_replace(format_decimal(F.col("bin_start")), r"\.0$", "")
    chart_columns = {
        "magnitude_histogram": ("magnitude_range", "quake_count"),
        "quakes_per_minute": (
            F.date_format("minute_start", "yyyy-MM-dd HH:mm"),
            "quake_count",
        ),
        "top_quake_regions": ("region", "quake_count"),
        "top_fire_countries": ("country", "fire_count"),
        "depth_histogram": (depth_label, "quake_count"),
    }
    default_columns = (F.lit("points"), F.count("*"))
    return union_all(
        view.select(F.lit(name), *chart_columns.get(name, default_columns)).toDF(
            "view_name", "item", "event_count"
        )
        for name, view in tables.items()
    )
