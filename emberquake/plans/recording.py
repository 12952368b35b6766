"""Helpers that load and prepare the recorded tables for queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from emberquake.analytics.geocoding import Geocoder
from emberquake.hazards import HAZARDS, Hazard
from emberquake.sources.archive import restore_archives
from emberquake.sources.folders import exists
from emberquake.sources.tables import load_table, ensure_parallelism

# Cutoff timestamp of the live tables, and the years covered by the catalogue.
RECORDED_AT = datetime(2024, 1, 30, 18, tzinfo=timezone.utc)
CATALOGUE_YEARS = range(2014, 2024)


def load_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a raw text table, partitioned across all cores because parsing is expensive."""
    return ensure_parallelism(load_table(spark, data_dir, table_name))


def load_geocoder(spark: SparkSession, data_dir: str) -> Geocoder:
    """Build a geocoder from the recorded gazetteer."""
    return Geocoder(load_table(spark, data_dir, "places"))


def ensure_archive_folders(
    spark: SparkSession, data_dir: str, folder: str, hazards: Sequence[Hazard] = HAZARDS
) -> str:
    """Restore the recorded archives under ``folder`` on first use and return their root path."""
    files = load_table(spark, data_dir, "archive_files")
    root = f"{folder}/archives"
    if not exists(spark, root):
        restore_archives(files, root, hazards)
    return root
