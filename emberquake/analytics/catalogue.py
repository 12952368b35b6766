"""Helpers for the historical quake catalogue, whose overlapping export pages can duplicate rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.functions.geo import has_valid_coordinates
from emberquake.functions.numbers import is_finite


def deduplicate_quakes(history: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per quake with ``id`` and ``columns``. Only these are read and shuffled."""
    return history.select("id", *columns).distinct()


def filter_valid_quakes(history: DataFrame) -> DataFrame:
    """Keep rows with a finite magnitude and valid coordinates."""
    return history.filter(is_finite("magnitude") & has_valid_coordinates())


def filter_by_years(history: DataFrame, years: range) -> DataFrame:
    """Keep rows in the given calendar years, using a filter that allows predicate pushdown."""
    start, stop = (
        datetime(year, 1, 1, tzinfo=timezone.utc) for year in (years.start, years.stop)
    )
    return history.filter((F.col("event_time") >= start) & (F.col("event_time") < stop))
