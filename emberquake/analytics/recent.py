"""Cleaned quake and fire tables for the dashboard, limited to complete events from the last day."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.functions.geo import COORDINATE_COLUMNS
from emberquake.functions.text import extract_region

HORIZON = timedelta(days=1)


def is_recent(
    as_of: datetime, horizon: timedelta = HORIZON, time: str = "event_time"
) -> Column:
    """Check if ``time`` is strictly after ``as_of - horizon``. Future times count as recent."""
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    return F.col(time) > F.lit(as_of - horizon)


def filter_complete_quakes(quakes: DataFrame) -> DataFrame:
    """Drop quakes with a null or NaN magnitude or coordinate."""
    return quakes.dropna(subset=["magnitude", *COORDINATE_COLUMNS])


def filter_fires_with_coordinates(fires: DataFrame) -> DataFrame:
    """Drop fires with a null or NaN coordinate."""
    return fires.dropna(subset=list(COORDINATE_COLUMNS))


def filter_recent_quakes(
    quakes: DataFrame, as_of: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return recent, complete quakes with a ``region`` column. Duplicate rows are kept."""
    recent = filter_complete_quakes(quakes.filter(is_recent(as_of, horizon)))
    return recent.withColumn("region", extract_region())


def filter_recent_fires(
    fires: DataFrame, as_of: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return recent fires that have coordinates.

    Fire event times are always midnight, so a one-day horizon only reaches back to today.
    """
    return filter_fires_with_coordinates(fires.filter(is_recent(as_of, horizon)))
