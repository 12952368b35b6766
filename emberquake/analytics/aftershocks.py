"""Aftershocks: weaker quakes that follow a stronger one closely in space and time."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from emberquake.analytics.catalogue import deduplicate_quakes, filter_valid_quakes
from emberquake.functions.geo import COORDINATE_COLUMNS
from emberquake.functions.times import to_microseconds
from emberquake.hazards import is_quake_alert
from emberquake.operators.graphs import find_roots
from emberquake.operators.proximity import Neighbourhood

AFTERSHOCK_RANGE = Neighbourhood(radius_km=50.0, longest_period=timedelta(hours=168))
MAIN_SHOCK_MAGNITUDE = 5.0


def _prepare_quakes(history: DataFrame) -> DataFrame:
    time_us = F.unix_micros("event_time").alias("time_us")
    return deduplicate_quakes(
        filter_valid_quakes(history), *COORDINATE_COLUMNS, "magnitude", time_us
    ).checkpoint()


def _group_identical_quakes(quakes: DataFrame) -> GroupedData:
    """Group quakes that differ only by id, since a proximity search treats them the same."""
    return quakes.groupBy(
        *COORDINATE_COLUMNS, "time_us", F.col("magnitude").alias("strength")
    )


def aftershock_counts(
    history: DataFrame,
    min_magnitude: float = MAIN_SHOCK_MAGNITUDE,
    neighbourhood: Neighbourhood = AFTERSHOCK_RANGE,
) -> DataFrame:
    """Count total and first-day aftershocks for each quake of at least ``min_magnitude``."""
    quakes = _prepare_quakes(history)
    mainshocks = quakes.filter(F.col("magnitude") >= min_magnitude)
    searches = mainshocks.select(
        F.struct("id", "magnitude").alias("search_id"),
        *COORDINATE_COLUMNS,
        (F.col("time_us") + 1).alias("from_us"),
        (F.col("time_us") + to_microseconds(timedelta(days=1))).alias("early_us"),
        (F.col("time_us") + to_microseconds(neighbourhood.longest_period)).alias(
            "to_us"
        ),
        F.lit(-math.inf).alias("above"),
        F.col("magnitude").alias("below"),
    )
    events = _group_identical_quakes(quakes).agg(F.count("*").alias("weight"))
    return neighbourhood.summarize(searches, events).select(
        "search_id.*",
        F.col("event_count").alias("aftershock_count"),
        F.col("early_count").alias("first_day_count"),
        F.col("strongest").alias("max_aftershock"),
    )


def aftershock_sequences(
    history: DataFrame, neighbourhood: Neighbourhood = AFTERSHOCK_RANGE
) -> DataFrame:
    """Return each quake with its parent, the mainshock of its sequence and its generation.

    The parent is the latest alert-level quake that was nearby, earlier and stronger.
    """
    quakes = _prepare_quakes(history)
    searches = quakes.select(
        F.col("id").alias("search_id"),
        *COORDINATE_COLUMNS,
        (F.col("time_us") - to_microseconds(neighbourhood.longest_period)).alias(
            "from_us"
        ),
        (F.col("time_us") - 1).alias("to_us"),
        F.col("magnitude").alias("above"),
        F.lit(math.inf).alias("below"),
    )
    events = _group_identical_quakes(quakes.filter(is_quake_alert())).agg(
        F.min("id").alias("label")
    )
    ancestry = find_roots(
        neighbourhood.latest(searches, events).toDF("id", "parent_id")
    )
    return quakes.join(ancestry, "id", "left").select(
        "id",
        "parent_id",
        F.coalesce("root_id", "id").alias("mainshock_id"),
        F.coalesce("steps", F.lit(0)).alias("generation"),
    )
