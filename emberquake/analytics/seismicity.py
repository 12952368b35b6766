"""Long-term seismic activity by country and by grid cell."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberquake.analytics.catalogue import (
    deduplicate_quakes,
    filter_by_years,
    filter_valid_quakes,
)
from emberquake.analytics.geocoding import Geocoder
from emberquake.functions.geo import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    grid_cell,
    has_valid_coordinates,
)
from emberquake.functions.times import month_number, month_of, month_start
from emberquake.hazards import ALERT_MAGNITUDE, is_quake_alert
from emberquake.operators.clustering import Centroid, k_means
from emberquake.operators.graphs import label_connected_areas
from emberquake.operators.sequences import fill_periods
from emberquake.session import cached
from emberquake.sources.tables import create_local_table

RISK_CELL_DEGREES = 5
ZONE_CELLS_PER_DEGREE = 2


def risk_by_country(history: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Rank countries by their number of strong quakes."""
    quakes = deduplicate_quakes(
        filter_valid_quakes(history),
        *COORDINATE_COLUMNS,
        "magnitude",
        F.year("event_time").alias("year"),
    )
    # An unpartitioned window is safe here: there is at most one row per gazetteer country.
    rank = F.row_number().over(Window.orderBy(F.desc("strong_count"), "country"))
    return (
        geocoder.with_country(quakes)
        .groupBy("country")
        .agg(
            F.count("*").alias("quake_count"),
            F.count_if(is_quake_alert()).alias("strong_count"),
            F.avg("magnitude").alias("mean_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
            F.count_distinct(F.when(is_quake_alert(), F.col("year"))).alias(
                "strong_years"
            ),
        )
        .withColumn("risk_rank", rank)
    )


def return_periods(
    history: DataFrame, years: range, magnitude: float = 6.0, min_quakes: int = 5
) -> DataFrame:
    """Estimate each cell's Gutenberg-Richter return period, in years, for the given magnitude.

    ``b_value`` is Aki's maximum-likelihood estimate (1965) from the cell's strong quakes.
    """
    strong_quakes = filter_valid_quakes(filter_by_years(history, years)).filter(
        is_quake_alert()
    )
    b_value = math.log10(math.e) / F.avg(F.col("magnitude") - ALERT_MAGNITUDE)
    yearly_rate = F.count("*") / len(years)
    rate_ratio = F.pow(F.lit(10), (magnitude - ALERT_MAGNITUDE) * b_value)
    return (
        deduplicate_quakes(strong_quakes, *grid_cell(RISK_CELL_DEGREES), "magnitude")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.count("*").alias("strong_count"),
            yearly_rate.alias("yearly_rate"),
            b_value.alias("b_value"),
            (rate_ratio / yearly_rate).alias("return_years"),
        )
        .filter(F.col("strong_count") >= min_quakes)
    )


def monthly_cells(history: DataFrame, years: range) -> DataFrame:
    """Return monthly ``quakes``, ``strong`` and ``neighbours`` counts for each non-empty cell.

    All quakes before ``years`` are assigned to one extra month preceding the range.
    """
    months = range(month_number(years.start) - 1, month_number(years.stop))
    month = F.greatest(month_of("event_time"), F.lit(months.start)).alias("month")
    quakes = deduplicate_quakes(
        filter_valid_quakes(history),
        *grid_cell(RISK_CELL_DEGREES),
        month,
        is_quake_alert().alias("is_strong"),
    )
    counts = quakes.groupBy(*CELL_COLUMNS, "month").agg(
        F.count("*").alias("quakes"), F.count_if("is_strong").alias("strong")
    )
    is_same_cell = (F.col("north") == 0) & (F.col("east") == 0)
    with_neighbours = (
        counts.withColumn("north", F.explode(F.lit([-1, 0, 1])))
        .withColumn("east", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            (F.col("cell_lat") + F.col("north")).alias("cell_lat"),
            (F.col("cell_lon") + F.col("east")).alias("cell_lon"),
            "month",
        )
        .agg(
            F.sum(F.when(is_same_cell, F.col("quakes"))).alias("quakes"),
            F.sum(F.when(is_same_cell, F.col("strong"))).alias("strong"),
            F.sum(F.when(~is_same_cell, F.col("quakes"))).alias("neighbours"),
        )
        .withColumn(
            "occupied", F.count("quakes").over(Window.partitionBy(*CELL_COLUMNS)) > 0
        )
    )
    return fill_periods(
        with_neighbours.filter("occupied").drop("occupied"),
        CELL_COLUMNS,
        "month",
        months,
    )


def sum_preceding_months(value: Column | str, months: int | None = None) -> Column:
    """Sum ``value`` per cell of :func:`monthly_cells` over the prior ``months`` (all if None)."""
    cell_window = Window.partitionBy(*CELL_COLUMNS).orderBy("month")
    cumulative_sum = F.sum(value).over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.coalesce(cumulative_sum, F.lit(0))
    # Spark recomputes a sliding frame for every row; subtracting two running totals is cheaper.
    return (
        total if months is None else total - F.lag(total, months, 0).over(cell_window)
    )


def cell_month_activity(history: DataFrame, years: range) -> DataFrame:
    """Return monthly strong quake counts and lag features per cell, excluding the first year."""
    prior_months_window = (
        Window.partitionBy(*CELL_COLUMNS)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_strong_month = F.max(F.when(F.col("strong") > 0, F.col("month"))).over(
        prior_months_window
    )
    activity = monthly_cells(filter_by_years(history, years), years).select(
        *CELL_COLUMNS,
        month_start("month").alias("month_start"),
        F.col("strong").alias("strong_count"),
        *(
            sum_preceding_months("quakes", months).alias(f"prev_{months}m")
            for months in (1, 3, 12)
        ),
        sum_preceding_months("neighbours", 1).alias("neighbours_prev_1m"),
        (F.col("month") - last_strong_month).alias("months_since_strong"),
    )
    return activity.filter(F.year("month_start") > years.start)


def find_seismic_zones(history: DataFrame, min_quakes: int = 3) -> DataFrame:
    """Label each cell that has at least ``min_quakes`` with its zone (connected component)."""
    cells = deduplicate_quakes(
        history.filter(has_valid_coordinates()),
        *grid_cell(1 / ZONE_CELLS_PER_DEGREE, wrap=True),
    )
    dense_cells = (
        cells.groupBy(*CELL_COLUMNS)
        .agg(F.count("*").alias("quake_count"))
        .filter(F.col("quake_count") >= min_quakes)
    )
    # Partition size is bounded by the grid's 260,000 cells, regardless of the number of quakes.
    zone_window = Window.partitionBy("area_lat", "area_lon")
    return label_connected_areas(
        dense_cells.withColumn("layer", F.lit(0)), 360 * ZONE_CELLS_PER_DEGREE
    ).select(
        *CELL_COLUMNS,
        "quake_count",
        F.col("area_lat").alias("zone_lat"),
        F.col("area_lon").alias("zone_lon"),
        F.count("*").over(zone_window).alias("zone_cells"),
        F.sum("quake_count").over(zone_window).alias("zone_quakes"),
    )


def hotspot_centers(history: DataFrame, k: int = 12, iterations: int = 10) -> DataFrame:
    """Find ``k`` epicentre centroids with k-means, seeded from the cells with the most quakes."""
    quakes = deduplicate_quakes(
        history.filter(has_valid_coordinates()), *COORDINATE_COLUMNS
    )
    with cached(
        quakes.groupBy(*COORDINATE_COLUMNS).agg(F.count("*").alias("weight"))
    ) as points:
        cell_counts = points.groupBy(*grid_cell(RISK_CELL_DEGREES)).agg(
            F.sum("weight").alias("quakes")
        )
        initial_centroids = [
            Centroid((row + 0.5) * RISK_CELL_DEGREES, (col + 0.5) * RISK_CELL_DEGREES)
            for row, col, _ in cell_counts.orderBy(
                F.desc("quakes"), *CELL_COLUMNS
            ).take(k)
        ]
        centroids = k_means(points, initial_centroids, iterations)
    return create_local_table(
        history.sparkSession,
        [
            (cluster_id, *centroid)
            for cluster_id, centroid in enumerate(centroids, start=1)
        ],
        "center_no INT, center_lat DOUBLE, center_lon DOUBLE, quake_count BIGINT",
    )
