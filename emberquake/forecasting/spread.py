"""Next-day fire spread forecasts: a burn probability for each active grid cell and its neighbours."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.forecasting.training import fit_and_score
from emberquake.functions.geo import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    grid_cell,
    has_valid_coordinates,
)

CELL_DEGREES = 0.25
LOOK_BACK_DAYS = 3


def build_spread_features(fires: DataFrame) -> DataFrame:
    """Build one feature row per day and cell with a fire in or adjacent to it the previous day.

    ``label`` indicates whether the cell burns that day. ``inputs`` uses prior days only. For each
    lag it holds the burning cell counts (the cell itself, edge neighbours and diagonal neighbours),
    the log detection counts in the cell and its edge neighbours, and the nearest fire's proximity.
    """
    cell_offsets = {
        axis: F.pmod(F.col(axis) / CELL_DEGREES, F.lit(1.0))
        for axis in COORDINATE_COLUMNS
    }
    extents = [
        F.array(F.min(offset), F.max(offset)).alias(axis)
        for axis, offset in cell_offsets.items()
    ]
    active_cells = (
        fires.filter(has_valid_coordinates() & F.col("event_time").isNotNull())
        .groupBy(*grid_cell(CELL_DEGREES), F.to_date("event_time").alias("day"))
        .agg(F.count("*").alias("count"), *extents)
    )
    lagged_neighbours = (
        active_cells.withColumn("north", F.explode(F.lit([-1, 0, 1])))
        .withColumn("east", F.explode(F.lit([-1, 0, 1])))
        .withColumn("age", F.explode(F.lit(list(range(LOOK_BACK_DAYS + 1)))))
        .withColumn("steps", F.abs("north") + F.abs("east"))
        .filter("age > 0 OR steps = 0")
    )

    def sum_at_lag(lag: int, grid_distance: int, value: Column | int = 1) -> Column:
        return F.sum(
            F.when(
                (F.col("age") == lag) & (F.col("steps") == grid_distance), value
            ).otherwise(0)
        )

    def axis_distance(axis: str, offset_col: str) -> Column:
        """Return the distance in cells along one axis from the detections' extent to a neighbour."""
        low, high = F.col(axis)[0], F.col(axis)[1]
        return F.greatest(
            F.col(offset_col) - high, low - F.col(offset_col) - 1, F.lit(0.0)
        )

    proximity = F.exp(
        -4
        * F.hypot(
            axis_distance("latitude", "north"), axis_distance("longitude", "east")
        )
    )
    lags = range(1, LOOK_BACK_DAYS + 1)
    cell_counts = [sum_at_lag(lag, distance) for lag in lags for distance in range(3)]
    log_detections = [
        F.log1p(sum_at_lag(lag, distance, F.col("count")))
        for lag in lags
        for distance in (0, 1)
    ]
    max_proximities = [
        F.max(F.when(F.col("age") == lag, proximity).otherwise(0)) for lag in lags
    ]
    return (
        lagged_neighbours.groupBy(
            F.date_add("day", "age").alias("forecast_date"),
            (F.col("cell_lat") + F.col("north")).alias("cell_lat"),
            (F.col("cell_lon") + F.col("east")).alias("cell_lon"),
        )
        .agg(
            sum_at_lag(0, 0).alias("label"),
            F.array(*cell_counts, *log_detections, *max_proximities).alias("inputs"),
            F.bool_or(F.col("age") == 1).alias("is_case"),
        )
        .filter("is_case")
    )


def forecast_spread(
    fires: DataFrame, start_date: date, end_date: date, model_path: str
) -> DataFrame:
    """Return day-ahead forecasts from ``start_date`` to ``end_date``, inclusive.

    The model is trained on the days before ``start_date``. With no training data, every
    probability defaults to 0.5.
    """
    samples = (
        build_spread_features(fires)
        .filter(F.col("forecast_date") <= end_date)
        .checkpoint()
    )
    is_train = F.col("forecast_date") < start_date
    estimator = LogisticRegression(regParam=1e-3, maxIter=30, probabilityCol="chances")
    scored = fit_and_score(
        estimator,
        samples.filter(is_train),
        samples.filter(~is_train),
        model_path,
        default=F.lit(0.5),
    )
    probability = F.col("prediction")
    if "chances" in scored.columns:
        probability = F.coalesce(
            F.get(vector_to_array(F.col("chances")), 1), F.lit(0.0)
        )
    observed = (F.col("label") == 1).alias("observed")
    return scored.select(
        "forecast_date", *CELL_COLUMNS, observed, probability.alias("probability")
    )
