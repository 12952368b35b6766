"""Quake count forecasts: per cell over years, and per region over months.

Both use a ln(1 + count) transform so that one large quake sequence does not dominate. A ridge
regression predicts the residual from the area's long-run level, so with little training data
the forecast stays near that level.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberquake.analytics.regions import monthly_counts
from emberquake.analytics.seismicity import sum_preceding_months, monthly_cells
from emberquake.forecasting.training import fit_and_score
from emberquake.functions.geo import CELL_COLUMNS
from emberquake.functions.times import month_number, month_start
from emberquake.operators.sequences import fill_periods

# Minimum months of history needed for a reliable long-run level.
WARM_UP_MONTHS = 24


def _predict_counts(
    samples: DataFrame, features: list[Column], model_path: str
) -> DataFrame:
    """Fit on the ``is_training`` rows and return the remaining rows with ``predicted_count``.

    Each sample needs ``observed_count`` and a long-run ``level``; ``features`` are the model inputs.
    """
    residual = F.log1p("observed_count") - F.col("level")
    samples = samples.withColumns(
        {"label": residual, "inputs": F.array(*features)}
    ).checkpoint()
    train_df = samples.filter("is_training")
    test_df = samples.filter(~F.col("is_training"))
    ridge = LinearRegression(regParam=0.1, solver="normal")
    scored = fit_and_score(ridge, train_df, test_df, model_path, default=F.lit(0.0))
    count = F.expm1(F.col("level") + F.col("prediction"))
    return scored.withColumn("predicted_count", F.greatest(count, F.lit(0.0)))


def forecast_risk_zones(
    history: DataFrame, first_year: int, forecast_years: range, model_path: str
) -> DataFrame:
    """Rank previously active cells by their predicted strong quake count in ``forecast_years``."""
    horizon_months = 12 * len(forecast_years)
    origin = month_number(forecast_years.start)
    elapsed_months = F.col("month") - month_number(first_year)

    def long_run_level(count: Column) -> Column:
        total = sum_preceding_months(F.when(elapsed_months >= 0, count))
        return F.log1p(
            F.try_divide(total * horizon_months, F.greatest(elapsed_months, F.lit(0)))
        )

    horizon_window = (
        Window.partitionBy(*CELL_COLUMNS)
        .orderBy("month")
        .rowsBetween(0, horizon_months - 1)
    )
    rolling_origins = monthly_cells(
        history, range(first_year, forecast_years.stop)
    ).select(
        *CELL_COLUMNS,
        "month",
        F.sum("strong").over(horizon_window).alias("observed_count"),
        sum_preceding_months("strong", horizon_months).alias("baseline_count"),
        sum_preceding_months("quakes").alias("quakes_so_far"),
        long_run_level(F.col("strong")).alias("level"),
        long_run_level(F.sign("strong")).alias("hot_months"),
        F.log1p(sum_preceding_months("strong", 12) * len(forecast_years)).alias(
            "last_year"
        ),
        (
            (elapsed_months >= WARM_UP_MONTHS)
            & (F.col("month") + horizon_months <= origin)
        ).alias("is_training"),
    )
    samples = rolling_origins.filter(
        (F.col("quakes_so_far") > 0)
        & (F.col("is_training") | (F.col("month") == origin))
    )
    # Strong quakes concentrated in a few months indicate aftershocks, which are unlikely to recur.
    features = [F.col(name) - F.col("level") for name in ("hot_months", "last_year")]
    # An unpartitioned window is safe here: there is at most one row per grid cell.
    rank = F.row_number().over(Window.orderBy(F.desc("predicted_count"), *CELL_COLUMNS))
    return _predict_counts(samples, features, model_path).select(
        *CELL_COLUMNS,
        "observed_count",
        "baseline_count",
        "predicted_count",
        rank.alias("risk_rank"),
    )


def forecast_region_counts(
    history: DataFrame,
    first_year: int,
    start: date,
    horizon_months: int,
    model_path: str,
) -> DataFrame:
    """Forecast monthly quake counts per known region for ``horizon_months`` from ``start``."""
    first_month = month_number(first_year)
    origin = month_number(start.year, start.month)
    counts = monthly_counts(history)
    first_seen = counts.groupBy("region").agg(F.min("month").alias("known_since"))
    series = fill_periods(
        counts, ["region"], "month", range(first_month, origin + horizon_months)
    )

    region_window = Window.partitionBy("region").orderBy("month")

    def mean_level(frame_start: int) -> Column:
        return F.avg(F.log1p("quake_count")).over(
            region_window.rowsBetween(frame_start, -1)
        )

    targets = [
        F.lead("quake_count", step).over(region_window)
        for step in range(horizon_months)
    ]
    rolling_origins = series.select(
        "region",
        "month",
        F.array(*targets).alias("outcomes"),
        F.lag("quake_count").over(region_window).alias("baseline_count"),
        mean_level(Window.unboundedPreceding).alias("level"),
        *(mean_level(-months).alias(f"level_{months}") for months in (1, 3, 12, 36)),
        F.col("month")
        .between(first_month + WARM_UP_MONTHS, origin - horizon_months)
        .alias("is_training"),
    )
    samples = (
        rolling_origins.filter(F.col("is_training") | (F.col("month") == origin))
        .join(first_seen, "region")
        .filter(F.col("known_since") < F.col("month"))
        .select("*", F.posexplode("outcomes").alias("step", "observed_count"))
        .drop("outcomes")
    )
    features = [F.col(f"level_{months}") - F.col("level") for months in (1, 3, 12, 36)]
    return _predict_counts(samples, features, model_path).select(
        "region",
        month_start(F.col("month") + F.col("step")).alias("month_start"),
        "observed_count",
        "baseline_count",
        "predicted_count",
    )
