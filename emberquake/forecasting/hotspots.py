"""Forecast the probability that a five-degree cell has a strong quake (is *hot*) in a month."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.regression import (
    GBTRegressor,
    GeneralizedLinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberquake.analytics.seismicity import sum_preceding_months, monthly_cells
from emberquake.forecasting.training import fit_and_score
from emberquake.functions.geo import CELL_COLUMNS
from emberquake.functions.times import month_number, month_start
from emberquake.operators.joins import union_all
from emberquake.session import run_concurrently
from emberquake.sources.tables import create_local_table, write_table

# Number of features per sample.
INPUT_WIDTH = 6

# All three regressors estimate the mean of a binary label, i.e. the positive class probability.
MODELS = {
    "logistic": partial(
        GeneralizedLinearRegression, family="binomial", regParam=1e-3, tol=1e-3
    ),
    "random_forest": partial(
        RandomForestRegressor, maxDepth=6, minInstancesPerNode=50, seed=1
    ),
    "boosted_trees": partial(
        GBTRegressor, maxIter=8, maxDepth=4, minInstancesPerNode=50, seed=1
    ),
}


def _log_odds(share: str) -> Column:
    return F.log(F.col(share) / (1 - F.col(share)))


def hotspot_cases(history: DataFrame, years: range) -> DataFrame:
    """Build one row per non-empty cell and month, with its label and features from prior months.

    ``is_case`` is true if the cell had a quake in a prior year, and ``baseline`` is its fraction
    of hot months in prior years. The first element of ``inputs`` is the long-run log odds.
    """
    elapsed_months = F.col("month") - month_number(years.start)
    share = F.col("share")
    # Smooth the long-run share with a pseudocount of 0.5 and shrink recent shares towards it, so
    # an inactive cell never gets a share of exactly 0.
    long_run_share = (sum_preceding_months("label") + 0.5) / (
        F.greatest(elapsed_months, F.lit(0)) + 1
    )

    def recent_share(months: int) -> Column:
        return (sum_preceding_months("label", months) + 6 * share) / (
            F.least(elapsed_months, F.lit(months)) + 6
        )

    recent_shares = {f"share_{months}": recent_share(months) for months in (12, 36)}
    counts = [
        sum_preceding_months("strong", 1),
        sum_preceding_months("quakes", 12),
        sum_preceding_months("neighbours", 12),
    ]
    features = F.array(
        *map(_log_odds, ["share", *recent_shares]), *map(F.log1p, counts)
    )
    prior_years_window = (
        Window.partitionBy(*CELL_COLUMNS)
        .orderBy("year")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        monthly_cells(history, years)
        .withColumn("year", F.floor(F.col("month") / 12).cast("int"))
        .withColumn(
            "label", F.when(elapsed_months >= 0, (F.col("strong") > 0).cast("double"))
        )
        .withColumn("share", long_run_share)
        .withColumns(recent_shares)
        .select(
            *CELL_COLUMNS,
            "year",
            month_start("month").alias("month_start"),
            "label",
            features.alias("inputs"),
            F.coalesce(F.avg("label").over(prior_years_window), F.lit(0.0)).alias(
                "baseline"
            ),
            (F.sum("quakes").over(prior_years_window) > 0).alias("is_case"),
        )
        .filter(F.col("year") >= years.start)
        .checkpoint()
    )


def format_forecast(scored: DataFrame) -> DataFrame:
    """Return ``observed``, ``baseline`` and the clipped ``probability`` per cell and month."""
    probability = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias(
        "probability"
    )
    observed = (F.col("label") == 1).alias("observed")
    return scored.select(
        *CELL_COLUMNS, "month_start", observed, "baseline", probability
    )


def forecast_year(
    samples: DataFrame, year: int, model_path: str, model: str = "logistic"
) -> DataFrame:
    """Train one of ``MODELS`` on prior years and return month-ahead forecasts for ``year``."""
    samples = samples.filter("is_case")
    train_df = samples.filter(F.col("year") < year)
    test_df = samples.filter(F.col("year") == year)
    scored = fit_and_score(
        MODELS[model](), train_df, test_df, model_path, default=F.col("baseline")
    )
    return format_forecast(scored)


def backtest(
    samples: DataFrame,
    test_years: Sequence[int],
    output_dir: str,
    models: Sequence[str] = ("logistic",),
) -> DataFrame:
    """Compute baseline and model mean squared errors, retraining before each test year.

    Models are saved to ``<output_dir>/models`` and all forecasts to ``<output_dir>/cases``.
    """

    def run_trial(model: str, year: int) -> DataFrame:
        forecast = forecast_year(
            samples, year, f"{output_dir}/models/{model}-{year}", model
        )
        return forecast.withColumns({"model": F.lit(model), "test_year": F.lit(year)})

    def mean_squared_error(probability_col: str) -> Column:
        return F.avg((F.col(probability_col) - F.col("observed").cast("double")) ** 2)

    spark = samples.sparkSession
    trials = [(model, year) for model in models for year in test_years]
    forecasts = run_concurrently(
        spark, *(partial(run_trial, *trial) for trial in trials)
    )
    scores = (
        write_table(union_all(forecasts), f"{output_dir}/cases")
        .groupBy("model", "test_year")
        .agg(
            F.count("*").alias("case_count"),
            F.count_if("observed").alias("hot_count"),
            mean_squared_error("baseline").alias("baseline_error"),
            mean_squared_error("probability").alias("model_error"),
        )
    )
    trials_df = create_local_table(spark, trials, "model STRING, test_year INT")
    return trials_df.join(scores, trials_df.columns, "left").fillna(
        0, ["case_count", "hot_count"]
    )
