"""Forecasts for the last recorded years or days, which are held out from training."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from emberquake.forecasting import counts, hotspots, recurrent, spread
from emberquake.plans.recording import CATALOGUE_YEARS, RECORDED_AT
from emberquake.sources.folders import create_working_folder
from emberquake.sources.tables import load_table

_FIRST_YEAR = CATALOGUE_YEARS[0]
_LAST_YEAR = CATALOGUE_YEARS[-1]


def hotspot_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability of a quake above M3.5 per cell and month of the final year."""
    return hotspots.forecast_year(
        _load_hotspot_cases(spark, data_dir), _LAST_YEAR, _model_path(spark, output)
    )


def recurrent_hotspot_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast hotspots with an LSTM over each cell's monthly time series."""
    return recurrent.forecast_year(
        _load_hotspot_cases(spark, data_dir), _LAST_YEAR, _model_path(spark, output)
    )


def hotspot_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the hotspot forecast against a baseline rate over three years, retraining yearly."""
    folder = output or create_working_folder(spark)
    return hotspots.backtest(
        _load_hotspot_cases(spark, data_dir), CATALOGUE_YEARS[-3:], folder
    ).drop("model")


def hotspot_model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare logistic regression, a random forest and boosted trees on the final year."""
    folder = output or create_working_folder(spark)
    return hotspots.backtest(
        _load_hotspot_cases(spark, data_dir),
        [_LAST_YEAR],
        folder,
        list(hotspots.MODELS),
    )


def risk_zone_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank cells by their predicted number of strong quakes over the final three years."""
    history = load_table(spark, data_dir, "quake_history")
    return counts.forecast_risk_zones(
        history, _FIRST_YEAR, CATALOGUE_YEARS[-3:], _model_path(spark, output)
    )


def region_count_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast monthly quake counts per region for the final six months."""
    history = load_table(spark, data_dir, "quake_history")
    start_date = date(_LAST_YEAR, 7, 1)
    return counts.forecast_region_counts(
        history, _FIRST_YEAR, start_date, 6, _model_path(spark, output)
    )


def fire_spread_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict fire probability in burning and adjacent cells for the final two full days."""
    start_date, end_date = (
        RECORDED_AT.date() - timedelta(days=days_ago) for days_ago in (2, 1)
    )
    fires = load_table(spark, data_dir, "fire_archive")
    return spread.forecast_spread(
        fires, start_date, end_date, _model_path(spark, output)
    )


def _load_hotspot_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots.hotspot_cases(
        load_table(spark, data_dir, "quake_history"), CATALOGUE_YEARS
    )


def _model_path(spark: SparkSession, output: str | None) -> str:
    return f"{output or create_working_folder(spark)}/model"
