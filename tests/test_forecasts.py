"""Tests that forecasts match or beat their baselines on held-out years without data leakage."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel

from emberquake.forecasting.lstm import Lstm
from emberquake.plans import forecasts
from tests.samples import make_quake_row
from tests.support import assert_same_rows, collect_sorted_rows, parse_utc, write_tables

HOTSPOT_QUERIES = [forecasts.hotspot_forecast, forecasts.recurrent_hotspot_forecast]
COUNT_QUERIES = [forecasts.risk_zone_forecast, forecasts.region_count_forecast]


@pytest.fixture(scope="module")
def outcome(spark, tables_of, tmp_path_factory):
    """Provide a cached runner that returns a query's result and output directory for a dataset."""

    @cache
    def run_query(query, dataset="sf0.01"):
        output_dir = tmp_path_factory.mktemp("forecast")
        return query(spark, tables_of(dataset), str(output_dir)).toArrow(), output_dir

    return run_query


@pytest.mark.parametrize("query", HOTSPOT_QUERIES)
def test_hotspot_rows_match_reference(outcome, exact, dataset, query):
    actual = collect_sorted_rows(outcome(query, dataset)[0])
    expected = [row for row in exact("hotspot_cases") if row[2].year == 2023]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(0 <= row[-1] <= 1 for row in actual)


def test_risk_zones_match_reference_and_are_ranked_by_risk(outcome, exact, dataset):
    actual = collect_sorted_rows(outcome(forecasts.risk_zone_forecast, dataset)[0])
    assert_same_rows([row[:4] for row in actual], exact("risk_zone_cases"))
    rows_by_risk = sorted(actual, key=lambda row: -row[4])
    assert [row[5] for row in rows_by_risk] == list(range(1, len(actual) + 1))


def test_region_count_rows_match_reference(outcome, exact, dataset):
    actual = collect_sorted_rows(outcome(forecasts.region_count_forecast, dataset)[0])
    assert_same_rows([row[:4] for row in actual], exact("region_count_cases"))
    assert all(0 <= row[4] < np.inf for row in actual)


@pytest.mark.parametrize("query", HOTSPOT_QUERIES)
def test_hotspot_brier_score_is_within_tolerance_of_baseline(outcome, query):
    predictions = outcome(query)[0].to_pandas()
    brier_scores = (
        predictions[["probability", "baseline"]]
        .sub(predictions.observed, axis=0)
        .pow(2)
        .mean()
    )
    assert brier_scores.probability <= 1.03 * brier_scores.baseline


@pytest.mark.parametrize("query", COUNT_QUERIES)
def test_count_forecasts_beat_persistence_baseline(outcome, query):
    log_counts = np.log1p(outcome(query)[0].to_pandas().filter(like="_count"))
    msle = log_counts.sub(log_counts.observed_count, axis=0).pow(2).mean()
    assert msle.predicted_count < msle.baseline_count


@pytest.mark.parametrize(
    ("query", "cut", "column"),
    [
        (forecasts.hotspot_forecast, "2023-04-01", "probability"),
        (forecasts.recurrent_hotspot_forecast, "2023-04-01", "probability"),
        (forecasts.risk_zone_forecast, "2021-01-01", "predicted_count"),
        (forecasts.region_count_forecast, "2023-07-01", "predicted_count"),
    ],
)
def test_future_quakes_do_not_leak_into_forecasts(
    spark, outcome, tables_of, tmp_path, query, cut, column
):
    history = pq.read_table(Path(tables_of("sf0.01"), "quake_history.parquet"))
    truncated_history = history.filter(pc.field("event_time") < parse_utc(cut))
    pq.write_table(truncated_history, tmp_path / "quake_history.parquet")

    def collect_predictions(result):
        if column == "probability":
            result = result.filter(pc.field("month_start") <= parse_utc(cut).date())
        key_columns = {"cell_lat", "cell_lon", "region", "month_start"} & set(
            result.column_names
        )
        return collect_sorted_rows(result.select([*sorted(key_columns), column]))

    assert_same_rows(
        collect_predictions(query(spark, str(tmp_path)).toArrow()),
        collect_predictions(outcome(query)[0]),
    )


def test_saved_model_can_be_loaded(outcome):
    _, output_dir = outcome(forecasts.hotspot_forecast)
    assert (
        GeneralizedLinearRegressionModel.load(f"{output_dir}/model").coefficients[0] > 0
    )


def test_lstm_beats_baseline_on_periodic_data(spark, tmp_path):
    # Each cell is a hotspot every third month, with a cell-dependent phase offset.
    quakes = [
        make_quake_row(
            f"{cell}-{day}", 4.0, longitude=cell * 15.0, event_time=parse_utc(day)
        )
        for cell in range(-12, 12)
        for year in range(2014, 2024)
        for day in (f"{year}-{month:02}-15" for month in range(1 + cell % 3, 13, 3))
    ]
    data_dir = write_tables(tmp_path, {"quake_history": quakes})
    predictions = (
        forecasts.recurrent_hotspot_forecast(spark, data_dir).toArrow().to_pandas()
    )
    brier_scores = (
        predictions[["probability", "baseline"]]
        .sub(predictions.observed, axis=0)
        .pow(2)
        .mean()
    )
    assert brier_scores.probability < brier_scores.baseline / 2


def test_backtest_scores_match_saved_predictions(outcome, exact, dataset):
    scores, output_dir = outcome(forecasts.hotspot_backtest, dataset)
    saved_table = pq.read_table(output_dir / "cases")
    assert_same_rows(
        [row[:5] for row in collect_sorted_rows(saved_table)], exact("hotspot_cases")
    )
    predictions = saved_table.to_pandas()
    expected = []
    for year in (2021, 2022, 2023):
        test_set = predictions[predictions.test_year == year]
        brier_scores = (
            test_set[["baseline", "probability"]]
            .sub(test_set.observed, axis=0)
            .pow(2)
            .mean()
        )
        expected_scores = brier_scores if len(test_set) else (None, None)
        expected.append(
            (year, len(test_set), test_set.observed.sum(), *expected_scores)
        )
    assert_same_rows(collect_sorted_rows(scores), expected)


@pytest.mark.parametrize(
    "query", [forecasts.hotspot_backtest, forecasts.hotspot_model_comparison]
)
def test_backtest_errors_are_within_tolerance_of_baseline(outcome, query):
    scores = outcome(query)[0].to_pandas()
    assert (
        len(scores) == 3 and (scores.model_error <= 1.1 * scores.baseline_error).all()
    )


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Lstm(width=2, hidden=3)
    weights = rng.normal(0, 0.5, len(network.initial_weights()))
    inputs = rng.normal(size=(6, 4, 2))
    labels, loss_mask = rng.integers(0, 2, (2, 6, 4))

    def loss(params):
        probabilities = network.predict(params, inputs)
        return (
            -(
                np.log(np.where(labels, probabilities, 1 - probabilities)) * loss_mask
            ).sum()
            / loss_mask.sum()
        )

    numerical_gradient = [
        (loss(weights + h) - loss(weights - h)) / 2e-6
        for h in np.eye(len(weights)) * 1e-6
    ]
    assert network.gradient(weights, inputs, labels, loss_mask) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_fire_spread_rows_cover_burning_cells_and_neighbours(outcome, exact, dataset):
    actual = collect_sorted_rows(outcome(forecasts.fire_spread_forecast, dataset)[0])
    assert_same_rows([row[:-1] for row in actual], exact("fire_spread_cases"))
    assert all(0 <= row[-1] <= 1 for row in actual)


def test_fire_spread_beats_base_rate_without_data_leakage(
    spark, outcome, tables_of, tmp_path
):
    result, output_dir = outcome(forecasts.fire_spread_forecast)
    observed = result["observed"].to_numpy().astype(float)
    assert (
        np.mean((result["probability"].to_numpy() - observed) ** 2)
        <= 0.9 * observed.var()
    )
    assert (output_dir / "model" / "metadata").exists()

    fires = pq.read_table(f"{tables_of('sf0.01')}/fire_archive.parquet")
    truncated_fires = fires.filter(
        pc.less(fires["event_time"], parse_utc("2024-01-29"))
    )
    pq.write_table(truncated_fires, tmp_path / "fire_archive.parquet")
    cutoff_predictions = collect_sorted_rows(
        forecasts.fire_spread_forecast(spark, str(tmp_path))
    )
    assert [row[-1] for row in cutoff_predictions] == pytest.approx(
        [row[-1] for row in collect_sorted_rows(result)]
    )
