"""Hotspot forecasts from an LSTM over each cell's monthly time series.

MLlib has no recurrent networks, so this one is trained by model averaging (McMahan et al., 2017):
the cells are split into shards, each task updates the weights on its shard, and Spark averages
the results. Only the weights, a few hundred values, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberquake.forecasting.hotspots import INPUT_WIDTH, format_forecast
from emberquake.forecasting.lstm import Lstm
from emberquake.functions.geo import CELL_COLUMNS
from emberquake.session import cached

# The grid has about 2,700 cells, so a shard holds a few hundred sequences at most.
SHARDS = 8
LOCAL_STEPS = 10
LEARNING_RATE = 0.02

# Adam decay rates (beta1, beta2) for the gradient's first and second moment estimates.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999

_NETWORK = Lstm(INPUT_WIDTH)


def forecast_year(
    samples: DataFrame, year: int, model_path: str, num_rounds: int = 4
) -> DataFrame:
    """Train on prior years, save the network and return month-ahead forecasts for ``year``."""
    weights = train(samples.filter(F.col("year") < year), num_rounds)
    samples.sparkSession.createDataFrame(
        pa.table({"weights": [weights]})
    ).write.parquet(model_path)
    return predict_year(samples, year, model_path)


def predict_year(samples: DataFrame, year: int, model_path: str) -> DataFrame:
    """Load a saved network and return month-ahead forecasts for ``year``."""
    weights_df = samples.sparkSession.read.schema("weights ARRAY<DOUBLE>").parquet(
        model_path
    )
    weights = np.array(weights_df.first().weights)

    def score_shard(shard: pa.Table) -> pa.Table:
        shard, inputs = _build_sequences(shard)
        return shard.append_column(
            "prediction", [_NETWORK.predict(weights, inputs).ravel()]
        )

    shards = _repartition_by_shard(samples.filter(F.col("year") <= year))
    schema = StructType(list(shards.schema)).add("prediction", "double")
    scored = shards.groupBy("shard").applyInArrow(score_shard, schema)
    return format_forecast(scored.filter(F.col("is_case") & (F.col("year") == year)))


def train(samples: DataFrame, num_rounds: int) -> np.ndarray:
    """Run ``num_rounds`` of local gradient descent and model averaging, and return the weights."""
    weights = _NETWORK.initial_weights()
    weighted_mean = F.sum(F.col("weight") * F.col("cases")) / F.sum("cases")
    with cached(_repartition_by_shard(samples)) as shards:
        for _ in range(num_rounds):
            local_weights = shards.groupBy("shard").applyInArrow(
                _make_shard_trainer(weights), "position LONG, weight DOUBLE, cases LONG"
            )
            averaged = (
                local_weights.filter(F.col("cases") > 0)
                .groupBy("position")
                .agg(weighted_mean)
                .collect()
            )
            if not averaged:
                break
            weights = np.array([weight for _, weight in sorted(averaged)])
    return weights


def _repartition_by_shard(samples: DataFrame) -> DataFrame:
    shard_id = F.pmod(F.xxhash64(*CELL_COLUMNS), F.lit(SHARDS))
    return samples.withColumn("shard", shard_id).repartition(SHARDS, "shard")


def _make_shard_trainer(initial_weights: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Return a function that runs ``LOCAL_STEPS`` Adam steps (Kingma and Ba, 2015) on a shard."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard, inputs = _build_sequences(shard)
        labels, mask = (
            shard[name].to_numpy().reshape(inputs.shape[:2])
            for name in ("label", "is_case")
        )
        weights = initial_weights
        first_moment = 0.0
        second_moment = 0.0
        for step in range(1, LOCAL_STEPS + 1):
            gradient = _NETWORK.gradient(weights, inputs, labels, mask)
            first_moment = _MEAN_DECAY * first_moment + (1 - _MEAN_DECAY) * gradient
            second_moment = (
                _SQUARE_DECAY * second_moment + (1 - _SQUARE_DECAY) * gradient**2
            )
            scale = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8
            weights = (
                weights - LEARNING_RATE * first_moment / (1 - _MEAN_DECAY**step) / scale
            )
        sample_counts = np.full(len(weights), mask.sum())
        return pa.table(
            {
                "position": np.arange(len(weights)),
                "weight": weights,
                "cases": sample_counts,
            }
        )

    return train_shard


def _build_sequences(shard: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the shard sorted by month and cell, and its inputs shaped (months, cells, width)."""
    shard = shard.sort_by(
        [(name, "ascending") for name in ("month_start", *CELL_COLUMNS)]
    )
    inputs = shard["inputs"].combine_chunks().flatten().to_numpy()
    return shard, inputs.reshape(len(shard["month_start"].unique()), -1, _NETWORK.width)
