"""Model training, persistence and scoring shared by all MLlib forecasts."""

from __future__ import annotations

import logging

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.session import cached

logger = logging.getLogger(__name__)


def fit_and_score(
    estimator: Estimator,
    train_df: DataFrame,
    test_df: DataFrame,
    model_path: str,
    default: Column,
) -> DataFrame:
    """Fit a model on ``train_df`` and return ``test_df`` with a ``prediction`` column.

    The model predicts ``label`` from the feature array ``inputs`` and is saved to ``model_path``.
    If ``train_df`` is empty, no model is saved and the prediction falls back to ``default``.
    """
    features = array_to_vector(F.col("inputs"))
    with cached(train_df.select("label", "inputs")) as cached_train_df:
        if cached_train_df.isEmpty():
            logger.warning("No cases to train on; no model is saved at %s", model_path)
            return test_df.withColumn("prediction", default)
        model = estimator.fit(cached_train_df.withColumn("features", features))
    model.save(model_path)
    return model.transform(test_df.withColumn("features", features))
