"""Toxicity scores from a bidirectional recurrent network over character and word inputs."""

from __future__ import annotations

from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberquake.llm import batches
from emberquake.llm.corpus import text_or_empty, with_struct_fields
from emberquake.llm.training import (
    sample_by_hash,
    join_labelled_texts,
    sample_labels,
    filter_valid_labels,
)
from emberquake.llm.window_classifier import WindowClassifier, fit_classifier
from emberquake.operators.joins import union_all


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_example_bytes: int = 16_384,
    steps: int = 200,
) -> WindowClassifier:
    """Train a classifier to predict ``labels.toxic`` from document text alone.

    Samples up to half of ``max_examples`` documents per class, drops those larger than
    ``max_example_bytes`` and deduplicates the rest. Labels with a null id or value are ignored.
    If either class is missing, every text with words is scored with the smoothed positive rate.
    """
    valid_labels = filter_valid_labels(labels, "toxic")
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    sample = union_all(
        sample_labels(valid_labels.filter(F.col("label") == label), max_examples // 2)
        for label in (0, 1)
    )
    examples = join_labelled_texts(docs, sample).filter(
        F.octet_length("text") <= max_example_bytes
    )
    table = sample_by_hash(
        examples.select("text", "label").distinct(), max_examples
    ).toArrow()
    prior = log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 2))
    return fit_classifier(
        table["text"].combine_chunks(), table["label"].to_numpy(), prior, steps
    )


def score_toxicity(docs: DataFrame, model: WindowClassifier) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1], pooled over all windows of each text, without a shuffle.

    Texts that are null, empty or have no words score 0. Rows are scored independently, so ids and
    duplicates have no effect. See the package docs for handling of other columns and empty input.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = batches.make_batched_text_udf(
        lambda texts: pa.array(model_bc.value.probabilities(texts)), "double"
    )
    return with_struct_fields(
        docs, F.struct(score_udf(text_or_empty()).alias("toxicity"))
    )
