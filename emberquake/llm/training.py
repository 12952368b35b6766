"""Bounded, deterministic sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberquake.llm.corpus import text_or_empty


def filter_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the distinct (doc_id, label) pairs with a non-null id and a label of 0 or 1."""
    pairs = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    return pairs.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    ).distinct()


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Uniformly sample at most ``max_rows`` rows, in a hash order independent of partitioning."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(max_rows)


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` labels, prefiltering to keep the single-task sort small."""
    fraction = (2 * max_rows + 100) / max(labels.count(), 1)
    normalized_hash = F.xxhash64(*labels.columns) / 2.0**64 + 0.5
    return sample_by_hash(labels.filter(normalized_hash <= fraction), max_rows)


def join_labelled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the doc_id, text and label of the documents selected by :func:`sample_labels`.

    The sample is bounded, so it is safe to broadcast. Documents may have duplicate ids, so limit
    the result again before collecting it.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.join(F.broadcast(sample), "doc_id")
