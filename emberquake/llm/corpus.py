"""Corpus table loaders and DataFrame helpers shared by all operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberquake.functions.evaluation import evaluate_once
from emberquake.sources.folders import create_working_folder
from emberquake.sources.tables import write_table

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``labels`` table: quality and toxic flags (0 or 1) for a subset of doc_ids."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a compact join key from the doc_id and a hash of the text.

    The key is never null, is independent of partitioning, and distinguishes duplicate texts
    with different doc_ids.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, computing the struct once per row."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, evaluate_once(struct))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_documents(docs: DataFrame, metadata: DataFrame, how: str) -> DataFrame:
    """Join documents to ``metadata``, which has at most one row per ``key`` (a document_key).

    Uses a shuffle hash join with ``metadata`` as the build side, so the streamed texts are never
    sorted or spilled.
    """
    join_key = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(join_key, document_key()).drop(
        *metadata.drop("key").columns
    )
    return keyed_docs.join(
        metadata.withColumnRenamed("key", join_key).hint("shuffle_hash"), join_key, how
    ).drop(join_key)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage, read it back, and clean up its upstream shuffle files.

    This truncates the lineage, so later steps survive executor loss and a long job retains only
    the shuffle files of its current step. The table lasts as long as ``folder``, by default until
    the application ends.
    """
    path = f"{folder or create_working_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return write_table(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
