"""Deduplicate by key using aggregations, so hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by`` (nulls lowest), with any ``extra_aggs``."""
    return _select_per_key(F.min_by, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls lowest), with any ``extra_aggs``."""
    return _select_per_key(F.max_by, df, keys, order_by, extra_aggs)


def _select_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_columns), F.struct(*order_by)).alias(
        "_chosen"
    )
    # This aggregation is sort-based; a leading hash resolves most comparisons on the sort prefix.
    grouped = df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
    return (
        grouped.agg(selected_row, *extra_aggs)
        .select("*", "_chosen.*")
        .drop("_hash", "_chosen")
    )
