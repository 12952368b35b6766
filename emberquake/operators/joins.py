"""Union helpers and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Assuming a few numeric columns per row, this is on the order of 100 MB per executor.
BROADCAST_ROWS = 1_500_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small and otherwise splits the
    skewed partitions of ``df``. Splitting requires both sides to come directly from a shuffle.
    The rebalance hint ensures this even if the lookup was just aggregated on the join keys.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def size_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size: int,
    how: str = "inner",
) -> DataFrame:
    """Broadcast the lookup if its measured ``size`` allows; otherwise use :func:`lookup_join`."""
    if size <= BROADCAST_ROWS:
        return df.join(lookup_df.hint("broadcast"), list(keys), how)
    return lookup_join(df, lookup_df, keys, how)


def anti_join(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return the rows whose key is absent from ``existing_df``, which may have duplicate keys.

    Set ``unique`` if ``df`` has one row per key, to skip the shuffles that guard against skew.
    """
    existing_keys = existing_df.select(*keys).distinct()
    if unique:
        return df.join(existing_keys, list(keys), "left_anti")
    return lookup_join(df, existing_keys, keys, "left_anti")


def prefilter_by_keys(
    table: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    limit: int = BROADCAST_ROWS,
) -> DataFrame:
    """Prefilter a large table before a shuffle, keeping every row whose key is in ``keys_df``.

    The key hashes are broadcast and filter the table as it is read. If ``keys_df`` has more than
    ``limit`` rows, the table is returned unfiltered.
    """
    if keys_df.count() > limit:
        return table
    key_hashes = keys_df.select(F.xxhash64(*keys).alias("_hash")).hint("broadcast")
    return table.join(key_hashes, F.xxhash64(*keys) == F.col("_hash"), "left_semi")


def repartition_for_fan_out(
    df: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> DataFrame:
    """Repartition explicitly before a fan-out, so AQE does not coalesce the still-small input."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, min_partitions), *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
