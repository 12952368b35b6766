"""Reproducible random samples of an exact size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.operators.ranking import top_k_per_group


def stratified_sample(
    df: DataFrame, stratum_col: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum, uniformly and without replacement.

    Adds ``draw_no``, ``stratum_size`` and ``weight``, the number of rows that each sampled row
    represents. The sample depends only on row content, not on row order or partitioning.

    Each row gets an exponential arrival time, and the earliest are selected. Duplicate rows cannot
    be seeded individually, so their group generates its smallest order statistics directly: with
    n rows remaining, the time to the next arrival is exponential with rate n.
    """
    columns = df.columns

    def add_interarrival_time(acc: Column, index: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64("_seed", index), 12) + 0.5) / 2.0**52
        return acc - F.log(uniform) / (F.col("_copies") - index)

    counts_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    arrivals_df = (
        counts_df.withColumn("_seed", F.xxhash64(F.lit(seed), *columns))
        .withColumn(
            "_ring",
            F.explode(F.sequence(F.lit(0), F.least("_copies", F.lit(sample_size)) - 1)),
        )
        .withColumn(
            "_time",
            F.aggregate(
                F.sequence(F.lit(0), "_ring"), F.lit(0.0), add_interarrival_time
            ),
        )
    )
    stratum_sizes_df = counts_df.groupBy(stratum_col).agg(
        F.sum("_copies").alias("stratum_size")
    )
    return (
        top_k_per_group(arrivals_df, [stratum_col], ["_time", *columns], sample_size)
        .join(stratum_sizes_df, stratum_col)
        .select(
            stratum_col,
            F.col("rank_no").alias("draw_no"),
            "stratum_size",
            (F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))).alias(
                "weight"
            ),
            *(name for name in columns if name != stratum_col),
        )
    )
