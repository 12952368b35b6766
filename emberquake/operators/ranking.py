"""Top-k ranking and exact percentiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberquake.operators.keys import Order
from emberquake.operators.sequences import SLICE_COLUMN, with_ordered_slices


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered by ``rank_no``. Each task emits only its local top k."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank_no"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered by ``rank_no``.

    Spark also applies the limit before the shuffle (for ``k`` up to its
    ``windowGroupLimitThreshold``), so a hot key shuffles only ``k`` rows per input task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def exact_percentiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's values at rank ``ceil(n * percent / 100)``, one column per percentile.

    ``counts_df`` holds the frequency of each distinct value in its group. The values are
    range-partitioned into slices. Cumulative slice counts locate the target ranks, and only the
    slices that contain one are sorted.
    """
    values_df = with_ordered_slices(counts_df, keys, [value_col])
    slice_keys = [*keys, SLICE_COLUMN]
    group_window = Window.partitionBy(*keys)
    slices_df = values_df.groupBy(*slice_keys).agg(F.sum(count_col).alias("_size"))
    slices_df = slices_df.withColumns(
        {
            "_before": F.sum("_size").over(group_window.orderBy(SLICE_COLUMN))
            - F.col("_size"),
            "_total": F.sum("_size").over(group_window),
        }
    )
    target_ranks = {
        name: F.expr(f"(_total * {percent} + 99) DIV 100")
        for name, percent in percentiles.items()
    }
    has_target_rank = F.exists(
        F.array(*target_ranks.values()),
        lambda rank: (rank - F.col("_before")).between(1, F.col("_size")),
    )
    cumulative_count = F.col("_before") + F.sum(count_col).over(
        Window.partitionBy(*slice_keys).orderBy(value_col)
    )
    return (
        values_df.join(slices_df.filter(has_target_rank), slice_keys)
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(value_col))).alias(name)
                for name, rank in target_ranks.items()
            )
        )
    )
