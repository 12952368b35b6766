"""Operators for ordered rows: run-length encoding and time series gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberquake.operators.joins import repartition_for_fan_out

SLICE_COLUMN = "_slice"


def with_ordered_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition each key's rows into task-sized slices, identified by ``SLICE_COLUMN``.

    A window over key and slice, followed by one over the slice summaries, replaces a window
    over the whole key. Range boundaries are sampled, so a checkpoint keeps them stable.
    """
    sliced_df = df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
    return sliced_df.checkpoint()


def value_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with equal ``value_cols`` (null-safe).

    Each run has a 1-based ``run_no``, its values, its ``run_length``, and the first ``order_by``
    column's value at the start of this run (``run_start``) and of the next (``next_start``).
    """
    slice_keys = [*keys, SLICE_COLUMN]
    row_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    has_changed = ~F.col("_state").eqNullSafe(F.lag("_state").over(row_window))
    partial_runs_df = (
        with_ordered_slices(
            df.select(*keys, *order_by, F.struct(*value_cols).alias("_state")),
            keys,
            order_by,
        )
        .withColumn("_piece", F.count_if(has_changed).over(row_window))
        .select("*", "_state.*")
        .groupBy(*slice_keys, "_piece", *value_cols)
        .agg(F.min(order_by[0]).alias("_start"), F.count("*").alias("_length"))
    )

    # A run that crosses a slice boundary is split into partial runs, which must share a run number.
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    continues_run = (
        F.col("_first").eqNullSafe(F.lag("_last").over(slice_window)).cast("int")
    )
    cumulative_runs = F.sum(F.col("_pieces") - continues_run).over(slice_window)
    offsets_df = (
        partial_runs_df.groupBy(*slice_keys)
        .agg(
            F.max("_piece").alias("_pieces"),
            F.min_by(F.struct(*value_cols), "_piece").alias("_first"),
            F.max_by(F.struct(*value_cols), "_piece").alias("_last"),
        )
        .select(*slice_keys, (cumulative_runs - F.col("_pieces")).alias("_offset"))
    )

    # Each partial run contributes to its own run and supplies next_start for the previous run.
    is_current_run = F.col("_back") == 0
    return (
        partial_runs_df.join(offsets_df, slice_keys)
        .withColumn("_back", F.explode(F.lit([0, 1])))
        .withColumn("run_no", F.col("_offset") + F.col("_piece") - F.col("_back"))
        .filter(F.col("run_no") > 0)
        .groupBy(*keys, "run_no")
        .agg(
            *(
                F.max(F.when(is_current_run, F.col(name))).alias(name)
                for name in value_cols
            ),
            F.min(F.when(is_current_run, F.col("_start"))).alias("run_start"),
            F.min(F.when(~is_current_run, F.col("_start"))).alias("next_start"),
            F.sum(F.when(is_current_run, F.col("_length"))).alias("run_length"),
        )
    )


def fill_periods(
    counts_df: DataFrame, keys: Sequence[str], period_col: str, periods: range
) -> DataFrame:
    """Return one row per key in ``counts_df`` and period, filling missing counts with 0.

    ``counts_df`` has at most one row per key and period, so the number of periods bounds the size
    of each collected series.
    """
    measure_cols = [
        name for name in counts_df.columns if name not in (*keys, period_col)
    ]
    entry = F.struct(period_col, F.struct(*measure_cols))
    period_map = F.map_from_entries(F.collect_list(entry)).alias("_series")
    series_df = repartition_for_fan_out(counts_df, keys).groupBy(*keys).agg(period_map)
    all_periods = F.sequence(F.lit(periods[0]), F.lit(periods[-1]))
    measures = F.try_element_at("_series", period_col)
    return series_df.withColumn(period_col, F.explode(all_periods)).select(
        *keys,
        period_col,
        *(F.coalesce(measures[name], F.lit(0)).alias(name) for name in measure_cols),
    )
