"""Per-region statistics over ten years of quake history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberquake.analytics.catalogue import deduplicate_quakes, filter_by_years
from emberquake.functions.numbers import is_finite
from emberquake.functions.text import extract_region
from emberquake.functions.times import month_number, month_of, month_start
from emberquake.operators.ranking import top_k_per_group
from emberquake.operators.sequences import fill_periods


def monthly_counts(history: DataFrame) -> DataFrame:
    """Return ``quake_count`` for each ``region`` and ``month`` number that has quakes."""
    quakes = deduplicate_quakes(
        history, extract_region().alias("region"), month_of("event_time").alias("month")
    )
    return quakes.groupBy("region", "month").agg(F.count("*").alias("quake_count"))


def monthly_trend(history: DataFrame, years: range) -> DataFrame:
    """Return each region's count, 12-month rolling mean and year-on-year change for every month."""
    months = range(month_number(years.start), month_number(years.stop))
    series = fill_periods(
        monthly_counts(filter_by_years(history, years)), ["region"], "month", months
    )
    window = Window.partitionBy("region").orderBy("month")
    rolling_mean = F.avg("quake_count").over(window.rowsBetween(-11, 0))
    return series.select(
        "region",
        month_start("month").alias("month_start"),
        "quake_count",
        F.when(F.col("month") >= months.start + 11, rolling_mean).alias("mean_12m"),
        (F.col("quake_count") - F.lag("quake_count", 12).over(window)).alias(
            "change_12m"
        ),
    )


def strongest_quakes(history: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` strongest quakes per region and year, breaking ties by time, then id."""
    valid_quakes = history.filter(is_finite("magnitude"))
    year = F.year("event_time").alias("event_year")
    quakes = deduplicate_quakes(
        valid_quakes, extract_region().alias("region"), year, "magnitude", "event_time"
    )
    order_by = [F.desc("magnitude"), "event_time", "id"]
    return top_k_per_group(quakes, ["region", "event_year"], order_by, k).select(
        "region", "event_year", "rank_no", "id", "magnitude", "event_time"
    )


def magnitude_depth_fit(history: DataFrame) -> DataFrame:
    """Compute each region's magnitude-depth correlation and regression slope per km."""
    valid_quakes = history.filter(is_finite("magnitude") & is_finite("depth"))
    has_variance = (F.min("depth") < F.max("depth")) & (
        F.min("magnitude") < F.max("magnitude")
    )
    covariance = F.when(has_variance, F.covar_pop("depth", "magnitude"))
    stddev_product = F.stddev_pop("depth") * F.stddev_pop("magnitude")
    return (
        deduplicate_quakes(
            valid_quakes, extract_region().alias("region"), "magnitude", "depth"
        )
        .groupBy("region")
        .agg(
            F.count("*").alias("quake_count"),
            F.avg("depth").alias("mean_depth"),
            F.avg("magnitude").alias("mean_magnitude"),
            F.round(F.try_divide(covariance, stddev_product), 9).alias("correlation"),
            F.round(F.try_divide(covariance, F.var_pop("depth")), 9).alias("slope"),
        )
    )


def approximate_percentiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate magnitude and depth percentiles per region, merging sketches before the shuffle.

    Each estimate is an observed value with a rank error of at most 0.1 percent.
    """
    quakes = deduplicate_quakes(
        history, extract_region().alias("region"), "magnitude", "depth"
    )
    estimates = F.percentile_approx("value", [pct / 100 for pct in percentiles], 1_000)
    return (
        quakes.unpivot("region", ["magnitude", "depth"], "metric", "value")
        .filter(is_finite("value"))
        .groupBy("region", "metric")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("at", "estimate"))
        .withColumn("pct", F.get(F.lit(list(percentiles)), "at"))
        .select("region", "metric", "pct", "value_count", "estimate")
    )
