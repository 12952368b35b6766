"""Analysis of revised and resent quakes. Only the first version of a quake is published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberquake.functions.numbers import nan_to_null
from emberquake.hazards import is_quake_alert
from emberquake.operators.sequences import value_runs
from emberquake.sources.polls import FEED_ORDER
from emberquake.sources.quake_feed import normalize_quakes

REVISED_FIELDS = ("magnitude", "depth", "status")


def revision_history(features: DataFrame) -> DataFrame:
    """Return one row per quake version, with its validity interval and observation count."""
    return value_runs(
        normalize_quakes(features), ["id"], FEED_ORDER, REVISED_FIELDS
    ).select(
        "id",
        F.col("run_no").cast("int").alias("version_no"),
        *REVISED_FIELDS,
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("run_length").alias("sightings"),
    )


def changed_alerts(features: DataFrame) -> DataFrame:
    """Return quakes whose alert status differs between their first and last reported magnitude."""
    is_alert = F.coalesce(is_quake_alert(), F.lit(False))
    observation = F.struct(*FEED_ORDER, "magnitude", is_alert.alias("alerts"))
    quakes = (
        normalize_quakes(features)
        .groupBy("id")
        .agg(
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
            F.min(F.when(is_alert, F.col("polled_at"))).alias("first_alerting"),
            F.min(F.when(~is_alert, F.col("polled_at"))).alias("first_quiet"),
        )
    )
    is_missed = F.col("last.alerts")
    return quakes.filter(F.col("first.alerts") != is_missed).select(
        "id",
        F.when(is_missed, "missed").otherwise("false_alert").alias("verdict"),
        F.col("first.magnitude").alias("first_magnitude"),
        F.col("last.magnitude").alias("last_magnitude"),
        F.col("first.polled_at").alias("first_seen_at"),
        F.when(is_missed, F.col("first_alerting"))
        .otherwise(F.col("first_quiet"))
        .alias("changed_at"),
    )


def resent_quakes(archive: DataFrame) -> DataFrame:
    """Find duplicate ids in the archive and summarize how their rows differ."""
    quakes = archive.dropna(subset="id").withColumn(
        "magnitude", nan_to_null("magnitude")
    )
    return (
        quakes.groupBy("id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("magnitude").alias("magnitude_count"),
            F.min("magnitude").alias("min_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
            F.count_if(is_quake_alert()).alias("alert_count"),
            F.min("event_time").alias("first_event"),
        )
        .filter(F.col("copies") > 1)
    )
