"""Feed health metrics: records that the pollers fetched, published, deferred and missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberquake.operators.joins import lookup_join
from emberquake.operators.quota import Quota
from emberquake.operators.ranking import top_k_per_group
from emberquake.sources.fire_feed import (
    POLLER_COLUMNS,
    fresh_detections,
    detection_key,
    is_fresh,
)
from emberquake.sources.polls import FEED_ORDER, HTTP_OK, POLL_ORDER, has_body
from emberquake.sources.quake_feed import feature_rejection_reason, valid_features


def rejected_features(features: DataFrame) -> DataFrame:
    """Return invalid features with their ``reason`` and whether a valid version arrived later."""
    position = F.struct(*FEED_ORDER)
    last_valid = (
        valid_features(features).groupBy("id").agg(F.max(position).alias("last_valid"))
    )
    rejected = features.withColumn("reason", feature_rejection_reason()).dropna(
        subset="reason"
    )
    is_recovered = F.coalesce(F.col("last_valid") > position, F.lit(False))
    return lookup_join(rejected, last_valid, ["id"], "left").select(
        *rejected.columns, is_recovered.alias("recovered")
    )


def quake_poll_counts(features: DataFrame) -> DataFrame:
    """Count fetched, invalid, new and previously seen features per poll."""
    fetched_counts = features.groupBy(*POLL_ORDER).agg(
        F.count("*").alias("fetched_count"),
        F.count(feature_rejection_reason()).alias("invalid_count"),
    )
    earliest_poll = F.min(F.struct(*POLL_ORDER)).alias("at")
    first_polls = valid_features(features).groupBy("id").agg(earliest_poll)
    new_counts = (
        first_polls.select("at.*")
        .groupBy(*POLL_ORDER)
        .agg(F.count("*").alias("new_count"))
    )
    repeated_count = (
        F.col("fetched_count") - F.col("invalid_count") - F.col("new_count")
    )
    return (
        fetched_counts.join(new_counts, list(POLL_ORDER), "left")
        .fillna({"new_count": 0})
        .select("poll_id", "polled_at", "fetched_count", "invalid_count", "new_count")
        .withColumn("repeated_count", repeated_count)
    )


def cap_per_poll(
    detections: DataFrame, cap: int, with_deferred: bool = False
) -> DataFrame:
    """Select which fresh detections to publish: each once per poller, at most ``cap`` per poll.

    ``with_deferred`` also returns each poll's deferred rows, flagged in the ``deferred`` column.
    """
    quota = Quota(
        source=POLLER_COLUMNS,
        poll=POLL_ORDER,
        position="seq",
        key="detection",
        limit=cap,
    )
    return quota.admit(detections, with_deferred)


def _fresh_keys(detections: DataFrame) -> DataFrame:
    fresh = fresh_detections(detections)
    return fresh.select(
        *POLLER_COLUMNS, *FEED_ORDER, "detection", "acquired_at"
    ).checkpoint()


def published_lines(detections: DataFrame, cap: int) -> DataFrame:
    """Return the feed position and detection key of each line that gets published."""
    return cap_per_poll(_fresh_keys(detections), cap)


def fire_poll_counts(detections: DataFrame, cap: int) -> DataFrame:
    """Count fetched and fresh lines, and published and deferred detections, per poll."""
    poll_keys = [*POLLER_COLUMNS, *POLL_ORDER]
    fresh = _fresh_keys(detections).drop("acquired_at")
    outcome_counts = (
        cap_per_poll(fresh, cap, with_deferred=True)
        .groupBy(*poll_keys)
        .agg(
            F.count_if(~F.col("deferred")).alias("published_count"),
            F.count_if("deferred").alias("deferred_count"),
        )
    )
    line_counts = detections.groupBy(*poll_keys).agg(
        F.count("*").alias("fetched_count"), F.count_if(is_fresh()).alias("fresh_count")
    )
    return line_counts.join(outcome_counts, poll_keys, "left").fillna(
        {"published_count": 0, "deferred_count": 0}
    )


def fire_detection_losses(detections: DataFrame, cap: int) -> DataFrame:
    """Count distinct detections published, dropped by the cap or never fresh per poller and day."""
    group_keys = [*POLLER_COLUMNS, "acq_date"]
    detection_counts = (
        detections.dropna(subset="acquired_at")
        .groupBy(*group_keys, detection_key())
        .agg(F.bool_or(is_fresh()).alias("was_fresh"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("detection_count"),
            F.count_if("was_fresh").alias("fresh_count"),
        )
    )
    published_counts = (
        published_lines(detections, cap)
        .groupBy(
            *POLLER_COLUMNS,
            F.date_format("acquired_at", "yyyy-MM-dd").alias("acq_date"),
        )
        .agg(F.count("*").alias("published_count"))
    )
    return (
        detection_counts.join(published_counts, group_keys, "left")
        .fillna({"published_count": 0})
        .withColumn("capped_count", F.col("fresh_count") - F.col("published_count"))
        .withColumn("stale_count", F.col("detection_count") - F.col("fresh_count"))
        .drop("fresh_count")
    )


def preview_snapshots(items: DataFrame, num_lines: int = 5) -> DataFrame:
    """Return the first items of each snapshot, numbered by ``line_no``, with the snapshot size."""
    sizes = items.groupBy("poll_id").agg(F.count("*").alias("fetched_count"))
    first_items = top_k_per_group(items, ["poll_id"], ["seq"], num_lines)
    return first_items.withColumnRenamed("rank_no", "line_no").join(sizes, "poll_id")


def find_coverage_gaps(polls: DataFrame) -> DataFrame:
    """Find gaps between a poller's successful polls that exceed the feed's lookback window.

    Each poll must include ``hazard``, ``poller`` and the feed's ``look_back`` in seconds. No gap
    fits inside a time bucket one lookback wide, so polls are first aggregated to one row per
    bucket and only those rows are sorted.
    """
    poller_keys = ["hazard", "poller", "look_back"]
    bucket_keys = [*poller_keys, "slot"]
    polls = polls.select(
        *poller_keys,
        "polled_at",
        F.floor(F.unix_seconds("polled_at") / F.col("look_back")).alias("slot"),
        (F.col("http_status").eqNullSafe(HTTP_OK) & has_body()).alias("ok"),
    ).checkpoint()
    success_bounds = (
        polls.filter("ok")
        .groupBy(*bucket_keys)
        .agg(F.min("polled_at").alias("first_ok"), F.max("polled_at").alias("last_ok"))
    )
    buckets = (
        lookup_join(polls, success_bounds, bucket_keys, "left")
        .groupBy(*bucket_keys, "first_ok", "last_ok")
        .agg(
            F.count_if(~F.col("ok")).alias("failed"),
            F.count_if(F.col("polled_at") < F.col("first_ok")).alias("leading"),
            F.count_if(F.col("polled_at") > F.col("last_ok")).alias("trailing"),
        )
    )
    window = Window.partitionBy(*poller_keys).orderBy("slot")
    failed_before_first = F.col("failed_so_far") - F.col("failed") + F.col("leading")
    failed_up_to_last = F.col("failed_so_far") - F.col("trailing")
    gap_start = F.lag("last_ok").over(window)
    uncovered_us = (
        F.unix_micros("first_ok") - F.unix_micros(gap_start) - F.col("look_back") * 1e6
    )
    return (
        buckets.withColumn("failed_so_far", F.sum("failed").over(window))
        .dropna(subset="first_ok")
        .select(
            "hazard",
            "poller",
            gap_start.alias("gap_start"),
            F.col("first_ok").alias("gap_end"),
            (uncovered_us / 1e6).alias("blind_seconds"),
            (failed_before_first - F.lag(failed_up_to_last).over(window)).alias(
                "failed_polls"
            ),
        )
        .filter(F.col("blind_seconds") > 0)
    )
