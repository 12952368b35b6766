"""Stream the feeds to the topics, and the topics to the dashboard.

Each query processes polls in order, one period at a time, and is restarted between periods.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberquake.analytics.recent import filter_recent_fires, filter_recent_quakes
from emberquake.functions.numbers import nan_to_null
from emberquake.hazards import FIRE, QUAKE, Hazard
from emberquake.operators.joins import union_all
from emberquake.plans.recording import RECORDED_AT, load_geocoder
from emberquake.session import run_concurrently
from emberquake.sources.archive import read_archive
from emberquake.sources.fire_feed import (
    POLL_CAP,
    from_stored_detections,
    normalize_fires,
)
from emberquake.sources.messages import decode_messages
from emberquake.sources.quake_feed import normalize_quakes
from emberquake.sources.replay import Replay
from emberquake.sources.topics import FolderTopic
from emberquake.streaming.dedup import FireDeduplicator, ExpiringQuakeDeduplicator
from emberquake.streaming.publishers import fire_publisher, quake_publisher, read_report


def quake_feed_to_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each quake once from overlapping snapshots and return the decoded messages."""
    topic = _publish(spark, Replay(spark, data_dir, output), QUAKE)
    messages = decode_messages(topic.read(), QUAKE)
    return messages.select(F.col("msg_key").cast("string"), *QUAKE.fields)


def fire_feed_to_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish fresh detections once per poller, up to 50 per poll, and return decoded messages."""
    topic = _publish(spark, Replay(spark, data_dir, output), FIRE)
    return decode_messages(topic.read(), FIRE).select(
        "headers.product",
        "headers.area",
        F.col("msg_key").cast("string"),
        F.col("headers.poll_id").cast("long").alias("poll_id"),
        *FIRE.fields,
    )


def live_publisher_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run both publishers and report fetched, published, skipped and deferred counts per poll."""
    replay = Replay(spark, data_dir, output)

    def run_publisher(hazard: Hazard) -> DataFrame:
        _publish(spark, replay, hazard)
        report = read_report(spark, f"{replay.folder}/{hazard.name}_publisher")
        return report.select(F.lit(hazard.name).alias("hazard"), "*")

    return union_all(
        run_concurrently(
            spark, partial(run_publisher, QUAKE), partial(run_publisher, FIRE)
        )
    )


def stream_dedup_quakes_horizon(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate quakes with bounded state, expiring each id two hours after it was last seen."""
    replay = Replay(spark, data_dir, output)
    feed = replay.in_order("quake_features")
    deduplicator = ExpiringQuakeDeduplicator(
        normalize_quakes(feed.stream), replay.folder
    )
    feed.drive(deduplicator.job().run)
    return deduplicator.read().select("poll_id", "seq", "polled_at", "id", "magnitude")


def stream_dedup_fires_uncapped(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate fresh detections across all pollers, uncapped for full-volume ingestion."""
    replay = Replay(spark, data_dir, output)
    feed = replay.in_order("fire_detections")
    deduplicator = FireDeduplicator(
        from_stored_detections(feed.stream), replay.folder, scope=()
    )
    feed.drive(deduplicator.job().run)
    brightness = nan_to_null("brightness").alias("brightness")
    return normalize_fires(deduplicator.read()).select(
        "msg_key", "poll_id", "seq", "acquired_at", brightness, "confidence"
    )


def _publish(spark: SparkSession, replay: Replay, hazard: Hazard) -> FolderTopic:
    topic = FolderTopic(spark, hazard.topic, f"{replay.folder}/topics")
    publisher = (
        quake_publisher if hazard is QUAKE else partial(fire_publisher, cap=POLL_CAP)
    )
    polls = replay.in_order(f"{hazard.name}_polls")
    polls.drive(
        publisher(polls.stream, f"{replay.folder}/{hazard.name}_publisher", topic).run
    )
    return topic
