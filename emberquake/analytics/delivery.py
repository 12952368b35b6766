"""Message delivery analytics: log compaction and publish latency per topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberquake.functions.evaluation import evaluate_once
from emberquake.functions.times import acquisition_time, to_microseconds
from emberquake.hazards import FIRE, QUAKE
from emberquake.operators.keys import last_per_key
from emberquake.operators.ranking import exact_percentiles
from emberquake.sources.messages import decode_messages

LATE_AFTER = timedelta(hours=2)


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per key, by offset and then partition. Supports streaming."""
    superseded_count = (F.count("*") - 1).alias("superseded_count")
    keyed_messages = messages.filter(F.col("msg_key").isNotNull())
    return last_per_key(
        keyed_messages, ["msg_key"], ["msg_offset", "msg_partition"], superseded_count
    )


def compact(messages: DataFrame, topic: str) -> DataFrame:
    """Apply log compaction to a topic: keep each key's latest message unless it is a tombstone."""
    latest_messages = get_latest_messages(messages.filter(F.col("topic") == topic))
    return latest_messages.filter(F.col("msg_value").isNotNull())


def publish_delays(
    messages: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Compute exact percentiles of event-to-publish latency per topic and send date."""
    quakes = decode_messages(messages, QUAKE)
    fires = decode_messages(messages, FIRE).withColumn(
        "event_time", evaluate_once(acquisition_time())
    )
    events = quakes.unionByName(fires, allowMissingColumns=True).dropna(
        subset="event_time"
    )
    delay_us = F.unix_micros("sent_at") - F.unix_micros("event_time")
    group_keys = ["topic", "sent_date"]
    counts = events.groupBy(
        "topic", F.to_date("sent_at").alias("sent_date"), delay_us.alias("delay")
    )
    counts = counts.count().checkpoint()

    late_count = F.when(
        F.col("delay") > to_microseconds(late_after), F.col("count")
    ).otherwise(0)
    totals = counts.groupBy(*group_keys).agg(
        F.sum("count").alias("message_count"), F.sum(late_count).alias("late_count")
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    return totals.join(
        exact_percentiles(counts, group_keys, "delay", "count", percentiles), group_keys
    ).select(
        *group_keys,
        "message_count",
        *((F.col(name) / 1e6).alias(name) for name in percentiles),
        "late_count",
    )
