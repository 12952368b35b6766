"""Publish streams of feed polls to a topic as keyed messages.

A publisher parses each response body once. It also writes two batch logs to its folder:
``rejects``, with the invalid polls and items, and ``report``, with one row of counts per poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberquake.hazards import FIRE, QUAKE
from emberquake.operators.joins import lookup_join, union_all
from emberquake.session import run_concurrently
from emberquake.sources import fire_feed, quake_feed
from emberquake.sources.batches import BatchLog
from emberquake.sources.messages import encode_messages
from emberquake.sources.polls import POLL_ORDER
from emberquake.sources.topics import Topic
from emberquake.streaming.dedup import QuakeDeduplicator, FireDeduplicator
from emberquake.streaming.runner import StreamJob, batch_sink

# Each fetched item is counted in exactly one of the columns after ``fetched_count``.
REPORT_SCHEMA = """
    poll_id LONG, polled_at TIMESTAMP, outcome STRING, fetched_count LONG, invalid_count LONG,
    stale_count LONG, new_count LONG, repeated_count LONG, held_count LONG"""

_COUNTER_NAMES = ("fetched", "invalid", "eligible", "new", "held")


def quake_publisher(polls: DataFrame, folder: str, topic: Topic) -> StreamJob:
    """Publish the first valid version of every quake, keyed by its id."""
    spark = polls.sparkSession
    items = quake_feed.check_quake_items(polls)
    deduplicator = QuakeDeduplicator(quake_feed.normalize_quakes(items), folder)
    rejects = BatchLog(spark, f"{folder}/rejects")
    report = BatchLog(spark, f"{folder}/report")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.checkpoint()

        def publish() -> None:
            emitted = deduplicator.choose(quake_feed.normalize_quakes(parsed), batch_id)
            counters = _item_counters(parsed, fetched=F.col("seq").isNotNull())
            run_concurrently(
                spark,
                lambda: topic.publish(encode_messages(emitted, QUAKE, "id"), batch_id),
                lambda: report.append(
                    _build_report(counters, _select_counters(emitted, new=F.lit(1))),
                    batch_id,
                ),
                lambda: deduplicator.remember(emitted, batch_id),
            )

        invalid = parsed.dropna(subset="reason")
        run_concurrently(spark, publish, lambda: rejects.append(invalid, batch_id))
        deduplicator.release_before(batch_id)

    return StreamJob(folder, {"publisher": batch_sink(items, process_batch)})


def fire_publisher(
    polls: DataFrame, folder: str, topic: Topic, cap: int | None = None
) -> StreamJob:
    """Publish each poller's fresh detections once, optionally limited to ``cap`` per poll.

    Message headers identify the source poller and poll.
    """
    spark = polls.sparkSession
    lines = fire_feed.unpack_fire_polls(polls, with_totals=True)
    deduplicator = FireDeduplicator(fire_feed.good_lines(lines), folder, cap)
    rejects = BatchLog(spark, f"{folder}/rejects")
    report = BatchLog(spark, f"{folder}/report")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.checkpoint()

        def write_report(pending: DataFrame, emitted: DataFrame) -> None:
            counter_dfs = [
                _item_counters(parsed, F.col("line_count")),
                _select_counters(emitted, new=F.lit(1)),
            ]
            if cap is not None:
                counter_dfs.append(
                    _select_counters(
                        _deferred_detections(pending, emitted), held=F.lit(1)
                    )
                )
            report.append(_build_report(*counter_dfs), batch_id)

        def publish() -> None:
            pending = deduplicator.waiting(fire_feed.good_lines(parsed), batch_id)
            emitted = deduplicator.admit(pending, batch_id)
            run_concurrently(
                spark,
                lambda: topic.publish(_encode_fire_messages(emitted), batch_id),
                lambda: write_report(pending, emitted),
                lambda: deduplicator.remember(emitted, batch_id),
            )

        run_concurrently(
            spark,
            publish,
            lambda: rejects.append(fire_feed.rejected_lines(parsed), batch_id),
        )
        deduplicator.release_before(batch_id)

    is_stale = (
        F.col("reason").isNull() & F.col("seq").isNotNull() & ~fire_feed.is_fresh()
    )
    return StreamJob(
        folder, {"messages": batch_sink(lines.filter(~is_stale), process_batch)}
    )


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the publisher's report from ``folder``: one row per poll, including failed polls."""
    return BatchLog(spark, f"{folder}/report").read(REPORT_SCHEMA)


def _encode_fire_messages(detections: DataFrame) -> DataFrame:
    records = fire_feed.normalize_fires(detections)
    # Consumers of the topic expect the time as a JSON number.
    records = records.withColumn("acq_time", F.col("acq_time").cast("int"))
    return encode_messages(
        records, FIRE, "msg_key", headers=[*fire_feed.POLLER_COLUMNS, "poll_id"]
    )


def _deferred_detections(pending: DataFrame, emitted: DataFrame) -> DataFrame:
    """Return each poll's distinct detections that are still unpublished after that poll."""
    join_keys = [*fire_feed.POLLER_COLUMNS, "detection"]
    current_poll = F.struct(*POLL_ORDER)
    joined = lookup_join(
        pending,
        emitted.select(*join_keys, current_poll.alias("sent_in")),
        join_keys,
        "left",
    )
    deferred = joined.filter(
        F.col("sent_in").isNull() | (F.col("sent_in") > current_poll)
    )
    return deferred.select(*join_keys, *POLL_ORDER).distinct()


def _item_counters(items: DataFrame, fetched: Column) -> DataFrame:
    """Build counters for unpacked polls. A row with a null ``seq`` represents the poll itself."""
    is_item = F.col("seq").isNotNull()
    is_invalid = F.col("reason").isNotNull()
    counters = {
        "fetched": fetched,
        "invalid": is_item & is_invalid,
        "eligible": is_item & ~is_invalid,
    }
    return _select_counters(items, F.when(~is_item, F.col("reason")), **counters)


def _select_counters(
    df: DataFrame, poll_error: Column | None = None, **counters: Column
) -> DataFrame:
    counter_cols = [
        F.lit(counters.get(name)).cast("long").alias(name) for name in _COUNTER_NAMES
    ]
    return df.select(
        *POLL_ORDER, F.lit(poll_error).cast("string").alias("problem"), *counter_cols
    )


def _build_report(*counter_dfs: DataFrame) -> DataFrame:
    """Sum counters per poll. A failed poll has only one row, so grouping by outcome never splits it."""
    totals = {name: F.coalesce(F.sum(name), F.lit(0)) for name in _COUNTER_NAMES}
    totals["stale"] = totals["fetched"] - totals["invalid"] - totals["eligible"]
    totals["repeated"] = totals.pop("eligible") - totals["new"] - totals["held"]
    outcome = F.coalesce("problem", F.lit("ok")).alias("outcome")
    by_poll = union_all(counter_dfs).groupBy(*POLL_ORDER, outcome)
    return by_poll.agg(
        *(count.alias(f"{name}_count") for name, count in totals.items())
    )
