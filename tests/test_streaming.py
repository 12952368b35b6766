"""Streaming tests for restarts, failures and late data. Each ``run`` resumes from checkpoints."""

import json
import threading
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from emberquake.analytics.geocoding import Geocoder
from emberquake.hazards import FIRE, QUAKE
from emberquake.plans.catalog import QUERIES, sql_for
from emberquake.session import BATCH_BYTES_SETTING
from emberquake.sources.batches import BatchLog
from emberquake.sources.fire_feed import from_stored_detections
from emberquake.sources.quake_feed import normalize_quakes
from emberquake.sources.topics import FolderTopic
from emberquake.streaming import live_tables
from emberquake.streaming.dedup import FireDeduplicator, ExpiringQuakeDeduplicator
from emberquake.streaming.notifications import notifier
from emberquake.streaming.pollers import poll_feed
from emberquake.streaming.publishers import fire_publisher, quake_publisher, read_report
from tests import samples
from tests.samples import time_after_noon, feature, make_quake_row, make_quake_poll
from tests.support import (
    StreamSource,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    make_table_df,
)


class FailOnceTopic(FolderTopic):
    """Topic that raises once, immediately after publishing ``failing_batch``."""

    failing_batch = 1

    def publish(self, messages, batch_id):
        super().publish(messages, batch_id)
        if batch_id == self.failing_batch:
            self.failing_batch = None
            raise ConnectionError("made-up outage")

    def records(self):
        return [
            json.loads(value)
            for value, in collect_sorted_rows(self.read().select("msg_value"))
        ]


def test_quakes_are_published_exactly_once_across_restart_and_failure(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "quake_polls")
    topic = FailOnceTopic(spark, QUAKE.topic, str(tmp_path))
    job = quake_publisher(source.stream, str(tmp_path), topic)
    source.deliver(
        make_quake_poll(2, feature("a", mag=2)), make_quake_poll(1, feature("a", mag=1))
    )
    source.deliver(
        make_quake_poll(3, feature("b", time="soon")),
        make_quake_poll(4, http_status=503),
    )
    job.run()
    source.deliver(make_quake_poll(5, feature("a", mag=3), feature("b", mag=4)))
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        job.run()
    source.deliver(make_quake_poll(6, feature("b", mag=5), feature("c", mag=6)))
    quake_publisher(source.stream, str(tmp_path), topic).run()

    published = [(record["id"], record["magnitude"]) for record in topic.records()]
    assert published == [("a", 1), ("b", 4), ("c", 6)]
    rejected_df = BatchLog(spark, f"{tmp_path}/rejects").read(
        "poll_id LONG, id STRING, reason STRING"
    )
    assert collect_sorted_rows(rejected_df) == [
        (3, "b", "bad_time"),
        (4, None, "bad_status"),
    ]
    assert collect_sorted_rows(read_report(spark, str(tmp_path)).drop("polled_at")) == [
        (1, "ok", 1, 0, 0, 1, 0, 0),
        (2, "ok", 1, 0, 0, 0, 1, 0),
        (3, "ok", 1, 1, 0, 0, 0, 0),
        (4, "bad_status", 0, 0, 0, 0, 0, 0),
        (5, "ok", 2, 0, 0, 1, 1, 0),
        (6, "ok", 2, 0, 0, 1, 1, 0),
    ]


def test_fires_over_cap_are_deferred_to_later_polls_despite_failure(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "fire_polls")
    topic = FailOnceTopic(spark, FIRE.topic, str(tmp_path))
    job = fire_publisher(source.stream, str(tmp_path), topic, cap=50)
    lines = ["cut off", *samples.make_fire_csv_lines(120)]
    first_poll, second_poll, *remaining_polls = (
        samples.make_fire_poll(minute, *lines) for minute in range(4)
    )
    source.deliver(first_poll, samples.make_fire_poll(-1, *lines, http_status=429))
    job.run()
    source.deliver(second_poll)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        job.run()
    source.deliver(*remaining_polls)
    fire_publisher(source.stream, str(tmp_path), topic, cap=50).run()

    counts_per_poll = topic.read().groupBy(F.col("headers.poll_id")).count()
    assert collect_sorted_rows(counts_per_poll) == [("0", 50), ("1", 50), ("2", 20)]
    assert len({record["location"] for record in topic.records()}) == 120
    assert topic.records()[0]["acq_time"] == 1130
    rejected_df = BatchLog(spark, f"{tmp_path}/rejects").read("reason STRING")
    assert collect_sorted_rows(rejected_df.groupBy("reason").count()) == [
        ("bad_status", 1),
        ("field_count", 4),
    ]
    assert collect_sorted_rows(read_report(spark, str(tmp_path)).drop("polled_at")) == [
        (-1, "bad_status", 0, 0, 0, 0, 0, 0),
        (0, "ok", 121, 1, 0, 50, 0, 70),
        (1, "ok", 121, 1, 0, 50, 50, 20),
        (2, "ok", 121, 1, 0, 20, 100, 0),
        (3, "ok", 121, 1, 0, 0, 120, 0),
    ]


def test_quake_ids_expire_from_dedup_state_after_ttl(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "quake_features")
    deduplicator = ExpiringQuakeDeduplicator(
        normalize_quakes(source.stream), str(tmp_path)
    )
    for minute, ids in [(0, "ab"), (120, "a"), (121, "c")]:
        source.deliver(
            *(
                samples.make_quake_feature_row(minute, *seq_and_id)
                for seq_and_id in enumerate(ids)
            )
        )
        deduplicator.job().run()
    state_df = BatchLog(spark, f"{tmp_path}/memory").read_batch(2, "id STRING")
    assert collect_sorted_rows(state_df) == [("a",), ("c",)]

    source.deliver(
        samples.make_quake_feature_row(240, 0, "a"),
        samples.make_quake_feature_row(240, 1, "b"),
    )
    deduplicator.job().run()
    emitted = collect_sorted_rows(deduplicator.read().select("id", "poll_id"))
    assert emitted == [("a", 0), ("b", 0), ("b", 240), ("c", 121)]
    assert BatchLog(spark, f"{tmp_path}/memory").batch_ids() == [2, 3]


def test_fire_poll_redelivered_next_day_emits_no_duplicates(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "fire_detections")
    deduplicator = FireDeduplicator(
        from_stored_detections(source.stream), str(tmp_path), cap=None, scope=()
    )
    date_override = {"acq_date": "2024-01-31"}
    first_poll = [
        samples.make_fire_detection(0, 0, latitude=None),
        samples.make_fire_detection(0, 1, **date_override),
    ]
    next_day_poll = [
        samples.make_fire_detection(1440, seq, product="Q", **date_override)
        for seq in (1, 2)
    ]
    for poll in (first_poll, next_day_poll, first_poll):
        source.deliver(*poll)
        deduplicator.job().run()
    assert collect_sorted_rows(deduplicator.read().select("poll_id", "seq")) == [
        (0, 0),
        (0, 1),
        (1440, 2),
    ]


def test_late_quake_merges_two_swarms(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "quake_archive")
    swarms = live_tables.quake_swarms(source.stream, str(tmp_path))

    def ingest_and_collect(*hours):
        source.deliver(
            *(
                make_quake_row("q", event_time=time_after_noon(hours=hour))
                for hour in hours
            )
        )
        swarms.run()
        return collect_sorted_rows(swarms.read().select("first_event", "quake_count"))

    assert ingest_and_collect(0, 0, 1, 13, 14, 15) == [
        (time_after_noon(), 3),
        (time_after_noon(hours=13), 3),
    ]
    assert ingest_and_collect(7) == [(time_after_noon(), 7)]


def test_outranked_region_is_removed_from_top_regions(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "quake_archive")
    ranking = live_tables.top_regions_daily(source.stream, str(tmp_path))
    for regions in ("abcdefghijz", "z"):
        source.deliver(
            *(make_quake_row("q", place=f"x, {region}") for region in regions)
        )
        ranking.run()
    assert (
        "".join(
            row[1] for row in collect_sorted_rows(ranking.read()["rank_no", "region"])
        )
        == "zabcdefghi"
    )


def test_stale_message_does_not_overwrite_newer_record_or_tombstone(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "topic_messages")
    current_quakes = live_tables.current_quakes(source.stream, str(tmp_path))
    tombstones = [
        samples.make_topic_message(QUAKE.topic, 9, key, None)
        for key in ("gone", "back")
    ]
    source.deliver(samples.make_quake_message(5, "kept"), *tombstones)
    current_quakes.run()
    late_messages = [
        samples.make_quake_message(*args)
        for args in ((1, "kept"), (2, "gone"), (10, "back"))
    ]
    source.deliver(
        *late_messages, samples.make_topic_message(QUAKE.topic, 11, "kept", "{cut")
    )
    current_quakes.run()
    assert collect_sorted_rows(
        current_quakes.read().select("msg_key", "msg_offset")
    ) == [("back", 10), ("kept", 5)]


def test_compound_alert_is_emitted_when_second_hazard_arrives(spark, tmp_path):
    quakes = StreamSource(spark, tmp_path, "quake_archive")
    fires = StreamSource(spark, tmp_path, "fire_archive")
    alerts = live_tables.compound_alerts(quakes.stream, fires.stream, str(tmp_path))
    fires.deliver(*[samples.make_fire_row(21.0, 11.0)] * 3)
    alerts.run()
    assert collect_sorted_rows(alerts.read()) == []
    quakes.deliver(
        make_quake_row("a", 4.0), make_quake_row("b", 5.0), make_quake_row("c", 3.5)
    )
    alerts.run()
    assert collect_sorted_rows(alerts.read()) == [
        (4, 2, time_after_noon().date(), 2, 3, 5.0)
    ]


def count_committed_batches(output_dir):
    return len(list(output_dir.glob("**/checkpoints/*/commits/[0-9]*")))


@pytest.mark.parametrize(
    ("name", "source"),
    [("stream_top_regions_daily", "quake_archive")],
)
def test_in_place_micro_batches_match_reference_sql_after_restart(
    spark, tables_of, tmp_path, settings, name, source
):
    source_table = pq.read_table(f"{tables_of('sf0.001')}/{source}.parquet")
    source_dir = tmp_path / f"{source}.parquet"
    output_dir = tmp_path / "output"
    chunk_size = len(source_table) // 5 + 1
    source_dir.mkdir()
    settings(BATCH_BYTES_SETTING, "1")
    for new_parts in ((0, 1), (2, 3, 4)):
        for part in new_parts:
            pq.write_table(
                source_table.slice(part * chunk_size, chunk_size),
                source_dir / f"{part}.parquet",
            )
        result = QUERIES[name](spark, str(tmp_path), str(output_dir))

    assert_same_table(result, run_sql(sql_for(name), tables_of("sf0.001")))
    assert (
        count_committed_batches(output_dir) == 5
        and not (output_dir / "replay").exists()
    )


@pytest.mark.parametrize(
    ("name", "source"),
    [("quake_feed_to_topic", "quake_polls")],
)
def test_ordered_feed_is_split_into_batches_by_size(
    spark, tables_of, tmp_path, settings, name, source
):
    data_dir = tables_of("sf0.01")
    settings(
        BATCH_BYTES_SETTING,
        str(Path(data_dir, f"{source}.parquet").stat().st_size // 5 + 1),
    )
    assert_same_table(
        QUERIES[name](spark, data_dir, str(tmp_path)), run_sql(sql_for(name), data_dir)
    )
    assert (
        count_committed_batches(tmp_path) == 5
        and len(list(tmp_path.glob("*/emitted/batch-*"))) <= 1
    )


def test_fire_publisher_is_uncapped_by_default(spark, tmp_path):
    source = StreamSource(spark, tmp_path, "fire_polls")
    topic = FolderTopic(spark, FIRE.topic, str(tmp_path))
    lines = [
        *samples.make_fire_csv_lines(120),
        *samples.make_fire_csv_lines(3),
        *samples.make_fire_csv_lines(2, hhmm=100),
    ]
    source.deliver(samples.make_fire_poll(0, *lines), samples.make_fire_poll(1))
    fire_publisher(source.stream, str(tmp_path), topic).run()
    assert topic.read().count() == 120
    assert collect_sorted_rows(read_report(spark, str(tmp_path)).drop("polled_at")) == [
        (0, "ok", 125, 0, 2, 120, 3, 0),
        (1, "ok", 0, 0, 0, 0, 0, 0),
    ]


def test_place_is_notified_again_only_after_cooldown_or_for_stronger_quake(
    spark, tmp_path, settings
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    source = StreamSource(spark, tmp_path, "topic_messages")
    geocoder = Geocoder(
        make_table_df(
            spark, "places", [{"place_id": 7, "lat": 0, "lon": 0, "cc": "AA"}]
        )
    )
    notifications = notifier({QUAKE: source.stream}, str(tmp_path), geocoder)
    source.deliver(
        *(
            samples.make_quake_message(offset, "q", magnitude=4, latitude=None)
            for offset in (-2, -1)
        )
    )
    for batch in (
        {0: 4, 1: 4, 2: 5, 3: 4.5},
        {4: 5, 61: 4},
        {62: 3.6, 63: 3.7, 64: 3.7},
    ):
        source.deliver(
            *(
                samples.make_quake_message(offset, "q", magnitude=mag)
                for offset, mag in batch.items()
            )
        )
        notifications.run()
    assert collect_sorted_rows(
        notifications.read().select("msg_offset", "place_id", "suppressed_count")
    ) == [
        *((-2, None, 0), (-1, None, 0)),
        *((0, 7, 0), (2, 7, 1), (62, 7, 3), (63, 7, 0)),
    ]


def test_poller_runs_until_stopped(spark, tmp_path):
    pollers = spark.createDataFrame([("main",)], "poller STRING").coalesce(1)
    poll_args = (
        pollers,
        str(tmp_path),
        QUAKE,
        lambda request: (200, b"{}"),
        "100 milliseconds",
    )
    poller_thread = threading.Thread(target=poll_feed, args=poll_args)
    poll_log = BatchLog(spark, f"{tmp_path}/polls")
    deadline = time.monotonic() + 120
    poller_thread.start()
    while (
        poll_log.next_id() < 2
        and poller_thread.is_alive()
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    for query in spark.streams.active:
        query.stop()
    poller_thread.join()

    poll_ids = collect_sorted_rows(poll_log.read("poll_id LONG"))
    assert len(set(poll_ids)) == len(poll_ids) >= 2
