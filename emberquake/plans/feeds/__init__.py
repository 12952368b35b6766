"""Fetch and ingest the raw feeds, and report feed health metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberquake.analytics import feed_health
from emberquake.hazards import FIRE, QUAKE
from emberquake.jobs.quarantine import quarantine
from emberquake.operators.joins import union_all
from emberquake.plans.recording import load_raw
from emberquake.session import run_concurrently
from emberquake.sources import fire_feed, http, quake_feed
from emberquake.sources.folders import create_working_folder
from emberquake.sources.polls import FEED_ORDER, HTTP_OK
from emberquake.sources.tables import load_table, ensure_parallelism, write_table


def fetch_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all recorded requests in parallel, store the responses and hash each body.

    Recorded responses replace network calls. A failed request does not affect the others.
    """
    quakes = http.quake_requests(load_table(spark, data_dir, "quake_polls"))
    fires = http.fire_requests(load_table(spark, data_dir, "fire_polls"))
    requests = ensure_parallelism(quakes.unionByName(fires, allowMissingColumns=True))
    responses = http.fetch(requests, http.recorded_response)
    stored_responses = write_table(
        responses, f"{output or create_working_folder(spark)}/polls"
    )
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    return stored_responses.select(
        "hazard",
        "poll_id",
        "request_path",
        body.isNotNull().alias("fetched"),
        F.octet_length(body).cast("long").alias("body_bytes"),
        F.sha2(body, 256).alias("body_sha256"),
    )


def scan_quake_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest quake snapshots as a table of features, keeping each version and its feed position."""
    features = quake_feed.parse_quake_polls(load_raw(spark, data_dir, "quake_polls"))
    return write_table(
        features, f"{output or create_working_folder(spark)}/features"
    ).select(
        "poll_id",
        "seq",
        "polled_at",
        "id",
        F.col("properties").isNotNull().alias("has_properties"),
        "properties.place",
        "properties.mag",
        "properties.status",
        F.col("properties.time_ms").alias("time_text"),
        "geometry.coordinates",
    )


def scan_fire_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest fire snapshots of all CSV schemas into one typed table, one row per complete line."""
    lines = fire_feed.parse_fire_polls(load_raw(spark, data_dir, "fire_polls"))
    complete_lines = lines.filter(~F.col("reason").eqNullSafe("field_count")).drop(
        "reason", "raw_line"
    )
    return write_table(
        complete_lines, f"{output or create_working_folder(spark)}/detections"
    ).select(
        "poll_id",
        "seq",
        "latitude",
        "longitude",
        "brightness",
        "scan",
        "track",
        "acquired_at",
        "satellite",
        "confidence",
        "version",
        "fire_type",
        "daynight",
    )


def normalize_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid quake features into publishable records, including revisions."""
    return quake_feed.normalize_quakes(load_table(spark, data_dir, "quake_features"))


def normalize_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert fresh fire detections into keyed, publishable records, including duplicates."""
    records = fire_feed.normalize_fires(
        fire_feed.fresh_detections(_load_detections(spark, data_dir))
    )
    return records.select("poll_id", "seq", "msg_key", *FIRE.fields)


def cap_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the line published for each detection in batch mode, capped at 50 per poll."""
    published = feed_health.published_lines(
        _load_detections(spark, data_dir), fire_feed.POLL_CAP
    )
    return published.select(
        *fire_feed.POLLER_COLUMNS,
        *FEED_ORDER,
        "acquired_at",
        "detection.latitude",
        "detection.longitude",
    )


def feed_poll_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine polls without a readable snapshot, with the reason. Valid polls pass through."""
    quakes = quake_feed.check_quake_polls(load_table(spark, data_dir, "quake_polls"))
    fires = fire_feed.check_fire_polls(load_table(spark, data_dir, "fire_polls"))
    folder = output or create_working_folder(spark)

    def quarantine_polls(hazard: str, checked_polls: DataFrame) -> DataFrame:
        return quarantine(checked_polls, f"{folder}/{hazard}_polls").quarantined.select(
            F.lit(hazard).alias("hazard"),
            "poll_id",
            "polled_at",
            "http_status",
            "reason",
        )

    actions = partial(quarantine_polls, QUAKE.name, quakes), partial(
        quarantine_polls, FIRE.name, fires
    )
    return union_all(run_concurrently(spark, *actions))


def rejected_quake_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid quake features and flag those that have a later valid version."""
    rejected = feed_health.rejected_features(
        load_table(spark, data_dir, "quake_features")
    )
    quarantined = write_table(
        rejected, f"{output or create_working_folder(spark)}/rejected_features"
    )
    return quarantined.select("poll_id", "seq", "id", "reason", "recovered")


def rejected_fire_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine individual invalid lines from fire snapshots. Valid lines pass through."""
    lines = fire_feed.parse_fire_polls(load_raw(spark, data_dir, "fire_polls"))
    result = quarantine(lines, f"{output or create_working_folder(spark)}/lines")
    return result.quarantined.select("poll_id", "seq", "reason", "raw_line")


def quake_poll_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched, invalid, new and previously seen features per quake poll."""
    return feed_health.quake_poll_counts(load_table(spark, data_dir, "quake_features"))


def fire_poll_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per fire poll that were fetched, fresh, published or deferred by the cap."""
    return feed_health.fire_poll_counts(
        _load_detections(spark, data_dir), fire_feed.POLL_CAP
    )


def fire_detection_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections dropped due to the cap or late arrival, per fire poller and day."""
    return feed_health.fire_detection_losses(
        _load_detections(spark, data_dir), fire_feed.POLL_CAP
    )


def fire_feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and first five lines of each fire snapshot."""
    return feed_health.preview_snapshots(
        load_table(spark, data_dir, "fire_detections")
    ).select(
        "poll_id",
        "line_no",
        "fetched_count",
        "latitude",
        "longitude",
        "bright_ti4",
        "acq_date",
        "acq_time",
        "confidence",
    )


def feed_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coverage gaps that need a backfill because a poller returned no data for too long."""
    quakes = load_table(spark, data_dir, "quake_polls")
    fires = load_table(spark, data_dir, "fire_polls")
    fires = fires.withColumn("poller", F.concat_ws("/", *fire_feed.POLLER_COLUMNS))
    quakes, fires = (
        polls.withColumns(
            {"hazard": F.lit(name), "look_back": F.lit(feed.LOOK_BACK).cast("long")}
        )
        for name, polls, feed in (
            (QUAKE.name, quakes, quake_feed),
            (FIRE.name, fires, fire_feed),
        )
    )
    return feed_health.find_coverage_gaps(
        quakes.unionByName(fires, allowMissingColumns=True)
    )


def _load_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return fire_feed.from_stored_detections(
        load_table(spark, data_dir, "fire_detections")
    )
