"""Streaming tables. Each query processes all available input and returns its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberquake.hazards import FIRE, QUAKE
from emberquake.plans.recording import load_geocoder
from emberquake.sources.messages import decode_events
from emberquake.sources.replay import Replay
from emberquake.streaming import live_tables


def stream_quakes_per_minute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the per-minute quake timeline from the topic. Late messages update past minutes."""
    replay = Replay(spark, data_dir, output)
    quakes = decode_events(replay.stream("topic_messages"), QUAKE)
    return _read_final_table(live_tables.quake_timeline(quakes, replay.folder))


def stream_region_magnitudes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each region's quake count and mean magnitude over a one-hour sliding window."""
    replay = Replay(spark, data_dir, output)
    quakes = replay.stream("quake_archive")
    return _read_final_table(live_tables.region_magnitudes(quakes, replay.folder))


def stream_top_regions_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the daily top ten regions by quake count."""
    replay = Replay(spark, data_dir, output)
    quakes = replay.stream("quake_archive")
    return _read_final_table(live_tables.top_regions_daily(quakes, replay.folder))


def stream_fire_countries_hourly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Geocode incoming fire messages and maintain hourly counts per country."""
    replay = Replay(spark, data_dir, output)
    fires = decode_events(replay.stream("topic_messages"), FIRE)
    geocoder = load_geocoder(spark, data_dir)
    return _read_final_table(
        live_tables.fire_countries_hourly(fires, replay.folder, geocoder)
    )


def stream_current_quakes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a typed table of each quake's latest version by applying upserts and deletes."""
    replay = Replay(spark, data_dir, output)
    messages = replay.stream("topic_messages")
    return _read_final_table(live_tables.current_quakes(messages, replay.folder))


def stream_quake_swarms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track swarms by sessionizing quakes per grid cell with a six-hour inactivity gap."""
    replay = Replay(spark, data_dir, output)
    return _read_final_table(
        live_tables.quake_swarms(replay.stream("quake_archive"), replay.folder)
    )


def stream_compound_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect areas with both a quake alert and a fire alert on the same day."""
    replay = Replay(spark, data_dir, output)
    quakes = replay.stream("quake_archive")
    fires = replay.stream("fire_archive")
    return _read_final_table(live_tables.compound_alerts(quakes, fires, replay.folder))


def _read_final_table(table: live_tables.LiveTable) -> DataFrame:
    table.run()
    return table.read()
