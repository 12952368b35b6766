"""Tables maintained incrementally from a stream. Late rows always update the affected results.

Each table is a streaming aggregation in ``update`` mode, so rows are pre-aggregated before the
shuffle, the state holds one entry per result row, and each batch writes only the changed rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberquake.analytics.delivery import get_latest_messages
from emberquake.analytics.geocoding import Geocoder
from emberquake.analytics.recent import filter_complete_quakes
from emberquake.analytics.views import TOP_COUNT
from emberquake.functions.evaluation import evaluate_once
from emberquake.functions.geo import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    grid_cell,
    has_valid_coordinates,
)
from emberquake.functions.numbers import is_finite
from emberquake.functions.text import extract_region
from emberquake.functions.times import acquisition_time, floor_minute, time_slot
from emberquake.hazards import FIRE, QUAKE, is_fire_alert, is_quake_alert
from emberquake.operators.joins import lookup_join
from emberquake.operators.ranking import top_k_per_group
from emberquake.sources.batches import KeyedTable
from emberquake.sources.messages import decode_messages
from emberquake.streaming.runner import StreamJob, batch_sink

SWARM_GAP = timedelta(hours=6)
SWARM_MIN_QUAKES = 3

# Totals are partitioned by day modulo _DAY_BUCKETS, or by tiles of _TILE_CELLS cells per side.
_DAY_BUCKETS = 1024
_TILE_CELLS = 45


@dataclass(frozen=True)
class LiveTable(StreamJob):
    """A job that keeps a table up to date. ``read`` returns the current snapshot."""

    read: Callable[[], DataFrame]


def live_table(aggregates: DataFrame, keys: Sequence[str], folder: str) -> LiveTable:
    """Upsert the changed rows of a streaming aggregation into ``<folder>/table``."""
    table = KeyedTable(
        aggregates.sparkSession, f"{folder}/table", aggregates.schema, keys
    )
    return LiveTable(
        folder, {"table": batch_sink(aggregates, table.upsert, "update")}, table.read
    )


def derived_table(
    aggregates: DataFrame,
    group_keys: Sequence[str],
    member_key: str,
    partition: Column,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
) -> LiveTable:
    """Maintain a table derived from each group of a streaming aggregation.

    The aggregation is keyed by ``group_keys`` and ``member_key``. Each batch recomputes only the
    changed groups and replaces all of their rows. The totals are partitioned by ``partition``, a
    bounded integer derived from the group keys, so a batch reads only the affected partitions.
    """
    spark = aggregates.sparkSession
    totals = KeyedTable(
        spark,
        f"{folder}/totals",
        aggregates.schema,
        [*group_keys, member_key],
        part=partition,
    )
    table = KeyedTable(
        spark, f"{folder}/table", transform(totals.read()).schema, group_keys
    )

    def refresh_groups(changes: DataFrame, batch_id: int) -> None:
        changed_groups = totals.upsert(changes, batch_id).select(*group_keys).distinct()
        group_rows = lookup_join(
            totals.read(near=changed_groups), changed_groups, group_keys, "left_semi"
        )
        table.upsert(transform(group_rows), batch_id)

    return LiveTable(
        folder, {"table": batch_sink(aggregates, refresh_groups, "update")}, table.read
    )


def quake_timeline(quakes: DataFrame, folder: str) -> LiveTable:
    """Count complete quakes and their alerts per minute."""
    counts = (
        filter_complete_quakes(quakes.dropna(subset="event_time"))
        .groupBy(floor_minute("event_time").alias("minute_start"))
        .agg(
            F.count("*").alias("quake_count"),
            F.count_if(is_quake_alert()).alias("alert_count"),
        )
    )
    return live_table(counts, ["minute_start"], folder)


def region_magnitudes(quakes: DataFrame, folder: str) -> LiveTable:
    """Compute count, mean and max magnitude per region in one-hour windows sliding by 15 minutes."""
    window_stats = (
        quakes.filter(is_finite("magnitude"))
        .withColumn("region", extract_region())
        .select("region", "magnitude", F.window("event_time", "1 hour", "15 minutes"))
        .groupBy("region", F.col("window.start").alias("window_start"))
        .agg(
            F.count("*").alias("quake_count"),
            F.round(F.avg("magnitude"), 9).alias("mean_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
        )
    )
    return live_table(window_stats, ["region", "window_start"], folder)


def top_regions_daily(quakes: DataFrame, folder: str) -> LiveTable:
    """Rank each day's top ten regions by quake count, breaking ties by name."""
    counts = (
        filter_complete_quakes(quakes.dropna(subset="event_time"))
        .groupBy(
            F.to_date("event_time").alias("event_date"),
            extract_region().alias("region"),
        )
        .agg(F.count("*").alias("quake_count"))
    )

    def rank_regions(daily_counts: DataFrame) -> DataFrame:
        ranked = top_k_per_group(
            daily_counts, ["event_date"], [F.desc("quake_count"), "region"], TOP_COUNT
        )
        return ranked.select("event_date", "rank_no", "region", "quake_count")

    day_bucket = F.pmod(F.unix_date("event_date"), F.lit(_DAY_BUCKETS))
    return derived_table(
        counts, ["event_date"], "region", day_bucket, rank_regions, folder
    )


def fire_countries_hourly(
    fires: DataFrame, folder: str, geocoder: Geocoder
) -> LiveTable:
    """Count detections and alerts per country and acquisition hour."""
    hour = F.date_trunc("hour", acquisition_time())
    valid_fires = (
        fires.filter(is_finite("latitude") & is_finite("longitude"))
        .select(
            *COORDINATE_COLUMNS, "confidence", evaluate_once(hour).alias("hour_start")
        )
        .dropna(subset="hour_start")
    )
    counts = (
        geocoder.with_country(valid_fires)
        .groupBy("country", "hour_start")
        .agg(
            F.count("*").alias("fire_count"),
            F.count_if(is_fire_alert()).alias("alert_count"),
        )
    )
    return live_table(counts, ["country", "hour_start"], folder)


def current_quakes(messages: DataFrame, folder: str) -> LiveTable:
    """Maintain the latest well-formed record for each key of the quake topic.

    Deleted keys remain in the state and the stored table as tombstones marked ``deleted``, so a
    late-arriving older message cannot restore them.
    """
    fields = ["msg_offset", "place", "magnitude", "depth", "status", "event_time"]
    is_tombstone = F.col("msg_value").isNull()
    versions = (
        decode_messages(messages, QUAKE)
        .filter(is_tombstone | F.col("well_formed"))
        .select("msg_key", "msg_partition", *fields, is_tombstone.alias("deleted"))
    )
    table = live_table(get_latest_messages(versions), ["msg_key"], folder)

    def read_active() -> DataFrame:
        active = table.read().filter(~F.col("deleted"))
        return active.select(F.col("msg_key").cast("string"), *fields)

    return replace(table, read=read_active)


def quake_swarms(quakes: DataFrame, folder: str) -> LiveTable:
    """Find sessions of at least three quakes in a one-degree cell with gaps of at most six hours.

    A session cannot split within a time slot as long as the maximum gap, so the state holds one
    aggregate per slot and sessions are built by merging slots.
    """
    slots = (
        quakes.filter(
            is_finite("magnitude")
            & has_valid_coordinates()
            & F.col("event_time").isNotNull()
        )
        .groupBy(*grid_cell(1), time_slot("event_time", SWARM_GAP).alias("slot"))
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count("*").alias("quake_count"),
            F.max("magnitude").alias("max_magnitude"),
        )
    )
    tile = F.floor(F.col("cell_lat") / _TILE_CELLS) * 100 + F.floor(
        F.col("cell_lon") / _TILE_CELLS
    )
    return derived_table(
        slots, CELL_COLUMNS, "slot", tile, _merge_slots_into_swarms, folder
    )


def _merge_slots_into_swarms(slots: DataFrame) -> DataFrame:
    cell_window = Window.partitionBy(*CELL_COLUMNS).orderBy("slot")
    exceeds_gap = F.col("first_event") > F.lag("last_event").over(cell_window) + F.lit(
        SWARM_GAP
    )
    return (
        slots.withColumn("run", F.count_if(exceeds_gap).over(cell_window))
        .groupBy(*CELL_COLUMNS, "run")
        .agg(
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
            F.sum("quake_count").alias("quake_count"),
            F.max("max_magnitude").alias("max_magnitude"),
        )
        .filter(F.col("quake_count") >= SWARM_MIN_QUAKES)
        .drop("run")
    )


def compound_alerts(quakes: DataFrame, fires: DataFrame, folder: str) -> LiveTable:
    """Find five-degree cells with both quake and fire alerts on the same day.

    Using a union instead of a join avoids row fan-out and lets either stream run ahead.
    """
    counts = (
        QUAKE.alerts(quakes.filter(is_finite("magnitude")))
        .select(*COORDINATE_COLUMNS, "event_time", "magnitude")
        .unionByName(
            FIRE.alerts(fires).select(*COORDINATE_COLUMNS, "event_time"),
            allowMissingColumns=True,
        )
        .filter(has_valid_coordinates() & F.col("event_time").isNotNull())
        .groupBy(*grid_cell(5), F.to_date("event_time").alias("event_date"))
        .agg(
            F.count("magnitude").alias("quake_alerts"),
            F.count_if(F.col("magnitude").isNull()).alias("fire_alerts"),
            F.max("magnitude").alias("max_magnitude"),
        )
    )
    compound_counts = counts.filter(
        (F.col("quake_alerts") > 0) & (F.col("fire_alerts") > 0)
    )
    return live_table(compound_counts, [*CELL_COLUMNS, "event_date"], folder)
