"""Audit, convert and repair the archives, and track quake revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberquake.analytics import revisions
from emberquake.analytics.wildfires import DETECTION_KEY_COLUMNS
from emberquake.jobs import maintenance
from emberquake.jobs.quarantine import audit_archive_files
from emberquake.plans.recording import ensure_archive_folders, load_raw
from emberquake.sources.batches import BatchLog, KeyedTable
from emberquake.sources.fire_feed import from_stored_detections
from emberquake.sources.folders import create_working_folder
from emberquake.sources.tables import load_table, write_table


def archive_file_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each archive file as clean, empty, damaged, unreadable or not a data file."""
    files_df = load_table(spark, data_dir, "archive_files")
    return audit_archive_files(
        files_df, f"{output or create_working_folder(spark)}/rejected_lines"
    )


def csv_archive_to_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact small archive CSVs into tables partitioned by event date; return daily row counts."""
    output_dir = output or create_working_folder(spark)
    maintenance.build_archive_conversion_job(
        spark, ensure_archive_folders(spark, data_dir, output_dir), output_dir
    ).run()
    return maintenance.conversion_report(spark, output_dir)


def quake_archive_catch_up(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a copy of the archive with the published quakes that are missing from it."""
    archive = _create_working_copy(spark, data_dir, "quake_archive", output)
    appended_df = maintenance.backfill_quakes(
        archive, load_raw(spark, data_dir, "topic_messages")
    )
    return appended_df.select(
        "id", "place", "magnitude", "event_time", "msg_partition", "msg_offset"
    )


def fire_backfill_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a copy of the archive with every fetched detection it lacks, regardless of age."""
    archive = _create_working_copy(spark, data_dir, "fire_archive", output)
    detections_df = from_stored_detections(
        load_table(spark, data_dir, "fire_detections")
    )
    return maintenance.backfill_fires(archive, detections_df).select(
        *DETECTION_KEY_COLUMNS,
        "brightness",
        "satellite",
        "confidence",
        "location",
        "event_time",
    )


def upsert_quake_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed's latest revisions into a table of current quakes seeded from the archive."""
    archived_df = maintenance.get_current_versions(
        load_table(spark, data_dir, "quake_archive")
    )
    path = f"{output or create_working_folder(spark)}/current_quakes"
    table = KeyedTable(spark, path, archived_df.schema, ["id"])
    table.upsert(archived_df, batch_id=0)
    merged_df = maintenance.merge_revisions(
        table, load_table(spark, data_dir, "quake_features")
    )
    return merged_df.select(
        "id", "magnitude", "depth", "status", "event_time", "outcome"
    )


def dedupe_fire_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated fire archive, keeping the brightest row per detection."""
    archive_df = load_table(spark, data_dir, "fire_archive")
    deduped_df = maintenance.deduplicate_fires(
        archive_df, output or create_working_folder(spark)
    )
    return deduped_df.select(
        *DETECTION_KEY_COLUMNS, "brightness", "satellite", "confidence", "copies"
    )


def quake_revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each quake's magnitude, depth and status history with validity intervals."""
    history_df = revisions.revision_history(
        load_table(spark, data_dir, "quake_features")
    )
    return write_table(
        history_df, f"{output or create_working_folder(spark)}/revisions"
    )


def missed_quake_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missed and false alerts caused by publishing only each quake's first version."""
    return revisions.changed_alerts(load_table(spark, data_dir, "quake_features"))


def resent_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quakes archived more than once, which may have triggered duplicate alerts."""
    return revisions.resent_quakes(load_table(spark, data_dir, "quake_archive"))


def _create_working_copy(
    spark: SparkSession, data_dir: str, name: str, output: str | None
) -> BatchLog:
    working_copy = BatchLog(spark, f"{output or create_working_folder(spark)}/{name}")
    working_copy.append(load_table(spark, data_dir, name), batch_id=0)
    return working_copy
