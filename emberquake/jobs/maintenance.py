"""Convert, backfill, merge and deduplicate the archives. Merges and conversions are idempotent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberquake.analytics.recent import filter_fires_with_coordinates
from emberquake.analytics.wildfires import DETECTION_KEY_COLUMNS
from emberquake.functions.evaluation import evaluate_once
from emberquake.functions.geo import COORDINATE_COLUMNS
from emberquake.functions.numbers import is_number, nan_to_null
from emberquake.functions.times import acquisition_time, epoch_ms_to_time
from emberquake.hazards import FIRE, HAZARDS, QUAKE, Hazard
from emberquake.jobs.quarantine import ValidationResult
from emberquake.operators.joins import union_all, anti_join
from emberquake.operators.keys import first_per_key, last_per_key
from emberquake.session import run_concurrently
from emberquake.sources.archive import read_rows
from emberquake.sources.batches import BatchLog, KeyedTable
from emberquake.sources.fire_feed import normalize_fires
from emberquake.sources.messages import decode_messages
from emberquake.sources.polls import FEED_ORDER
from emberquake.sources.quake_feed import normalize_quakes
from emberquake.sources.tables import write_table
from emberquake.streaming.runner import StreamJob, table_sink

_VERSION_ORDER_COLUMNS = ("event_time", "magnitude", "depth", "status")


def build_archive_conversion_job(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    hazards: Sequence[Hazard] = HAZARDS,
) -> StreamJob:
    """Build a job that incrementally loads CSV files into Parquet tables partitioned by event date.

    The file source tracks processed files, and the file sink commits each run atomically.
    Malformed lines are written to the ``rejected=true`` partition in the same pass.
    """
    partition_cols = {
        "rejected": F.col("rejected_line").isNotNull(),
        "event_date": F.to_date("event_time"),
    }
    sinks = {}
    for hazard in hazards:
        df = read_rows(spark, hazard, archive_dir, streaming=True)
        # Rebalance to write few files for small date partitions and split large ones across tasks.
        df = df.withColumns(partition_cols).hint("rebalance", *partition_cols)
        sinks[hazard.name] = table_sink(df, f"{output_dir}/{hazard.name}").partitionBy(
            *partition_cols
        )
    return StreamJob(output_dir, sinks)


def read_converted(
    spark: SparkSession, hazard: Hazard, tables_dir: str
) -> ValidationResult:
    """Read the converted rows and rejected lines. Filtering on ``event_date`` prunes partitions."""
    schema = hazard.archive_schema.add("source_file", "string").add(
        "rejected_line", "string"
    )
    schema = schema.add("rejected", "boolean").add("event_date", "date")
    df = spark.read.schema(schema).parquet(f"{tables_dir}/{hazard.name}")
    return ValidationResult(
        passed=df.filter(~F.col("rejected")).drop("rejected", "rejected_line"),
        quarantined=df.filter("rejected").select("source_file", "rejected_line"),
    )


def conversion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count converted rows, rows with coordinates and source files per hazard and event date."""
    has_coordinates = is_number("latitude") & is_number("longitude")
    return union_all(
        read_converted(spark, hazard, tables_dir)
        .passed.groupBy(F.lit(hazard.name).alias("hazard"), "event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(has_coordinates).alias("located_count"),
            F.count_distinct("source_file").alias("file_count"),
        )
        for hazard in HAZARDS
    )


def backfill_quakes(archive: BatchLog, messages: DataFrame) -> DataFrame:
    """Append the earliest message for each quake missing from the archive and return those rows."""
    order_by = ["sent_at", "msg_partition", "msg_offset"]
    decoded = decode_messages(messages, QUAKE).select(
        *QUAKE.archive_schema.names, *order_by
    )
    deduplicated = first_per_key(decoded.dropna(subset="id"), ["id"], order_by)
    missing = anti_join(
        deduplicated, archive.read("id STRING"), ["id"], unique=True
    ).checkpoint()
    archive.append(missing.select(*QUAKE.archive_schema.names))
    return missing


def backfill_fires(archive: BatchLog, detections: DataFrame) -> DataFrame:
    """Append the first record of each detection missing from the archive and return those rows."""
    key_cols = ["acquired_at", *COORDINATE_COLUMNS]
    valid_detections = filter_fires_with_coordinates(detections).dropna(
        subset="acquired_at"
    )
    deduplicated = first_per_key(valid_detections, key_cols, FEED_ORDER).checkpoint()
    # A backfill spans days while the archive spans years, so filter by date to enable data skipping.
    date_range = deduplicated.agg(F.min("acq_date"), F.max("acq_date")).first()
    archived = archive.read(FIRE.archive_schema).filter(
        F.col("acq_date").between(*date_range)
    )
    archived = archived.withColumn("acquired_at", evaluate_once(acquisition_time()))
    missing = normalize_fires(anti_join(deduplicated, archived, key_cols, unique=True))
    return archive.append(
        missing.select(*FIRE.fields, FIRE.event_time().alias("event_time"))
    )


def get_current_versions(archive: DataFrame) -> DataFrame:
    """Return the last archived row per quake id, ordered by time, magnitude, depth and status."""
    numeric_cols = {name: nan_to_null(name) for name in ("magnitude", "depth")}
    quakes = (
        archive.dropna(subset="id")
        .select("id", *_VERSION_ORDER_COLUMNS)
        .withColumns(numeric_cols)
    )
    return last_per_key(quakes, ["id"], _VERSION_ORDER_COLUMNS)


def merge_revisions(table: KeyedTable, features: DataFrame) -> DataFrame:
    """Upsert each quake's latest valid version and return the table with an ``outcome`` per id."""
    event_time = epoch_ms_to_time(F.col("time_ms"))
    versions = normalize_quakes(features).withColumn("event_time", event_time)
    latest = last_per_key(
        versions.select("id", *_VERSION_ORDER_COLUMNS, *FEED_ORDER), ["id"], FEED_ORDER
    )
    existing = table.read().select(
        "id", F.struct(*_VERSION_ORDER_COLUMNS).alias("stored")
    )
    outcome = F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
    changes = (
        latest.join(existing, "id", "left")
        .filter(~F.struct(*_VERSION_ORDER_COLUMNS).eqNullSafe(F.col("stored")))
        .select("id", *_VERSION_ORDER_COLUMNS, outcome.alias("outcome"))
        .checkpoint()
    )
    table.upsert(changes.drop("outcome"))
    merged = table.read().join(changes.select("id", "outcome"), "id", "left")
    return merged.fillna({"outcome": "kept"})


def deduplicate_fires(archive: DataFrame, output_dir: str) -> DataFrame:
    """Write the brightest row per detection to ``<output_dir>/detections`` and return the table.

    ``copies`` is the detection's row count before deduplication. Rows with an incomplete key
    cannot be matched and are written to ``<output_dir>/without_key``.
    """
    has_key = F.col("acq_date").isNotNull() & F.col("acq_time").isNotNull()
    has_key &= is_number("latitude") & is_number("longitude")
    sort_keys = [-F.col("brightness"), F.col("satellite"), F.col("confidence")]
    nulls_last = [
        expr for sort_key in sort_keys for expr in (sort_key.isNull(), sort_key)
    ]
    keyed_rows = archive.filter(has_key).withColumn(
        "brightness", nan_to_null("brightness")
    )
    # The hash is a deterministic tie-breaker for rows that differ only in other columns.
    order_by = [*nulls_last, F.xxhash64(*archive.columns)]
    deduplicated = first_per_key(
        keyed_rows, DETECTION_KEY_COLUMNS, order_by, F.count("*").alias("copies")
    )
    table, _ = run_concurrently(
        archive.sparkSession,
        lambda: write_table(
            deduplicated.select(*archive.columns, "copies"), f"{output_dir}/detections"
        ),
        lambda: archive.filter(~has_key).write.parquet(f"{output_dir}/without_key"),
    )
    return table
