"""Schemas and I/O helpers for the recorded Parquet tables used by the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberquake.hazards import FIRE, QUAKE
from emberquake.session import configure
from emberquake.sources.folders import create_working_folder

SCHEMAS = {
    "quake_polls": """
        poll_id BIGINT, polled_at TIMESTAMP, poller STRING, http_status INT, body STRING""",
    "fire_polls": """
        poll_id BIGINT, polled_at TIMESTAMP, product STRING, area STRING, http_status INT,
        body STRING""",
    "quake_features": """
        poll_id BIGINT, seq BIGINT, polled_at TIMESTAMP, id STRING,
        properties STRUCT<
            place STRING, mag DOUBLE, mag_type STRING, time_ms STRING, tsunami INT, sig DOUBLE,
            event_type STRING, status STRING, gap DOUBLE, rms DOUBLE>,
        geometry STRUCT<coordinates ARRAY<DOUBLE>>""",
    "fire_detections": """
        poll_id BIGINT, seq BIGINT, polled_at TIMESTAMP, product STRING, area STRING,
        latitude DOUBLE, longitude DOUBLE, bright_ti4 DOUBLE, scan DOUBLE, track DOUBLE,
        acq_date STRING, acq_time INT, satellite STRING, confidence STRING, version STRING,
        fire_type STRING, daynight STRING""",
    "topic_messages": """
        topic STRING, msg_partition BIGINT, msg_offset BIGINT, sent_at TIMESTAMP, msg_key BINARY,
        msg_value BINARY""",
    "archive_files": "file_path STRING, file_text STRING",
    "quake_archive": QUAKE.archive_schema,
    "fire_archive": FIRE.archive_schema,
    "quake_history": """
        id STRING, event_time TIMESTAMP, place STRING, magnitude DOUBLE, mag_type STRING,
        longitude DOUBLE, latitude DOUBLE, depth DOUBLE, event_type STRING""",
    "places": """
        place_id BIGINT, lat DOUBLE, lon DOUBLE, cc STRING, place_name STRING, admin_name STRING""",
    "fault_lines": """
        fault_id BIGINT, fault_name STRING, slip_type STRING,
        trace ARRAY<STRUCT<lon DOUBLE, lat DOUBLE>>""",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small local relation. Unlike a list-backed DataFrame, it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions than that.

    Raw bodies compress so well that a table that is expensive to parse can fit in one input split.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path exists."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing a table to the shared folder. Use it between loop iterations.

    ``checkpoint()`` keeps Spark's size estimate, which every join multiplies. After a few
    iterations the estimate has so many digits that planning hangs. Reading a table resets it to
    the actual size.
    """
    return write_table(df, f"{create_working_folder(df.sparkSession)}/rows")
