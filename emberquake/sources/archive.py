"""Read and write the CSV archives, stored as one folder of headerless part files per hazard."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType, DoubleType

from emberquake.functions.evaluation import evaluate_once
from emberquake.functions.numbers import to_number
from emberquake.hazards import HAZARDS, Hazard
from emberquake.session import batch_bytes
from emberquake.sources.folders import exists, make_folder, staged

DATA_FILE_GLOB = "part-*.csv"
_COMMIT_LOG = "_spark_metadata"

# Shared by the writer and readers so that strings and timestamps round-trip exactly.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable, so keep them small.
ROWS_PER_FILE = 1_000_000

# Matches quoted text with backslash escapes. An unclosed quote extends to the end of the line.
_QUOTED_FIELD_PATTERN = r'(?s)"(?:[^"\\]++|\\.?)*+"?'


def archive_writer(events: DataFrame, hazard: Hazard, root: str) -> DataStreamWriter:
    """Build a sink that appends each event exactly once to the hazard's archive under ``root``."""
    return (
        events.select(*hazard.archive_schema.names)
        .writeStream.format("csv")
        .options(
            path=archive_path(hazard, root),
            maxRecordsPerFile=ROWS_PER_FILE,
            **CSV_OPTIONS,
        )
    )


def archive_path(hazard: Hazard, root: str) -> str:
    """Return the path of the hazard's archive folder."""
    return f"{root}/{hazard.archive_folder}"


def read_archive(spark: SparkSession, hazard: Hazard, root: str) -> DataFrame:
    """Read the committed rows written by :func:`archive_writer`. Empty strings become null."""
    if not exists(spark, archive_path(hazard, root)):
        return spark.createDataFrame([], hazard.archive_schema)
    reader = spark.read.schema(hazard.archive_schema).options(
        multiLine=True, **CSV_OPTIONS
    )
    return reader.csv(archive_path(hazard, root))


def read_rows(
    spark: SparkSession, hazard: Hazard, root: str, streaming: bool = False
) -> DataFrame:
    """Read typed rows, with their ``source_file``, from an archive that may be corrupt.

    Folders with a commit log are read as multiline CSV, so fields may contain line breaks, and
    uncommitted files are skipped. Other folders are read line by line, so an unclosed quote affects
    only its own line. In that mode, a line with the wrong field count yields null fields and is
    preserved in ``rejected_line``.

    Non-data files are skipped. Empty fields, NaN and unparseable numbers become null. The event
    time is recomputed because the stored value depends on the writer's time zone.
    """
    folder = make_folder(spark, archive_path(hazard, root))
    raw_schema = ", ".join(f"{name} STRING" for name in hazard.archive_schema.names)
    reader = (spark.readStream if streaming else spark.read).options(
        pathGlobFilter=DATA_FILE_GLOB,
        maxBytesPerTrigger=batch_bytes(spark),
        **CSV_OPTIONS,
    )
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    source_file = F.concat(F.lit(f"{hazard.archive_folder}/"), file_name).alias(
        "source_file"
    )
    if exists(spark, f"{folder}/{_COMMIT_LOG}"):
        records = reader.schema(raw_schema).csv(folder, multiLine=True)
        null_line = F.lit(None).cast("string").alias("line")
        rows = records.select(source_file, F.struct("*").alias("cells"), null_line)
    else:
        lines = reader.text(folder).select(source_file, F.col("value").alias("line"))
        field_count_matches = field_count("line") == len(hazard.archive_schema)
        parsed = evaluate_once(
            F.when(field_count_matches, F.from_csv("line", raw_schema, CSV_OPTIONS))
        )
        rows = lines.filter(F.col("line") != "").withColumn("cells", parsed)

    raw_fields = F.col("cells")
    typed_fields = {
        name: _cast_field(raw_fields[name], dtype)
        for name, dtype in hazard.fields.items()
    }
    return rows.withColumns(typed_fields).select(
        *hazard.fields,
        evaluate_once(hazard.event_time()).alias("event_time"),
        "source_file",
        F.when(raw_fields.isNull(), F.col("line")).alias("rejected_line"),
    )


def field_count(line: Column | str) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quotes."""
    return F.size(F.split(F.regexp_replace(line, _QUOTED_FIELD_PATTERN, ""), ","))


def _cast_field(text: Column, dtype: DataType) -> Column:
    return (
        to_number(text)
        if dtype == DoubleType()
        else F.nullif(text, F.lit("")).try_cast(dtype)
    )


def expected_field_count(hazards: Sequence[Hazard] = HAZARDS) -> Column:
    """Return the expected field count for ``file_path``, or null if not a hazard data file."""
    return F.coalesce(
        *(
            F.when(
                F.col("file_path").rlike(
                    rf"^{hazard.archive_folder}/part-[^/]*\.csv\z"
                ),
                len(hazard.archive_schema),
            )
            for hazard in hazards
        )
    )


def restore_archives(
    files: DataFrame, root: str, hazards: Sequence[Hazard] = HAZARDS
) -> None:
    """Restore data files from (``file_path``, ``file_text``) rows into new archive folders.

    Executors write to a staging folder, which is published as ``root`` once all files are complete.
    """
    spark = files.sparkSession
    with staged(spark, root) as staging_folder:
        # Convert Hadoop's local and S3 URI schemes to the forms that Arrow expects.
        uri = (
            make_folder(spark, staging_folder)
            .removeprefix("file:")
            .replace("s3a://", "s3://")
        )
        for hazard in hazards:
            make_folder(spark, archive_path(hazard, staging_folder))

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, base_path = FileSystem.from_uri(uri)
            for batch in batches:
                for path, text in zip(
                    batch["file_path"].to_pylist(), batch["file_text"]
                ):
                    with file_system.open_output_stream(f"{base_path}/{path}") as file:
                        file.write(text.as_buffer())
                yield batch.select(["file_path"])

        data_files = files.filter(expected_field_count(hazards).isNotNull())
        data_files.mapInArrow(write_files, "file_path STRING").write.format(
            "noop"
        ).mode("append").save()
