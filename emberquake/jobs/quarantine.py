"""Quarantine invalid records with a rejection reason and pass valid records downstream."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberquake.functions.text import first_rejection_reason
from emberquake.sources.archive import expected_field_count, field_count
from emberquake.sources.folders import scratch_folder
from emberquake.sources.tables import write_table


class ValidationResult(NamedTuple):
    """Validated rows, split into passed and quarantined DataFrames."""

    passed: DataFrame
    quarantined: DataFrame


def quarantine(validated: DataFrame, path: str) -> ValidationResult:
    """Write rows with a ``reason`` to ``outcome=quarantined`` and the rest to ``outcome=passed``.

    The input is materialized in a staging table and then split, so validation runs only once.
    A partitioned write would sort all rows in each task, which is expensive when a small file
    expands into many lines.
    """
    is_invalid = F.col("reason").isNotNull()
    with scratch_folder(validated.sparkSession) as temp_dir:
        materialized = write_table(validated, f"{temp_dir}/checked")
        return ValidationResult(
            passed=write_table(
                materialized.filter(~is_invalid), f"{path}/outcome=passed"
            ).drop("reason"),
            quarantined=write_table(
                materialized.filter(is_invalid), f"{path}/outcome=quarantined"
            ),
        )


def audit_archive_files(files: DataFrame, rejects_path: str) -> DataFrame:
    """Return each archive file's validation status and write malformed lines to ``rejects_path``."""
    text = F.when(F.col("fields").isNotNull(), F.col("file_text")).otherwise("")
    malformed_lines = F.filter(
        "lines", lambda line: field_count(line) != F.col("fields")
    )
    validated = (
        files.withColumn("fields", expected_field_count())
        .withColumn("lines", F.array_remove(F.split(text, "\n"), ""))
        .select(
            "file_path",
            "fields",
            F.size("lines").alias("line_count"),
            malformed_lines.alias("bad"),
        )
        .checkpoint()
    )
    validated.select("file_path", F.explode("bad").alias("line")).write.parquet(
        rejects_path
    )

    rejected_count = F.size("bad").cast("long")
    valid_count = F.col("line_count") - rejected_count
    status = first_rejection_reason(
        ignored=F.col("fields").isNull(),
        empty=F.col("line_count") == 0,
        clean=rejected_count == 0,
        unreadable=valid_count == 0,
        damaged=F.lit(True),
    )
    return validated.select(
        "file_path",
        status.alias("verdict"),
        valid_count.alias("good_lines"),
        rejected_count.alias("rejected_lines"),
    )
