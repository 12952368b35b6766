"""Parse fire feed CSV snapshots, whose schema varies by product, into detections.

Each snapshot is parsed using its own header, so a single pass handles any mix of schemas.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from emberquake.functions.evaluation import evaluate_once
from emberquake.functions.geo import COORDINATE_COLUMNS
from emberquake.functions.numbers import nan_to_null, to_number
from emberquake.functions.text import (
    fire_key,
    first_rejection_reason,
    format_location,
    format_unpadded_time,
)
from emberquake.functions.times import acquisition_time, parse_day
from emberquake.hazards import FIRE
from emberquake.sources.polls import FEED_ORDER, POLL_ORDER, poll_failure_reason

# A poller requests one product for one area. Each poll publishes at most ``POLL_CAP``
# detections, none older than ``LOOK_BACK``.
POLLER_COLUMNS = ("product", "area")
POLL_CAP = 50
LOOK_BACK = timedelta(hours=2)

_FEED_FIELDS = {
    name: dtype for name, dtype in FIRE.fields.items() if name != "location"
}


def _parse_header() -> Column:
    return F.split(F.regexp_extract("body", r"^([^\n]*?)(\r?\n|\z)", 1), ",")


def _has_time_columns(header: Column) -> Column:
    return F.array_contains(header, "acq_date") & F.array_contains(header, "acq_time")


def _field_index(header: Column, field: str) -> Column:
    """Return the zero-based index of a record field in the header, or -1 if it is missing.

    Brightness uses ``bright_ti4`` whenever that column exists, even if its value is empty.
    """
    name = F.lit(FIRE.json_name(field))
    if field == "brightness":
        name = F.when(F.array_contains(header, "bright_ti4"), "bright_ti4").otherwise(
            name
        )
    return (F.array_position(header, name) - 1).cast("int")


def check_fire_polls(polls: DataFrame) -> DataFrame:
    """Add a failure ``reason`` to polls that returned no readable snapshot."""
    return polls.withColumn(
        "reason", poll_failure_reason(_has_time_columns(_parse_header()))
    )


def unpack_fire_polls(polls: DataFrame, with_totals: bool = False) -> DataFrame:
    """Explode snapshots into one row per non-empty data line.

    Each row has the poller columns, feed position, ``raw_line``, typed fields and ``acquired_at``.
    An invalid line has the ``reason`` ``field_count``, ``bad_date`` or ``bad_time``. A failed poll
    produces one row with a null ``seq``, its failure reason and its whole body as ``raw_line``.

    ``with_totals`` adds a summary row per snapshot, with a null ``seq`` and its ``line_count``.
    """
    header = F.col("header")
    is_readable = F.col("reason").isNull()
    layout = F.struct(
        F.size(header).alias("width"),
        *(_field_index(header, name).alias(name) for name in _FEED_FIELDS),
    )
    lines = F.array_remove(
        F.split(F.replace("body", F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    is_data_line = F.col("line_no") > 0
    parsed = (
        polls.withColumn("header", evaluate_once(_parse_header()))
        .withColumn(
            "reason", evaluate_once(poll_failure_reason(_has_time_columns(header)))
        )
        .withColumn("layout", evaluate_once(layout))
        .withColumn(
            "lines",
            evaluate_once(F.when(is_readable, lines).otherwise(F.array("body"))),
        )
        .withColumn("line_count", evaluate_once(F.size("lines") - 1))
        .select("*", F.posexplode("lines").alias("line_no", "raw_line"))
        .filter(is_data_line | ~is_readable | F.lit(with_totals))
        .withColumn(
            "cells", evaluate_once(F.when(is_data_line, F.split("raw_line", ",")))
        )
        .withColumns({name: _cell(name) for name in _FEED_FIELDS})
        .withColumn("acquired_at", evaluate_once(acquisition_time()))
    )
    is_time_missing = F.col("acquired_at").isNull()
    line_reason = first_rejection_reason(
        field_count=F.size("cells") != F.col("layout.width"),
        bad_date=is_time_missing & parse_day(F.col("acq_date")).isNull(),
        bad_time=is_time_missing,
    )
    return parsed.select(
        *POLLER_COLUMNS,
        *POLL_ORDER,
        F.when(is_data_line, F.col("line_no") - 1).cast("long").alias("seq"),
        *_FEED_FIELDS,
        "acquired_at",
        F.coalesce("reason", F.when(is_data_line, line_reason)).alias("reason"),
        "raw_line",
        *(
            [F.when(~is_data_line, F.col("line_count")).alias("line_count")]
            if with_totals
            else []
        ),
    )


def parse_fire_polls(polls: DataFrame) -> DataFrame:
    """Return valid and invalid lines from readable snapshots; see :func:`unpack_fire_polls`."""
    return unpack_fire_polls(polls).filter(F.col("seq").isNotNull())


def _cell(field: str) -> Column:
    text = F.get("cells", F.col("layout")[field])
    return (
        to_number(text)
        if _FEED_FIELDS[field] == DoubleType()
        else F.nullif(text, F.lit(""))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw text and rejection reason."""
    rejected = lines.filter(F.col("reason").isNotNull())
    return rejected.select(*POLLER_COLUMNS, *FEED_ORDER, "reason", "raw_line")


def good_lines(lines: DataFrame) -> DataFrame:
    """Filter unpacked rows to detections with a valid acquisition time."""
    is_valid = F.col("reason").isNull() & F.col("seq").isNotNull()
    return lines.filter(is_valid).drop("reason", "raw_line", "line_count")


def from_stored_detections(df: DataFrame) -> DataFrame:
    """Convert rows of the ``fire_detections`` table to the columns used by parsed lines."""
    detections = df.withColumnRenamed("bright_ti4", "brightness")
    return detections.withColumn("acquired_at", evaluate_once(acquisition_time()))


def is_fresh(look_back: timedelta = LOOK_BACK) -> Column:
    """Check that a detection is at most ``look_back`` old at poll time; future times pass."""
    return F.col("acquired_at") >= F.col("polled_at") - F.lit(look_back)


def detection_key() -> Column:
    """Build the deduplication key: coordinates and acquisition minute, regardless of satellite."""
    coordinates = [(nan_to_null(axis) + 0.0).alias(axis) for axis in COORDINATE_COLUMNS]
    return F.struct(*coordinates, F.unix_seconds("acquired_at").alias("second"))


def fresh_detections(
    detections: DataFrame, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Drop detections older than ``look_back`` and add the deduplication key as ``detection``."""
    return detections.filter(is_fresh(look_back)).withColumn(
        "detection", detection_key()
    )


def normalize_fires(detections: DataFrame) -> DataFrame:
    """Convert detections to fire records with unpadded ``acq_time``, ``location`` and ``msg_key``.

    NaN coordinates become null, since the key does not distinguish the two either.
    """
    coordinates = {axis: nan_to_null(axis) for axis in COORDINATE_COLUMNS}
    formatted = {
        "acq_time": format_unpadded_time(),
        "location": format_location(),
        "msg_key": fire_key(),
    }
    return detections.withColumns(coordinates | formatted)
