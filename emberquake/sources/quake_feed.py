"""Parse quake feed GeoJSON snapshots and flatten their features into records."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberquake.functions.numbers import nan_to_null
from emberquake.functions.text import first_rejection_reason, format_flag
from emberquake.functions.times import epoch_ms_to_iso
from emberquake.sources.json_objects import json_type, parse_objects
from emberquake.sources.polls import (
    FEED_ORDER,
    HTTP_OK,
    POLL_ORDER,
    poll_failure_reason,
)

# Each snapshot lists the quakes within this window before the poll.
LOOK_BACK = timedelta(hours=1)

# ``time`` is not parsed as a number, so missing and non-numeric values can be distinguished.
_FEATURE_SCHEMA_TEMPLATE = """STRUCT<
    id STRING,
    properties STRUCT<
        place {text}, mag DOUBLE, magType {text}, time {text}, tsunami INT, sig DOUBLE,
        type {text}, status {text}, gap DOUBLE, rms DOUBLE>,
    geometry STRUCT<coordinates ARRAY<{coordinate}>>>"""

_PROPERTIES_SCHEMA = """STRUCT<
    place STRING, mag DOUBLE, mag_type STRING, time_ms STRING, tsunami INT, sig DOUBLE,
    event_type STRING, status STRING, gap DOUBLE, rms DOUBLE>"""


def check_quake_polls(polls: DataFrame) -> DataFrame:
    """Add a failure ``reason`` to polls that returned no readable snapshot."""
    parsed = parse_objects(polls, F.col("body"), StructType().add("type", "string"))
    return parsed.select(
        *polls.columns, poll_failure_reason(F.col("well_formed")).alias("reason")
    )


def parse_quake_polls(polls: DataFrame) -> DataFrame:
    """Explode readable snapshots into one row per feature, with its position as ``seq``.

    Features are not validated: string properties hold the text of any JSON value.
    """
    return (
        _unpack(polls, strict=False)
        .filter(F.col("seq").isNotNull())
        .drop("reason", "body")
    )


def check_quake_items(polls: DataFrame) -> DataFrame:
    """Explode polls into one row per feature and validate the features for publishing.

    A poll without features produces one row with a null ``seq``. Invalid features have a
    ``reason``; failed polls have a reason and their ``body``. Non-string values in string
    properties become null, and a time that is not a JSON integer makes its feature invalid.
    """
    feature_reason = F.when(F.col("seq").isNotNull(), feature_rejection_reason())
    return _unpack(polls, strict=True).withColumn(
        "reason", F.coalesce("reason", feature_reason)
    )


def _unpack(polls: DataFrame, strict: bool) -> DataFrame:
    """Parse snapshots and explode their features.

    ``strict`` uses VARIANT to preserve JSON types, since Spark coerces any JSON value to STRING.
    """
    feature_ddl = partial(
        _FEATURE_SCHEMA_TEMPLATE.format, text="VARIANT" if strict else "STRING"
    )
    snapshot_schema = StructType.fromDDL(
        f"features ARRAY<{feature_ddl(coordinate='DOUBLE')}>"
    )
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    reason = poll_failure_reason(F.col("well_formed"))
    features = F.when(
        F.col("mistyped"),
        _parse_features_individually("body", feature_ddl(coordinate="VARIANT")),
    )
    parsed = parse_objects(polls, body, snapshot_schema).select(
        *POLL_ORDER,
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("body")).alias("body"),
        features.otherwise(F.col("record.features")).alias("features"),
    )
    properties = F.col("feature.properties")
    return parsed.select(
        "*", F.posexplode_outer("features").alias("seq", "feature")
    ).select(
        "poll_id",
        F.col("seq").cast("long"),
        "polled_at",
        "feature.id",
        (_enforce_json_types(properties) if strict else properties)
        .cast(_PROPERTIES_SCHEMA)
        .alias("properties"),
        "feature.geometry",
        "reason",
        "body",
    )


def _enforce_json_types(properties: Column) -> Column:
    """Null out mistyped string properties and prefix a non-integer time with its JSON type."""
    time = properties["time"].cast("string")
    dtype = json_type(properties["time"])
    typed = properties.withField(
        "time",
        F.when(dtype == "integer", time).otherwise(F.concat(dtype, F.lit(" "), time)),
    )
    for name in ("place", "magType", "type", "status"):
        value = properties[name]
        typed = typed.withField(
            name, F.when(json_type(value) == "string", value.cast("string"))
        )
    return typed


def _parse_features_individually(body: str, lenient_schema: str) -> Column:
    """Parse features one at a time.

    This slower fallback is needed because Spark drops a whole array if one element is mistyped.
    """

    def to_double(value: Column) -> Column:
        return F.when(
            json_type(value).isin("integer", "number"), value.try_cast("double")
        )

    def cast_coordinates(feature: Column) -> Column:
        coordinates = F.transform(feature["geometry"]["coordinates"], to_double)
        return feature.withField("geometry.coordinates", coordinates)

    raw_features = F.from_json(body, "features ARRAY<STRING>")["features"]
    return F.transform(
        F.transform(raw_features, lambda text: F.from_json(text, lenient_schema)),
        cast_coordinates,
    )


def feature_rejection_reason() -> Column:
    """Return the reason a feature cannot be published, or null if it is valid."""
    coordinates = F.col("geometry.coordinates")
    return first_rejection_reason(
        no_id=F.col("id").isNull(),
        no_properties=F.col("properties").isNull(),
        no_geometry=F.col("geometry").isNull(),
        few_coordinates=coordinates.isNull() | (F.size(coordinates) < 3),
        bad_time=~F.col("properties.time_ms").rlike(r"^-?\d+\z"),
    )


def valid_features(features: DataFrame) -> DataFrame:
    """Return the features that pass validation."""
    return features.filter(feature_rejection_reason().isNull())


def split_coordinates(coordinates: str) -> list[Column]:
    """Extract ``longitude``, ``latitude`` and ``depth`` from a GeoJSON position of any length."""
    names = ("longitude", "latitude", "depth")
    return [
        nan_to_null(F.get(coordinates, i)).alias(name) for i, name in enumerate(names)
    ]


def normalize_quakes(features: DataFrame) -> DataFrame:
    """Flatten valid features into quake records with their feed position. NaN becomes null."""
    time_ms = F.col("properties.time_ms").try_cast("long")
    return valid_features(features).select(
        *FEED_ORDER,
        "id",
        "properties.place",
        nan_to_null("properties.mag").alias("magnitude"),
        "properties.mag_type",
        time_ms.alias("time_ms"),
        epoch_ms_to_iso(time_ms).alias("time_str"),
        *split_coordinates("geometry.coordinates"),
        format_flag(F.col("properties.tsunami")).alias("tsunami"),
        nan_to_null("properties.sig").alias("sig"),
        "properties.event_type",
        "properties.status",
        nan_to_null("properties.gap").alias("gap"),
        nan_to_null("properties.rms").alias("rms"),
    )
