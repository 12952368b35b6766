"""Earthquake and wildfire definitions: schemas, topics, archive folders and alert rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from emberquake.functions.times import parse_day, parse_iso

ALERT_MAGNITUDE = 3.5
ALERT_CONFIDENCE = ("nominal",)


def is_quake_alert(threshold: float = ALERT_MAGNITUDE) -> Column:
    """Return true where ``magnitude`` is strictly above the threshold; null and NaN never alert."""
    return (F.col("magnitude") > threshold) & ~F.isnan("magnitude")


def is_fire_alert(levels: Sequence[str] = ALERT_CONFIDENCE) -> Column:
    """Return true where ``confidence`` is one of ``levels`` (case- and whitespace-sensitive)."""
    return F.col("confidence").isin(*levels)


@dataclass(frozen=True)
class AlertRules:
    """Alert criteria: the quake magnitude threshold (``above``) and fire confidence ``levels``."""

    above: float = ALERT_MAGNITUDE
    levels: Sequence[str] = ALERT_CONFIDENCE


@dataclass(frozen=True, eq=False)
class Hazard:
    """Configuration for one event type, used by the shared message, archive and alert code."""

    name: str
    topic: str
    archive_folder: str
    fields: Mapping[str, DataType]
    json_names: Mapping[str, str]
    event_time: Callable[[], Column]
    alert_condition: Callable[[AlertRules], Column]

    @property
    def archive_schema(self) -> StructType:
        """The schema in archive column order: the record fields followed by ``event_time``."""
        columns = {**self.fields, "event_time": TimestampType()}
        return StructType([StructField(name, dtype) for name, dtype in columns.items()])

    @property
    def message_schema(self) -> StructType:
        """The record schema with JSON field names."""
        return StructType(
            [
                StructField(self.json_name(name), dtype)
                for name, dtype in self.fields.items()
            ]
        )

    def json_name(self, field: str) -> str:
        """Return the JSON name of a record field."""
        return self.json_names.get(field, field)

    def is_alert(self, rules: AlertRules = AlertRules()) -> Column:
        """Return true for events that trigger an alert."""
        return self.alert_condition(rules)

    def alerts(self, events: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
        """Filter to events that trigger an alert, keeping all columns."""
        return events.filter(self.is_alert(rules))


QUAKE = Hazard(
    name="quake",
    topic="earthquakes",
    archive_folder="earthquake_stream",
    fields={
        "id": StringType(),
        "place": StringType(),
        "magnitude": DoubleType(),
        "mag_type": StringType(),
        "time_ms": LongType(),
        "time_str": StringType(),
        "longitude": DoubleType(),
        "latitude": DoubleType(),
        "depth": DoubleType(),
        "tsunami": StringType(),
        "sig": DoubleType(),
        "event_type": StringType(),
        "status": StringType(),
        "gap": DoubleType(),
        "rms": DoubleType(),
    },
    json_names={"mag_type": "magType", "time_ms": "time", "event_type": "type"},
    event_time=lambda: parse_iso(F.col("time_str")),
    alert_condition=lambda rules: is_quake_alert(rules.above),
)

FIRE = Hazard(
    name="fire",
    topic="wildfires",
    archive_folder="wildfire_stream",
    fields={
        "latitude": DoubleType(),
        "longitude": DoubleType(),
        "brightness": DoubleType(),
        "scan": DoubleType(),
        "track": DoubleType(),
        "acq_date": StringType(),
        "acq_time": StringType(),
        "satellite": StringType(),
        "confidence": StringType(),
        "version": StringType(),
        "fire_type": StringType(),
        "daynight": StringType(),
        "location": StringType(),
    },
    json_names={"fire_type": "type"},
    event_time=lambda: parse_day(F.col("acq_date")),
    alert_condition=lambda rules: is_fire_alert(rules.levels),
)

HAZARDS = (QUAKE, FIRE)
