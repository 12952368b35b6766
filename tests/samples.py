"""Factory functions for individual test rows. All data is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from tests.support import parse_utc

NOON = parse_utc("2024-01-30 12:00:00")
FIRE_POLLER = {"product": "P", "area": "world"}
FIRE_HEADER = "latitude,longitude,bright_ti4,acq_date,acq_time,confidence"


def time_after_noon(**duration: float) -> datetime:
    """Return noon on the last recorded day plus the given duration."""
    return NOON + timedelta(**duration)


def feature(
    quake_id: str | None, coordinates: tuple = (10.0, 20.0, 5.0), **properties
) -> dict:
    """Build a GeoJSON feature."""
    return {
        "id": quake_id,
        "properties": properties,
        "geometry": {"coordinates": coordinates},
    }


def make_quake_poll(poll_id: int, *features: dict | None, **columns) -> dict:
    """Build a successful quake feed poll, timestamped ``poll_id`` minutes after noon."""
    body = json.dumps({"features": features}, indent=1)
    poll = {
        "poll_id": poll_id,
        "polled_at": time_after_noon(minutes=poll_id),
        "poller": "one",
    }
    return poll | {"http_status": 200, "body": body} | columns


def make_fire_poll(
    poll_id: int, *lines: str, header: str = FIRE_HEADER, **columns
) -> dict:
    """Build a successful fire feed poll, timestamped ``poll_id`` minutes after noon."""
    poll = {
        "poll_id": poll_id,
        "polled_at": time_after_noon(minutes=poll_id),
    } | FIRE_POLLER
    return poll | {"http_status": 200, "body": "\n".join([header, *lines])} | columns


def make_fire_csv_lines(count: int, hhmm: int = 1130) -> list[str]:
    """Build ``count`` distinct CSV lines matching ``FIRE_HEADER``."""
    return [f"{i / 8},5.5,300.5,2024-01-30,{hhmm},nominal" for i in range(count)]


def make_quake_feature_row(
    poll_id: int, seq: int, quake_id: str | None, **properties
) -> dict:
    """Build a ``quake_features`` row, polled ``poll_id`` minutes after noon."""
    metadata = {
        "poll_id": poll_id,
        "seq": seq,
        "polled_at": time_after_noon(minutes=poll_id),
    }
    return metadata | feature(quake_id, **properties)


def make_fire_detection(poll_id: int, seq: int, **columns) -> dict:
    """Build a ``fire_detections`` row, polled ``poll_id`` minutes after noon."""
    poll = {
        "poll_id": poll_id,
        "polled_at": time_after_noon(minutes=poll_id),
    } | FIRE_POLLER
    detection = {
        "latitude": seq / 8,
        "longitude": 5.5,
        "acq_date": "2024-01-30",
        "acq_time": 1130,
    }
    return poll | {"seq": seq} | detection | columns


def make_topic_message(
    topic: str, offset: int, key: str | None, value: dict | str | None, **columns
) -> dict:
    """Build a ``topic_messages`` row, sent ``offset`` minutes after noon."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    metadata = {"topic": topic, "msg_partition": 0, "msg_offset": offset}
    return (
        metadata
        | {
            "sent_at": time_after_noon(minutes=offset),
            "msg_key": key,
            "msg_value": payload,
        }
        | columns
    )


def make_quake_message(offset: int, quake_id: str, **fields) -> dict:
    """Build a well-formed message for the quake topic."""
    record = {"id": quake_id, "magnitude": 2.0, "latitude": 20.0, "longitude": 10.0}
    record["time_str"] = NOON.isoformat()
    return make_topic_message("earthquakes", offset, quake_id, record | fields)


def make_fire_message(offset: int, **fields) -> dict:
    """Build a well-formed message for the fire topic."""
    record = {
        "latitude": 20.0,
        "longitude": 10.0,
        "acq_date": "2024-01-30",
        "acq_time": 130,
    }
    return make_topic_message("wildfires", offset, f"fire-{offset}", record | fields)


def make_quake_row(
    quake_id: str | None, magnitude: float | None = 2.0, **columns
) -> dict:
    """Build a ``quake_archive`` or ``quake_history`` row."""
    location = {
        "place": "9 km N of Orla, Westland",
        "latitude": 20.0,
        "longitude": 10.0,
        "depth": 5.0,
    }
    return (
        {"id": quake_id, "magnitude": magnitude, "event_time": NOON}
        | location
        | columns
    )


def make_fire_row(
    latitude: float | None, longitude: float | None, day: int = 30, **columns
) -> dict:
    """Build a ``fire_archive`` row for the given day in January 2024."""
    date = f"2024-01-{day:02}"
    time_columns = {"acq_date": date, "acq_time": "1300", "event_time": parse_utc(date)}
    return (
        {"latitude": latitude, "longitude": longitude, "confidence": "nominal"}
        | time_columns
        | columns
    )
