"""Convert alerts into notifications for the nearest place, suppressing redundant ones."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberquake.analytics.geocoding import Geocoder
from emberquake.functions.geo import COORDINATE_COLUMNS
from emberquake.functions.numbers import is_finite
from emberquake.hazards import QUAKE, AlertRules, Hazard
from emberquake.operators.joins import union_all
from emberquake.operators.throttle import Throttle
from emberquake.sources.batches import BatchLog, KeyedTable
from emberquake.sources.messages import decode_messages
from emberquake.streaming.live_tables import LiveTable
from emberquake.streaming.runner import batch_sink

QUIET_PERIOD = timedelta(hours=1)

_OUTBOX_SCHEMA = """
    topic STRING, msg_partition LONG, msg_offset LONG, sent_at TIMESTAMP, place_id LONG,
    country STRING, magnitude DOUBLE, suppressed_count LONG"""
_STATE_SCHEMA = (
    "topic STRING, place_id LONG, sent_at TIMESTAMP, magnitude DOUBLE, suppressed LONG"
)
_PLACE_KEY = ["topic", "place_id"]
_MESSAGE_ORDER = ["sent_at", "msg_partition", "msg_offset"]


def notifier(
    topics: Mapping[Hazard, DataFrame],
    folder: str,
    geocoder: Geocoder,
    rules: AlertRules = AlertRules(),
    quiet_period: timedelta = QUIET_PERIOD,
) -> LiveTable:
    """Append notifications to ``<folder>/outbox``. Messages must arrive in the order they were sent.

    Per topic and place, an alert is emitted if it is the first, comes at least ``quiet_period``
    after the last emitted alert, or exceeds its magnitude. Alerts with no place are always emitted.
    """
    alerts = union_all(
        _located_alerts(topics[hazard], hazard, rules) for hazard in topics
    )
    alerts = geocoder.with_place(alerts).select(
        *_PLACE_KEY, *_MESSAGE_ORDER, "country", "magnitude"
    )
    spark = alerts.sparkSession
    columns = StructType.fromDDL(_OUTBOX_SCHEMA).names
    outbox = BatchLog(spark, f"{folder}/outbox")
    state = KeyedTable(
        spark, f"{folder}/memory", StructType.fromDDL(_STATE_SCHEMA), _PLACE_KEY
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        admitted = _decide(
            batch.dropna(subset="place_id"), state.read(), quiet_period
        ).checkpoint()
        unmatched = batch.filter("place_id IS NULL").withColumn(
            "suppressed_count", F.lit(0)
        )
        notifications = admitted.dropna(subset="msg_offset")
        outbox.append(
            notifications.select(columns).union(unmatched.select(columns)), batch_id
        )
        state_updates = admitted.filter("is_last").select(
            *_PLACE_KEY, "sent_at", "magnitude", "suppressed"
        )
        state.upsert(state_updates, batch_id)

    return LiveTable(
        folder,
        {"outbox": batch_sink(alerts, process_batch)},
        partial(outbox.read, _OUTBOX_SCHEMA),
    )


def _located_alerts(
    messages: DataFrame, hazard: Hazard, rules: AlertRules
) -> DataFrame:
    magnitude = F.col("magnitude") if hazard is QUAKE else F.lit(None).cast("double")
    coordinates = [
        F.when(is_finite(name), F.col(name)).alias(name) for name in COORDINATE_COLUMNS
    ]
    alerts = hazard.alerts(decode_messages(messages, hazard), rules)
    return alerts.select(
        "topic", *_MESSAGE_ORDER, *coordinates, magnitude.alias("magnitude")
    )


def _decide(alerts: DataFrame, state: DataFrame, quiet_period: timedelta) -> DataFrame:
    """Return the alerts to emit, plus each place's prior notification from ``state`` (null offset).

    ``suppressed`` counts the alerts suppressed after a row, and ``suppressed_count`` those before.
    """
    state = state.join(alerts.select(*_PLACE_KEY).distinct(), _PLACE_KEY)
    events = alerts.unionByName(state, allowMissingColumns=True)
    throttle = Throttle(
        keys=_PLACE_KEY,
        order=["is_new", *_MESSAGE_ORDER],
        time="sent_at",
        strength="magnitude",
        quiet=quiet_period,
    )
    admitted = throttle.admit(
        events.withColumn("is_new", F.col("msg_offset").isNotNull())
    )
    event_counts = events.groupBy(*_PLACE_KEY).count()

    place_window = Window.partitionBy(*_PLACE_KEY).orderBy("number")
    next_row_number = F.lead("number").over(place_window)
    skipped_count = F.coalesce(next_row_number - 1, F.col("count")) - F.col("number")
    suppressed = skipped_count + F.coalesce("suppressed", F.lit(0))
    return (
        admitted.join(event_counts, _PLACE_KEY)
        .withColumns({"suppressed": suppressed, "is_last": next_row_number.isNull()})
        .withColumn("suppressed_count", F.lag("suppressed", 1, 0).over(place_window))
    )
