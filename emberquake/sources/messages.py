"""Serialize and deserialize hazard records as keyed UTF-8 JSON messages."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from emberquake.functions.evaluation import evaluate_once
from emberquake.functions.numbers import is_finite, is_number
from emberquake.functions.text import first_rejection_reason
from emberquake.hazards import Hazard
from emberquake.sources.json_objects import json_type, parse_objects


def encode_messages(
    records: DataFrame, hazard: Hazard, key_col: str, headers: Sequence[str] = ()
) -> DataFrame:
    """Encode each record as ``msg_key``, ``msg_value`` and a map of the ``headers`` columns.

    Null fields are included. NaN and infinity become null because JSON cannot represent them.
    """
    fields = [
        (
            F.when(is_finite(name), F.col(name))
            if dtype == DoubleType()
            else F.col(name)
        ).alias(hazard.json_name(name))
        for name, dtype in hazard.fields.items()
    ]
    entries = [
        expr for name in headers for expr in (F.lit(name), F.col(name).cast("string"))
    ]
    return records.select(
        F.col(key_col).cast("binary").alias("msg_key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
        F.create_map(*entries).cast("map<string, string>").alias("headers"),
    )


def decode_messages(messages: DataFrame, hazard: Hazard) -> DataFrame:
    """Decode messages from the hazard's topic, adding the record fields and ``event_time``.

    Invalid messages are kept. If the value is not a single JSON object, all fields are null and
    ``well_formed`` is false. A non-numeric value in a numeric field becomes null and sets
    ``mistyped``. Integer fields accept whole numbers in any notation; other numbers become null.
    """
    text = F.col("msg_value").cast("string")
    parsed = parse_objects(
        messages.filter(F.col("topic") == hazard.topic), text, hazard.message_schema
    )
    fields = {name: F.col("record")[hazard.json_name(name)] for name in hazard.fields}
    numeric_cols = [
        name for name, dtype in hazard.fields.items() if dtype != StringType()
    ]

    # Spark rejects 1.0 as an integer but parses the strings "NaN" and "Infinity" as numbers.
    # Reparse the few ambiguous messages, preserving the JSON types of their numeric fields.
    max_abs = F.greatest(*(F.abs(fields[name].cast("double")) for name in numeric_cols))
    needs_reparse = F.col("mistyped") | (max_abs >= math.inf)
    reparsed = F.when(
        needs_reparse,
        _json_numbers(text, [hazard.json_name(name) for name in numeric_cols]),
    )
    numbers = F.col("numbers")
    for i, name in enumerate(numeric_cols):
        if hazard.fields[name] == LongType():
            long_value = F.when(numbers[i] % 1 == 0, numbers[i]).try_cast("long")
            fields[name] = F.coalesce(fields[name], long_value)
        else:
            fields[name] = F.when(
                numbers.isNull() | numbers[i].isNotNull(), fields[name]
            )
    mistyped = (
        numbers.isNotNull() & sum(numbers[i] for i in range(len(numeric_cols))).isNull()
    )
    return (
        parsed.withColumn("numbers", evaluate_once(reparsed))
        .withColumns({**fields, "mistyped": mistyped})
        .drop("record", "numbers")
        .withColumn("event_time", evaluate_once(hazard.event_time()))
    )


def _json_numbers(text: Column, names: Sequence[str]) -> Column:
    """Extract the named fields as an array of doubles: NaN if missing, null if non-numeric."""

    def to_double(value: Column) -> Column:
        is_numeric_or_null = ~json_type(value).isin("string", "other")
        return F.when(
            is_numeric_or_null, F.coalesce(value.try_cast("double"), F.lit(math.nan))
        )

    record = F.from_json(text, ", ".join(f"{name} VARIANT" for name in names))
    values = F.transform(
        F.array(record), lambda row: F.array(*(row[name] for name in names))
    )
    return F.transform(values[0], to_double)


def decode_events(messages: DataFrame, hazard: Hazard) -> DataFrame:
    """Decode each message in the hazard's topic to an archive row, in batch or streaming mode."""
    return decode_messages(messages, hazard).select(*hazard.archive_schema.names)


def check_messages(messages: DataFrame, hazard: Hazard) -> DataFrame:
    """Validate the hazard's messages, adding a ``reason`` to those unusable as archive rows.

    A null value is a tombstone for its key, not an error.
    """
    reason = first_rejection_reason(
        malformed=~F.col("well_formed"),
        mistyped=F.col("mistyped"),
        no_coordinates=~(is_number("latitude") & is_number("longitude")),
        no_event_time=F.col("event_time").isNull(),
    )
    return decode_messages(messages, hazard).select(
        *messages.columns,
        F.when(F.col("msg_value").isNotNull(), reason).alias("reason"),
    )
