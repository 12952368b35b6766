"""Parse JSON objects strictly, distinguishing malformed JSON from field type mismatches."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from emberquake.functions.evaluation import evaluate_once

# Randomize these field names so that input text cannot spoof part of the envelope below.
_SENTINEL = f"seal{secrets.token_hex(8)}"
_CORRUPT_RECORD_COLUMN = f"{_SENTINEL}_error"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_objects(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse ``text`` as JSON and add the columns ``record``, ``well_formed`` and ``mistyped``.

    ``well_formed`` is true if the text is exactly one JSON object; otherwise ``record`` is null.
    ``mistyped`` is true if a field does not match the schema; only that field is set to null.
    """
    # ``from_json`` ignores trailing content after the first value. Inside an envelope, trailing
    # content either causes a syntax error or displaces the sentinel that must follow the text.
    sentinel_json = f'{{"{_SENTINEL}":true}}'
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}")
    )
    item_schema = StructType(list(schema)).add(_SENTINEL, "boolean")
    envelope_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(item_schema))
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    items = F.col("_parsed")[_SENTINEL]
    is_corrupt = F.col("_parsed")[_CORRUPT_RECORD_COLUMN].isNotNull()
    is_envelope_valid = (
        (F.size(items) == 2) & F.get(items, 0).isNotNull() & F.get(items, 1)[_SENTINEL]
    )

    # Only corrupt records are reparsed, this time with a schema that accepts any value.
    untyped = F.from_json(
        envelope,
        f"{_SENTINEL} ARRAY<STRING>, {_CORRUPT_RECORD_COLUMN} STRING",
        _STRICT_JSON_OPTIONS,
    )
    is_object = text.rlike(r"^\s*\{") & (F.get(untyped[_SENTINEL], 1) == sentinel_json)
    well_formed = F.when(is_corrupt, is_object).otherwise(is_envelope_valid)
    return (
        df.withColumn(
            "_parsed",
            evaluate_once(F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)),
        )
        .withColumn("well_formed", evaluate_once(F.coalesce(well_formed, F.lit(False))))
        .withColumn("mistyped", F.col("well_formed") & is_corrupt)
        .withColumn("record", F.when(F.col("well_formed"), F.get(items, 0)))
        .drop("_parsed")
    )


def json_type(value: Column) -> Column:
    """Classify a VARIANT value as ``null``, ``integer``, ``number``, ``string`` or ``other``."""
    variant_type = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BIGINT", "integer")
        .when(variant_type == "VOID", "null")
        .when(variant_type.rlike("^(DECIMAL|DOUBLE)"), "number")
        .otherwise("other")
    )
