"""Predicates and conversions for doubles that may be null, NaN or stored as strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a plain cast, which also accepts Java literals such as "1d" and "0x1p3".
_NUMBER_PATTERN = (
    r"^\s*[+-]?((\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|(?i:inf(inity)?))\s*\z"
)


def is_finite(col_name: str) -> Column:
    """Return true for finite values. Spark sorts NaN above infinity, so NaN is excluded too."""
    return (F.col(col_name) > -math.inf) & (F.col(col_name) < math.inf)


def is_number(col_name: str) -> Column:
    """Return true unless the value is null or NaN. The result is never null."""
    return F.col(col_name).isNotNull() & ~F.isnan(col_name)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def to_number(text: Column) -> Column:
    """Parse a string as a double, returning null for non-numeric, empty or NaN input."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def format_decimal(value: Column) -> Column:
    """Format a double as its shortest decimal without an exponent, e.g. ``12.0`` or ``-0.0005``.

    Negative zero is normalized to ``0.0``, so equal numbers always produce the same string.
    """
    text = (value + 0.0).cast("string")
    digits = F.btrim(F.translate(F.substring_index(text, "E", 1), "-.", ""), F.lit("0"))
    decimal_pos = F.substring_index(text, "E", -1).try_cast("int") + 1
    small_decimal = F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits)
    fraction = F.coalesce(
        F.nullif(F.substr(digits, decimal_pos + 1), F.lit("")), F.lit("0")
    )
    large_decimal = F.concat(F.rpad(digits, decimal_pos, "0"), F.lit("."), fraction)
    sign = F.when(value < 0, "-").otherwise("")
    fixed_point = F.concat(
        sign, F.when(decimal_pos <= 0, small_decimal).otherwise(large_decimal)
    )
    return F.when(text.contains("E"), fixed_point).otherwise(text)
