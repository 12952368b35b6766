"""String expressions for regions, message keys and other derived fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberquake.functions.numbers import nan_to_null, format_decimal

UNKNOWN = "Unknown"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def extract_region(place_col: str = "place") -> Column:
    """Extract the trimmed text after a place's last comma, or ``Unknown`` if it has no comma."""
    region = F.btrim(F.substring_index(place_col, ",", -1), F.lit(WHITE_SPACE))
    return F.when(F.col(place_col).contains(","), region).otherwise(UNKNOWN)


def format_flag(flag: Column) -> Column:
    """Format the tsunami flag as topic consumers expect it: ``0``, ``1`` or ``None``."""
    return F.coalesce(flag.cast("string"), F.lit("None"))


def format_coordinate(coordinate: Column | str) -> Column:
    """Format a coordinate as a plain decimal, or ``nan`` if it is missing."""
    return F.coalesce(format_decimal(nan_to_null(coordinate)), F.lit("nan"))


def format_unpadded_time(time_col: str = "acq_time") -> Column:
    """Format an HHMM time without leading zeros, e.g. 01:30 as ``130``."""
    return F.col(time_col).try_cast("int").cast("string")


def format_location() -> Column:
    """Format a detection's location as ``latitude,longitude``."""
    return F.concat_ws(
        ",", format_coordinate("latitude"), format_coordinate("longitude")
    )


def fire_key() -> Column:
    """Build the satellite-independent detection key ``date_time_latitude_longitude``."""
    coordinates = format_coordinate("latitude"), format_coordinate("longitude")
    return F.concat_ws("_", "acq_date", format_unpadded_time(), *coordinates)


def first_rejection_reason(**checks: Column) -> Column:
    """Return the name of the first check whose condition is true, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in checks.items())
    )
