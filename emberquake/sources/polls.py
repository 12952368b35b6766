"""Poll ordering and validation shared by the quake and fire feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberquake.functions.text import first_rejection_reason

HTTP_OK = 200

# Sort keys for polls and for the items of a feed.
POLL_ORDER = ("polled_at", "poll_id")
FEED_ORDER = (*POLL_ORDER, "seq")


def has_body() -> Column:
    """Check that the response body is non-empty. The result is never null."""
    return F.coalesce(F.col("body") != "", F.lit(False))


def poll_failure_reason(is_readable: Column) -> Column:
    """Return the reason a poll produced no snapshot, or null if it succeeded."""
    return first_rejection_reason(
        no_response=F.col("http_status").isNull(),
        bad_status=F.col("http_status") != HTTP_OK,
        empty_body=~has_body(),
        unreadable=~is_readable,
    )
