"""Poll the live feeds on a trigger and store every response, including failures."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberquake.hazards import FIRE, Hazard
from emberquake.sources.batches import BatchLog
from emberquake.sources.http import Transport, fetch, fire_requests, quake_requests
from emberquake.streaming.runner import StreamJob, batch_sink


def poll_feed(
    pollers: DataFrame,
    folder: str,
    hazard: Hazard,
    transport: Transport,
    every: str | None = None,
) -> BatchLog:
    """Send one request per poller on each trigger and append the polls to ``<folder>/polls``.

    A quake poller is a row with a name in ``poller``; a fire poller has ``product`` and ``area``.
    Without ``every`` the feed is polled once. Typical intervals are 20 seconds for quakes and
    10 minutes for fires.
    """
    spark = pollers.sparkSession
    poll_log = BatchLog(spark, f"{folder}/polls")
    build_requests = fire_requests if hazard is FIRE else quake_requests
    batch_ids = count(poll_log.next_id())

    def poll_once(*_args: object) -> None:
        batch_id = next(batch_ids)
        pending_polls = pollers.select(
            F.xxhash64(F.lit(batch_id), *pollers.columns).alias("poll_id"),
            F.current_timestamp().alias("polled_at"),
            "*",
        )
        poll_log.append(fetch(build_requests(pending_polls), transport), batch_id)

    if every:
        trigger_stream = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        StreamJob(folder, {"clock": batch_sink(trigger_stream, poll_once)}).run(every)
    else:
        poll_once()
    return poll_log
