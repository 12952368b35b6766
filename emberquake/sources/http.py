"""Fetch feed snapshots in parallel on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberquake.hazards import FIRE, QUAKE
from emberquake.sources.polls import HTTP_OK

# The public USGS and NASA FIRMS endpoints and their default request parameters.
QUAKE_FEED_URL = "https://earthquake.usgs.gov/earthquakes/feed/v1.0"
QUAKE_FEED_PATH = "summary/all_hour.geojson"
FIRE_FEED_URL = "https://firms.modaps.eosdis.nasa.gov/api/area/csv"
FIRE_PRODUCT = "VIIRS_NOAA21_NRT"
FIRE_AREA = "world"

# Takes a request row and returns the HTTP status and response body.
Transport = Callable[[Mapping[str, Any]], tuple[int, bytes | None]]

_RESPONSE_SCHEMA = pa.schema(
    {"http_status": pa.int32(), "body": pa.binary(), "error": pa.string()}
)


def quake_requests(polls: DataFrame) -> DataFrame:
    """Add ``hazard`` and ``request_path`` to scheduled quake polls."""
    return polls.withColumns(
        {"hazard": F.lit(QUAKE.name), "request_path": F.lit(QUAKE_FEED_PATH)}
    )


def fire_requests(polls: DataFrame, days: int = 1) -> DataFrame:
    """Add ``hazard`` and ``request_path`` to fire polls (``product``, ``area``, ``polled_at``)."""
    day = F.date_format("polled_at", "yyyy-MM-dd")
    path = F.concat_ws("/", "product", "area", F.lit(str(days)), day)
    return polls.withColumns({"hazard": F.lit(FIRE.name), "request_path": path})


@dataclass(frozen=True)
class HttpTransport:
    """Transport for the live feeds. The fire API key is added to the URL only inside the task."""

    fire_key: str = field(default="", repr=False)
    quake_url: str = QUAKE_FEED_URL
    fire_url: str = FIRE_FEED_URL
    timeout_seconds: float = 60

    def __call__(self, request: Mapping[str, Any]) -> tuple[int, bytes | None]:
        is_fire = request["hazard"] == "fire"
        base = f"{self.fire_url}/{self.fire_key}" if is_fire else self.quake_url
        try:
            response = urlopen(
                f"{base}/{request['request_path']}", timeout=self.timeout_seconds
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            body = response.read()
        if is_fire and self.fire_key:
            # Redact the API key, since error pages often echo the request URL.
            body = body.replace(self.fire_key.encode(), b"<key>")
        return response.status or HTTP_OK, body


def recorded_response(request: Mapping[str, Any]) -> tuple[int, bytes | None]:
    """Replay the original status and body of a recorded poll. Implements ``Transport``."""
    if request["http_status"] is None:
        raise ConnectionError
    return request["http_status"], (
        None if request["body"] is None else request["body"].encode()
    )


def fetch(requests: DataFrame, transport: Transport, concurrency: int = 8) -> DataFrame:
    """Send the requests and set ``http_status``, ``body`` and ``error`` from the responses.

    Each task has up to ``concurrency`` requests in flight and buffers only a few responses.
    A request without a response records the exception type but never its message, which could
    contain the API key.
    """
    input_fields = [
        col for col in requests.schema if col.name not in _RESPONSE_SCHEMA.names
    ]
    input_names = [col.name for col in input_fields]

    def fetch_one(request: Mapping[str, Any]) -> dict[str, Any]:
        try:
            status, body = transport(request)
        except (OSError, HTTPException, ValueError) as error:
            return {"error": type(error).__name__}
        return {"http_status": status, "body": body}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(concurrency) as pool:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(max_chunksize=4 * concurrency):
                    results = list(pool.map(fetch_one, chunk.to_pylist()))
                    response_batch = pa.RecordBatch.from_pylist(
                        results, _RESPONSE_SCHEMA
                    )
                    columns = [
                        *chunk.select(input_names).columns,
                        *response_batch.columns,
                    ]
                    yield pa.record_batch(
                        columns, names=[*input_names, *_RESPONSE_SCHEMA.names]
                    )

    schema = (
        StructType(input_fields).add("http_status", "integer").add("body", "binary")
    )
    responses = requests.mapInArrow(fetch_partition, schema.add("error", "string"))
    return responses.withColumn("body", F.col("body").cast("string"))
