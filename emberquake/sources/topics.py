"""Message topics backed by Kafka, or by a folder when no broker is available.

Both accept the output of :func:`~emberquake.sources.messages.encode_messages` and return rows
matching ``MESSAGE_SCHEMA``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberquake.sources.batches import BatchLog
from emberquake.sources.tables import SCHEMAS

MESSAGE_SCHEMA = SCHEMAS["topic_messages"]

# Producer batching: wait up to 100 ms to fill 32 KiB.
PRODUCER_OPTIONS = {"kafka.linger.ms": "100", "kafka.batch.size": "32768"}

# Limit the number of messages per micro-batch when processing a backlog.
CONSUMER_OPTIONS = {"maxOffsetsPerTrigger": "10000000"}

# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


class Topic(Protocol):
    """A keyed message log."""

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Append the messages of one micro-batch."""

    def read_stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires the ``spark-sql-kafka-0-10`` package.

    ``options``, such as ``startingOffsets``, are passed to the connector unchanged.
    """

    spark: SparkSession
    name: str
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Write the messages to Kafka. A batch replayed after a failure is sent again."""
        options = {**PRODUCER_OPTIONS, **self._connection(), "topic": self.name}
        to_kafka_rows(messages).write.format("kafka").options(**options).save()

    def read_stream(self) -> DataFrame:
        """Subscribe to the topic."""
        options = {**CONSUMER_OPTIONS, **self._connection(), "subscribe": self.name}
        return from_kafka_rows(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    return messages.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.map_entries(F.col("headers").cast("map<string, binary>")).alias("headers"),
    )


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to ``MESSAGE_SCHEMA``."""
    return df.select(
        "topic",
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


class FolderTopic:
    """A single-publisher, exactly-once topic stored as Parquet in ``<folder>/<name>``."""

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.name = name
        self._log = BatchLog(spark, f"{folder}/{name}")

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Append the messages, one topic partition per task. Offsets increase across batches."""
        row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        with_metadata = messages.select(
            F.lit(self.name).alias("topic"),
            F.spark_partition_id().cast("long").alias("msg_partition"),
            (row_index + (batch_id << _ROW_BITS)).alias("msg_offset"),
            F.current_timestamp().alias("sent_at"),
            "*",
        )
        self._log.append(with_metadata, batch_id)

    def read_stream(self) -> DataFrame:
        """Stream the topic from the earliest offset."""
        return self._log.read_stream(MESSAGE_SCHEMA)

    def read(self) -> DataFrame:
        """Return all messages published so far, including their headers."""
        return self._log.read(f"{MESSAGE_SCHEMA}, headers MAP<STRING, STRING>")
