"""Store decoded messages in a relational database through JDBC."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberquake.functions.numbers import is_finite
from emberquake.session import is_single_process
from emberquake.sources.folders import make_folder, create_working_folder
from emberquake.sources.tables import write_table

MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")

# ``<prefix>url`` is the JDBC URL, and ``connections`` and ``transactionRows`` limit the database
# load. Other settings with the prefix are passed through as JDBC properties.
SETTINGS_PREFIX = "spark.emberquake.jdbc."

_SQL_TYPES = {
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP",
}
_JVM_ERRORS = (Py4JJavaError, PySparkException)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """JDBC client for a standard SQL database such as PostgreSQL, limited to ``connections``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    transaction_rows: int = 100_000

    @classmethod
    def from_settings(cls, spark: SparkSession, fallback_folder: str) -> Database:
        """Create a client from the Spark config. Local sessions fall back to embedded Derby."""
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        limits = {
            "connections": int(settings.pop("connections", cls.connections)),
            "transaction_rows": int(
                settings.pop("transactionRows", cls.transaction_rows)
            ),
        }
        if "url" in settings:
            return cls(spark, settings.pop("url"), settings, **limits)
        if not is_single_process(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that executors can reach."
            )
        path = urlparse(make_folder(spark, fallback_folder)).path
        spark._jvm.System.setProperty("derby.stream.error.file", f"{path}/derby.log")
        return cls(spark, f"jdbc:derby:{path}/database;create=true", **limits)

    def read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table, optionally filtered by predicates, with one partition per predicate."""
        properties = {"fetchsize": "10000", **self.properties}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def create_table(self, table: str, schema: StructType) -> None:
        """Create the table if it does not exist, with the message ID as its primary key."""
        try:
            self.read(table)
        except _JVM_ERRORS:
            types = {
                **_SQL_TYPES,
                "string": "CLOB" if ":derby:" in self.url else "TEXT",
            }
            columns = [
                f'"{col.name}" {types[col.dataType.simpleString()]}' for col in schema
            ]
            key = ", ".join(f'"{name}"' for name in MESSAGE_ID_COLUMNS)
            self._execute(
                f"CREATE TABLE {table} ({', '.join(columns)}, PRIMARY KEY ({key}))"
            )

    def refused_values(self, df: DataFrame) -> DataFrame:
        """Return message ID, ``field`` and ``value`` for values :meth:`insert_new` sanitizes."""
        entries = [
            F.when(
                ~sanitized.eqNullSafe(F.col(name)),
                F.struct(
                    F.lit(name).alias("field"),
                    F.col(name).cast("string").alias("value"),
                ),
            )
            for name, sanitized in self._storable(df).items()
        ]
        altered = F.array(*entries).cast("array<struct<field string, value string>>")
        return df.select(*MESSAGE_ID_COLUMNS, F.inline(F.array_compact(altered)))

    def insert_new(self, table: str, df: DataFrame, max_attempts: int = 3) -> None:
        """Insert rows whose message ID is not in the table yet. Evaluates ``df`` several times.

        Each batch uses one transaction per connection, of about ``transaction_rows`` rows each.
        """
        df = df.withColumns(self._storable(df))
        num_batches = math.ceil(df.count() / (self.connections * self.transaction_rows))
        if num_batches > 1:
            # Range-partition by offset so that each batch looks up only a few existing rows.
            partitioned = df.repartitionByRange(num_batches, *MESSAGE_ID_COLUMNS)
            df = partitioned.withColumn("wave", F.spark_partition_id())
            df = write_table(df, f"{create_working_folder(self.spark)}/waves", "wave")
        for batch_id in range(num_batches):
            batch_df = (
                df.filter(F.col("wave") == batch_id).drop("wave")
                if num_batches > 1
                else df
            )
            self._insert_wave(table, batch_df, max_attempts)

    def _insert_wave(self, table: str, df: DataFrame, max_attempts: int) -> None:
        """Insert one batch idempotently, retrying on failure.

        A task lost just after its commit violates the primary key when Spark retries it. The next
        attempt at the batch then finds the committed rows and skips them.
        """
        predicates = offset_range_predicates(df)
        if not predicates:
            return
        for attempt in range(1, max_attempts + 1):
            existing_keys = self.read(table, predicates).select(*MESSAGE_ID_COLUMNS)
            new_rows = df.join(existing_keys, list(MESSAGE_ID_COLUMNS), "left_anti")
            writer = new_rows.repartition(self.connections).write
            try:
                writer.jdbc(self.url, table, "append", dict(self.properties))
                return
            except _JVM_ERRORS:
                if attempt == max_attempts:
                    raise
                logger.warning("Attempt %d to write to %s failed", attempt, table)

    def _storable(self, df: DataFrame) -> dict[str, Column]:
        """Return expressions that sanitize unsupported values, so no message can block the stream.

        PostgreSQL accepts any double but rejects NUL in text. Standard SQL has no NaN or infinity.
        """
        if ":postgresql:" in self.url:
            str_cols = [name for name, dtype in df.dtypes if dtype == "string"]
            return {
                name: F.translate(name, "\0", "\N{REPLACEMENT CHARACTER}")
                for name in str_cols
            }
        double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
        return {name: F.when(is_finite(name), F.col(name)) for name in double_cols}

    def _execute(self, statement: str) -> None:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)


def offset_range_predicates(
    messages: DataFrame, range_rows: int = 1_000_000
) -> list[str]:
    """Return disjoint SQL predicates covering the message offsets, splitting large partitions."""
    range_count = F.ceil(F.count("*") / range_rows)
    bounds = messages.groupBy("msg_partition").agg(
        F.min("msg_offset"), F.max("msg_offset"), range_count
    )
    predicates = []
    for partition, min_offset, max_offset, num_ranges in bounds.collect():
        width = (max_offset - min_offset) // num_ranges + 1
        predicates += [
            f'"msg_partition" = {partition} AND "msg_offset" BETWEEN {low} AND {low + width - 1}'
            for low in range(min_offset, max_offset + 1, width)
        ]
    return predicates
