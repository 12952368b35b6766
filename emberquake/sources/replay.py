"""Replay recorded tables as streams, to test a streaming job or run a backfill."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberquake.session import batch_bytes
from emberquake.sources import folders
from emberquake.sources.tables import load_table, ensure_parallelism

_ARRIVAL_TIME_COLUMNS = {
    "quake_polls": "polled_at",
    "fire_polls": "polled_at",
    "quake_features": "polled_at",
    "fire_detections": "polled_at",
    "topic_messages": "sent_at",
}

RunJob = Callable[[DataFrame], None]


class Replay:
    """Replays every row of a table to a job in size-limited micro-batches."""

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str | None = None
    ) -> None:
        self.folder = folder or folders.create_working_folder(spark)
        self._spark = spark
        self._data_dir = data_dir

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read the table in place as a stream, for jobs that do not depend on row order."""
        schema = load_table(self._spark, self._data_dir, name).schema
        reader = self._spark.readStream.schema(schema).options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=batch_bytes(self._spark),
            **options,
        )
        # A streaming source cannot take a single file path, but accepts a glob that matches one.
        return reader.parquet(f"{self._data_dir}/{name}[.]parquet")

    def run_with_restart(self, name: str, run_job: RunJob) -> None:
        """Run a job on the earlier half of a table, then restart it with the rest available.

        No data is copied: each half is a filtered source, and the later one starts with no files.
        """
        time = F.col(_ARRIVAL_TIME_COLUMNS[name])
        table = load_table(self._spark, self._data_dir, name)
        median_micros = table.agg(
            F.percentile_approx(F.unix_micros(time), 0.5, 100)
        ).first()[0]
        is_early = time < F.timestamp_micros(F.lit(median_micros or 0))
        for path_glob in ("nothing", "*"):
            later_df = self.stream(name, pathGlobFilter=path_glob).filter(
                ~is_early | time.isNull()
            )
            run_job(self.stream(name).filter(is_early).union(later_df))

    def in_order(self, name: str) -> OrderedFeed:
        """Return a feed for jobs that depend on arrival order. Copies the table once.

        The copy is partitioned into at least two time buckets of about one micro-batch each.
        """
        table = load_table(self._spark, self._data_dir, name)
        queue = f"{self.folder}/replay/{name}"
        if not folders.exists(self._spark, f"{queue}/waiting"):
            size_bytes = folders.total_bytes(
                self._spark, f"{self._data_dir}/{name}.parquet"
            )
            num_buckets = max(2, math.ceil(size_bytes / batch_bytes(self._spark)))
            bucketed = _with_period(table, _ARRIVAL_TIME_COLUMNS[name], num_buckets)
            with folders.staged(self._spark, f"{queue}/waiting") as folder:
                bucketed.write.parquet(folder, partitionBy="part")
        source_dir = folders.make_folder(self._spark, f"{queue}/arrived")
        reader = self._spark.readStream.schema(table.schema)
        return OrderedFeed(reader.parquet(source_dir, recursiveFileLookup=True), queue)


class OrderedFeed:
    """Feeds a table into ``stream`` in arrival order, one time partition at a time."""

    def __init__(self, stream: DataFrame, queue: str) -> None:
        self.stream = stream
        self._queue = queue

    def drive(self, run_job: Callable[[], None]) -> None:
        """Deliver pending partitions in order, resuming the job from its checkpoints after each."""
        spark = self.stream.sparkSession
        queue = self._queue
        pending = folders.list_names(spark, f"{queue}/waiting")
        partitions = sorted(
            int(name[5:]) for name in pending if name.startswith("part=")
        )
        for partition in partitions:
            folders.move(
                spark,
                f"{queue}/waiting/part={partition}",
                f"{queue}/arrived/{partition}",
            )
            run_job()
        if not partitions:
            run_job()


def _with_period(df: DataFrame, time_col: str, num_buckets: int) -> DataFrame:
    """Add ``part``, the row's quantile bucket by time. Null timestamps go in the last bucket."""
    micros = F.coalesce(F.unix_micros(time_col).cast("double"), F.lit(math.inf))
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = (
        df.agg(F.percentile_approx(micros, quantiles, 50 * num_buckets)).first()[0]
        or []
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    df = ensure_parallelism(df) if "body" in df.columns else df
    bucketizer = Bucketizer(splits=splits, inputCol="moment", outputCol="part")
    bucketed = bucketizer.transform(df.withColumn("moment", micros))
    return bucketed.withColumn("part", F.col("part").cast("int")).drop("moment")
