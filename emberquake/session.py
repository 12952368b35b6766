"""Spark session settings that the library relies on."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Applied to sessions created by the library.
APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The legacy INT96 encoding has no usable statistics for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Soft limit on bytes read per micro-batch. Defaults to one input split per core.
BATCH_BYTES_SETTING = "spark.emberquake.stream.batchBytes"
_SPLIT_BYTES = 128 << 20

# Defaults for sessions and streams started by the library. Explicit settings take precedence.
PREFERRED_SETTINGS = {
    # Size estimates are far too low once bodies are parsed and exploded, so only auto-broadcast
    # based on runtime statistics from adaptive query execution (AQE).
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Store streaming state on disk and checkpoint only the changelog for each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, opening a file is cheap, and Hadoop's FileContext spawns a process per rename.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_settings_lock = threading.Lock()


def create_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session and apply the library's settings."""
    builder = SparkSession.builder.appName("emberquake")
    builder = builder.config(map=APPLICATION_SETTINGS | (settings or {}))
    if master:
        builder = builder.master(master)
    spark = configure(builder.getOrCreate())
    for name, value in _missing_preferences(spark).items():
        spark.conf.set(name, value)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply only the settings required for correctness: UTC and a checkpoint directory."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return spark


@contextmanager
def preferred_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply unset preferred settings. Streams started in the context retain them."""
    with _settings_lock:
        missing_settings = _missing_preferences(spark)
        try:
            for name, value in missing_settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name in missing_settings:
                spark.conf.unset(name)


def _missing_preferences(spark: SparkSession) -> dict[str, str]:
    settings = dict(PREFERRED_SETTINGS)
    if is_single_machine(spark):
        parallelism = str(spark.sparkContext.defaultParallelism)
        settings |= LOCAL_SETTINGS
        settings["spark.sql.shuffle.partitions"] = parallelism
        settings["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = (
            parallelism
        )
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch byte limit. A backlog is split across batches without data loss."""
    default = _SPLIT_BYTES * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, None) or default)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors share this machine's disk."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and working files, accessible to all executors."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_folder = tempfile.mkdtemp(prefix="emberquake-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_folder)
    return spark.sparkContext.getCheckpointDir()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk, and unpersist it when the context exits."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
