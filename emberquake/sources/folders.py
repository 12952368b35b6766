"""Hadoop file system helpers for working folders and atomic folder writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from emberquake.session import shared_folder


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


@contextmanager
def new_file(spark: SparkSession, path: str) -> Iterator[Callable[[bytes], None]]:
    """Create a file and yield a function that appends to it. Fails if the file exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        yield stream.write


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if the file exists."""
    with new_file(spark, path) as write:
        write(content)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a folder. Fails if the target exists."""
    file_system, destination = _resolve_hadoop_path(spark, target)
    _, source = _resolve_hadoop_path(spark, path)
    if file_system.exists(destination) or not file_system.rename(source, destination):
        raise OSError(
            f"Could not publish {target}; is another run writing to the same place?"
        )


def create_working_folder(spark: SparkSession) -> str:
    """Create a folder in the shared checkpoint folder that is deleted on application exit."""
    path = make_folder(spark, f"{shared_folder(spark)}/emberquake-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary working folder that is deleted when the block exits."""
    path = create_working_folder(spark)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging folder and rename it to ``target`` if the block succeeds.

    Readers never see partial output. Like Spark's own streaming checkpoints, this requires a
    file system with atomic renames.
    """
    staging = f"{target.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
    file_system, staging_path = _resolve_hadoop_path(spark, make_folder(spark, staging))
    try:
        yield f"{staging}/data"
        move(spark, f"{staging}/data", target)
    finally:
        file_system.delete(staging_path, True)


class OwnedFolders:
    """Tracks the folders this instance published in the current run, and deletes only those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._published: list[str] = []

    @contextmanager
    def publish(self, target: str) -> Iterator[str]:
        """Publish a folder through :func:`staged` and track it. Fails if the target exists."""
        with staged(self._spark, target) as folder:
            yield folder
        self._published.append(target)

    def remove(self, is_obsolete: Callable[[str], bool]) -> None:
        """Delete the tracked folders that match ``is_obsolete``."""
        for folder in list(filter(is_obsolete, self._published)):
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, folder)
            file_system.delete(hadoop_path, True)
            self._published.remove(folder)
