"""File and directory utilities for any Hadoop file system the session is configured to use."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from verandah.session import temporary_settings

_listing_lock = Lock()


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether the path exists."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it is missing."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Fetch the listing from the JVM as a single string to avoid four Py4J calls per entry.
    statuses = file_system.listStatus(path)
    paths = _load_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    joined_paths = (
        _load_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry]


def get_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of a file or directory in bytes."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def change_extension(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Rename Spark output files in a directory so their extension matches their actual format."""
    file_system, parent = _get_filesystem_and_path(spark, folder)
    for name in list_folder(spark, folder):
        if name.endswith(old_ext):
            target = parent.suffix(f"/{name.removesuffix(old_ext)}{new_ext}")
            if not file_system.rename(parent.suffix(f"/{name}"), target):
                raise OSError(f"could not rename {folder}/{name}")


def move_in_order(spark: SparkSession, source: str, target: str) -> None:
    """Move Spark part files in name order, assigning strictly increasing modification times."""
    file_system, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    file_system.mkdirs(target_path)
    part_files = sorted(
        name for name in list_folder(spark, source) if name.startswith("part-")
    )
    for mtime_ms, name in enumerate(part_files, time.time_ns() // 1_000_000):
        if not file_system.rename(
            source_path.suffix(f"/{name}"), target_path.suffix(f"/{name}")
        ):
            raise OSError(f"could not move {source}/{name}")
        file_system.setTimes(target_path.suffix(f"/{name}"), mtime_ms, -1)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the absolute path, including its file system scheme."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.makeQualified(path).toString()


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit partition discovery to one task per core, not per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}


@contextmanager
def listing_in_one_wave(spark: SparkSession) -> Iterator[None]:
    """Apply `listing_settings` to reads created in this context, one thread at a time."""
    with _listing_lock, temporary_settings(spark, listing_settings(spark)):
        yield


def _get_filesystem_and_path(
    spark: SparkSession, folder: str
) -> tuple[JavaObject, JavaObject]:
    path = _load_java_class(spark, "org.apache.hadoop.fs.Path")(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _load_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    """Load a JVM class in one classpath lookup; dotted attribute access needs one per segment."""
    return getattr(spark._jvm, class_name)
