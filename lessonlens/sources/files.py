"""File utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Collection
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, glob = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(glob)
    return sorted(
        statuses[index].getPath().toString() for index in range(len(statuses or ()))
    )


def total_bytes(spark: SparkSession, *folders: str) -> int:
    """Return the total size in bytes of all files in ``folders``."""
    resolved = (_resolve_hadoop_path(spark, folder) for folder in folders)
    return sum(
        file_system.getContentSummary(path).getLength()
        for file_system, path in resolved
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)


def fits_broadcast(spark: SparkSession, *folders: str) -> bool:
    """Return whether the total size of ``folders`` is within the broadcast threshold."""
    return total_bytes(spark, *folders) <= get_broadcast_threshold(spark)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file without starting a Spark job. Fails if the file already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


class OwnedFolders:
    """Tracks the folders created by this run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def add(self, folder: str) -> None:
        """Register a folder that this run created."""
        self._made.append(folder)

    def remove_among(self, candidates: Collection[str]) -> list[str]:
        """Delete the ``candidates`` owned by this run and return the paths not deleted."""
        remaining = set(candidates)
        for file_system, path in (
            _resolve_hadoop_path(self._spark, folder) for folder in self._made
        ):
            qualified_path = file_system.makeQualified(path).toString()
            if qualified_path in remaining and file_system.delete(path, True):
                remaining.remove(qualified_path)
        return sorted(remaining)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
