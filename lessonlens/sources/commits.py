"""Atomic writes on plain Parquet: each commit goes to a new, sequentially numbered folder.

A commit becomes visible once its ``_SUCCESS`` marker exists, so partial writes are never read.
Nothing is overwritten. Concurrent writers may get the same sequence number, so they must use
different tags.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lessonlens.sources.files import list_paths, write_file


class Commit(NamedTuple):
    """A finished write. Its folder name is its sequence number and tags, joined with dots."""

    path: str
    tags: Sequence[str]

    def value(self, name: str) -> str | None:
        """Return the value of the ``name-value`` tag, or None if there is no such tag."""
        return dict(tag.partition("-")[::2] for tag in self.tags).get(name)


def list_commit_folders(spark: SparkSession, folder: str) -> list[str]:
    """List a table's commit folders, including unfinished ones, oldest first."""
    return list_paths(spark, f"{folder}/[0-9]*")


def list_finished_commits(spark: SparkSession, folder: str) -> list[Commit]:
    """List a table's finished commits, oldest first."""
    markers = list_paths(spark, f"{folder}/[0-9]*/_SUCCESS")
    paths = [marker.removesuffix("/_SUCCESS") for marker in markers]
    return [Commit(path, _name_parts(path)[1:]) for path in paths]


def write_commit(
    df: DataFrame,
    folder: str,
    tags: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as a commit with the next sequence number and return its path."""
    path = _next_folder(df.sparkSession, folder, tags)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return path


def write_small_commit(
    spark: SparkSession, arrow_table: pa.Table, folder: str, tags: Sequence[str] = ()
) -> None:
    """Commit a small Arrow table from the driver, avoiding the overhead of a Spark job."""
    buffer = pa.BufferOutputStream()
    pq.write_table(arrow_table, buffer)
    path = _next_folder(spark, folder, tags)
    write_file(spark, f"{path}/rows.parquet", buffer.getvalue().to_pybytes())
    write_file(spark, f"{path}/_SUCCESS", b"")


def _next_folder(spark: SparkSession, folder: str, tags: Sequence[str]) -> str:
    existing_folders = list_commit_folders(spark, folder)
    sequence_number = (
        int(_name_parts(existing_folders[-1])[0]) + 1 if existing_folders else 1
    )
    return ".".join([f"{folder}/{sequence_number:08d}", *tags])


def _name_parts(path: str) -> list[str]:
    return path.rsplit("/", 1)[1].split(".")
