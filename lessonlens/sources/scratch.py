"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FOLDER = f"lessonlens-{uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``. Only a one-process session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{tempfile.gettempdir()}/{_LOCAL_FOLDER}"
    return f"{root.rstrip('/')}/lessonlens/{label}-{uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to a scratch table so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a join broadcasts the table if it is small and shuffles otherwise.
    """
    return write_table(df, scratch_folder(df.sparkSession, label))
