"""Additive schema migration that resolves schema drift between versions of the run log."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.clocks import MAY_1
from lessonlens.functions.times import DAY
from lessonlens.operators.frames import add_missing_columns
from lessonlens.sources.commits import list_finished_commits, write_commit
from lessonlens.sources.inputs import table_path
from lessonlens.sources.schemas import FULL_RUN_LOG_SCHEMA, BACKFILL_TIMESTAMP_COLUMNS
from lessonlens.sources.scratch import scratch_folder

RUN_LOGS = {"legacy": "job_runs_legacy", "current": "job_runs"}


def read_run_logs(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read each version of the run log with its own file schema and add a ``source`` column."""
    return [
        spark.read.parquet(table_path(folder, table)).withColumn(
            "source", F.lit(source)
        )
        for source, table in RUN_LOGS.items()
    ]


def migrate_run_logs(
    logs: Iterable[DataFrame], folder: str, clock: datetime
) -> DataFrame:
    """Commit the union of ``logs`` as the next version of the table in ``folder`` and return it.

    Existing columns keep their values. Missing columns are filled with null, except start time
    columns, which are backfilled with ``clock``. The migration is idempotent.
    """
    defaults = dict.fromkeys(BACKFILL_TIMESTAMP_COLUMNS, clock)
    aligned_logs = [
        add_missing_columns(log, FULL_RUN_LOG_SCHEMA, defaults) for log in logs
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aligned_logs,
    )
    write_commit(combined, folder)
    return combined.sparkSession.read.parquet(
        list_finished_commits(combined.sparkSession, folder)[-1].path
    )


def migrate_job_runs(
    spark: SparkSession, data_dir: str, clock: datetime = MAY_1
) -> DataFrame:
    """Migrate the legacy and current run logs to a single schema and return the result.

    One row per ``source`` and ``id``. The migration runs a second time, with a run time one day
    later, to demonstrate that it is idempotent.
    """
    folder = scratch_folder(spark, "run-log")
    migrated = migrate_run_logs(read_run_logs(spark, data_dir), folder, clock)
    return migrate_run_logs([migrated], folder, clock + DAY).select(
        "source", *FULL_RUN_LOG_SCHEMA.names
    )
