"""Job state persisted between runs: watermarks and the run log."""

import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from uuid import uuid4
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.functions.times import from_unix_micros
from lessonlens.sources.schemas import JOB_CHECKPOINTS, JOB_RUNS
from lessonlens.sources.store import Store

# Default model version written to stored rows and run records.
MODEL_VERSION = "phase1-v1"

STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

COUNTERS = (
    "processed_attempts",
    "processed_users",
    "processed_lessons",
    "rows_submitted",
    "lesson_rows_submitted",
)

# Error messages are truncated because a stack trace can overflow a database text column.
_MAX_ERROR_CHARS = 16_000


@dataclass
class Run:
    """One row of the run log. ``started_at`` is the logical run time."""

    id: int
    job_name: str
    job_run_id: str
    started_at: datetime
    model_version: str
    status: str = STARTED
    finished_at: datetime | None = None
    error_message: str | None = None
    mark_before: datetime | None = None
    processed_attempts: int | None = None
    processed_users: int | None = None
    processed_lessons: int | None = None
    rows_submitted: int | None = None
    lesson_rows_submitted: int | None = None


def lineage_columns(
    clock: datetime, model_version: str = MODEL_VERSION
) -> dict[str, Column]:
    """Return the columns that record a row's evaluation time and model version."""
    return {"evaluated_at": F.lit(clock), "model_version": F.lit(model_version)}


@contextmanager
def recorded_run(
    store: Store,
    job_name: str,
    clock: datetime,
    job_run_id: str | None = None,
    model_version: str = MODEL_VERSION,
) -> Iterator[Run]:
    """Log the wrapped block as STARTED, then as SUCCESS or as FAILED with zeroed counters.

    The caller sets the counters on the yielded run. Exceptions are re-raised. A retry may reuse the
    ``job_run_id`` of the original run. A record's ``id`` is its creation time in microseconds
    followed by a three-digit hash of the job name, so lanes that start together get different ids.
    """
    start_time = time.monotonic()
    run_log = store.table(JOB_RUNS)
    run = Run(
        id=time.time_ns() // 1000 * 1000 + crc32(job_name.encode()) % 1000,
        job_name=job_name,
        job_run_id=job_run_id or str(uuid4()),
        started_at=clock,
        model_version=model_version or MODEL_VERSION,
    )

    def save_run(state: Run) -> None:
        run_log.put({**asdict(state), "lane": job_name})

    def get_logical_time() -> datetime:
        return clock + timedelta(seconds=time.monotonic() - start_time)

    save_run(run)
    try:
        yield run
    except Exception as error:
        zero_counters = dict.fromkeys(COUNTERS, 0)
        message = str(error)[:_MAX_ERROR_CHARS]
        save_run(
            replace(
                run,
                status=FAILED,
                finished_at=get_logical_time(),
                error_message=message,
                **zero_counters,
            )
        )
        raise
    run.status, run.finished_at = SUCCESS, get_logical_time()
    save_run(run)


def build_run_report(store: Store, runs: Iterable[Run]) -> DataFrame:
    """Return the run log records for ``runs``, joined with each job's current watermark."""
    records = (
        store.table(JOB_RUNS).read().filter(F.col("id").isin([run.id for run in runs]))
    )
    return records.join(store.table(JOB_CHECKPOINTS).read(), "job_name", "left").select(
        "job_name",
        "job_run_id",
        "status",
        F.col("processed_attempts").alias("attempts_taken"),
        F.col("processed_users").alias("users_taken"),
        F.col("processed_lessons").alias("lessons_taken"),
        "rows_submitted",
        "mark_before",
        F.col("last_processed_at").alias("mark_after"),
        "model_version",
    )


def read_watermarks(
    checkpoints: DataFrame, *job_names: str
) -> dict[str, datetime | None]:
    """Return the watermark of each named job, or None for a job without one.

    Watermarks are collected to the driver so they can be pushed down to the log scan as literals.
    """
    job_checkpoints = checkpoints.filter(F.col("job_name").isin(*job_names))
    micros_by_job = dict(
        job_checkpoints.select("job_name", F.unix_micros("last_processed_at")).collect()
    )
    return {name: from_unix_micros(micros_by_job.get(name)) for name in job_names}


def get_stored_watermark(store: Store, job_name: str) -> datetime | None:
    """Return a job's watermark from ``store``, or None if it has none."""
    return read_watermarks(store.table(JOB_CHECKPOINTS).read(), job_name)[job_name]


def save_watermark(store: Store, job_name: str, watermark: datetime) -> None:
    """Upsert a job's watermark without affecting other jobs."""
    store.table(JOB_CHECKPOINTS).put(
        {"job_name": job_name, "last_processed_at": watermark}
    )


def filter_after_watermark(log: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the answers with an event time strictly after ``watermark``.

    Without a watermark, return all answers, including those with a null event time.
    """
    return log if watermark is None else log.filter(F.col("ts") > F.lit(watermark))
