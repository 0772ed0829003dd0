"""Operational reports on scheduled job health and its impact on answer processing."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.functions.text import strip_to_null
from lessonlens.functions.times import (
    DAY,
    from_unix_micros,
    micros_between,
    time_bucket,
    utc_date,
)
from lessonlens.lanes import LANES
from lessonlens.operators.frames import (
    add_missing_columns,
    join_null_safe,
    filter_not_null,
    union_all,
)
from lessonlens.operators.intervals import join_intervals
from lessonlens.operators.running import with_running_aggregates
from lessonlens.operators.skew import join_lookup
from lessonlens.plans.control import FAILED, STARTED, SUCCESS
from lessonlens.sources.inputs import Inputs, read_inputs
from lessonlens.sources.schemas import JOB_RUNS
from lessonlens.sources.scratch import materialize

_RUN_ORDER = ("started_at", "id")
_MIN_WATERMARK = datetime(1900, 1, 1, tzinfo=timezone.utc)


def arrivals_by_job(inputs: Inputs) -> DataFrame:
    """Return each answer's learner, lesson and timestamps, tagged with its lane's job name."""
    columns = ["user_id", "lesson_id", "ts", "received_at"]
    return union_all(
        inputs.log(lane).select(F.lit(lane.job_name).alias("job_name"), *columns)
        for lane in LANES
    )


def daily_run_health(runs: DataFrame) -> DataFrame:
    """Aggregate outcomes, mean duration, retries and overlaps per lane (including null) and day."""
    run_history = with_running_aggregates(
        runs.withColumns(
            {"lane_key": F.struct("lane"), "run_date": utc_date("started_at")}
        ),
        ["lane_key"],
        _RUN_ORDER,
        parts=["run_date"],
        maxima={"busy_until": F.col("finished_at")},
    )
    status = F.col("status")
    daily_stats = run_history.groupBy("lane", "run_date").agg(
        F.count("*").alias("runs"),
        F.count_if(status == SUCCESS).alias("succeeded"),
        F.count_if(status == FAILED).alias("failed"),
        F.count_if(status == STARTED).alias("unfinished"),
        (F.avg(micros_between("started_at", "finished_at")) / 1e6).alias("avg_seconds"),
        F.count("job_run_id").alias("retries"),
        F.count_if(F.col("started_at") < F.col("busy_until")).alias("overlapping"),
    )
    # For each job_run_id, every run after the first is a retry.
    first_run_counts = (
        filter_not_null(runs, "job_run_id")
        .groupBy("lane", "job_run_id")
        .agg(utc_date(F.min("started_at")).alias("run_date"))
        .groupBy("lane", "run_date")
        .agg(F.count("*").alias("first_tries"))
    )
    return (
        join_null_safe(daily_stats, first_run_counts, ["lane", "run_date"], "left")
        .withColumn("retries", F.col("retries") - F.zeroifnull("first_tries"))
        .drop("first_tries")
    )


def job_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily job run health for each lane.

    One row per lane and UTC start date. A run is a retry if an earlier run in its lane had the same
    ``job_run_id``, and overlapping if it started before an earlier run finished. Crashed runs are
    counted as ``unfinished``.
    """
    return daily_run_health(read_inputs(spark, data_dir).table("job_runs"))


def find_outages(runs: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Group consecutive unsuccessful runs into outages and count affected answers and learners."""
    is_success = F.col("status") == SUCCESS
    # Gaps and islands: counting prior successes groups failures with the success that ends them.
    run_history = with_running_aggregates(
        _filter_lane_job_runs(runs).withColumn("run_date", utc_date("started_at")),
        ["job_name"],
        _RUN_ORDER,
        parts=["run_date"],
        sums={"stretch": is_success.cast("long")},
    )
    outages = materialize(
        run_history.groupBy("job_name", "stretch")
        .agg(
            F.min(F.struct(*_RUN_ORDER))["id"].alias("first_run_id"),
            F.min("started_at").alias("began_at"),
            F.max(F.when(is_success, F.col("started_at"))).alias("recovered_at"),
            F.count_if(~is_success).alias("runs"),
        )
        .filter(F.col("runs") > 0)
        .drop("stretch"),
        "outages",
    )
    outage_arrivals = join_intervals(
        arrivals,
        outages,
        "job_name",
        F.col("received_at"),
        "began_at",
        "recovered_at",
        "inner",
    )
    backlog = outage_arrivals.groupBy("first_run_id").agg(
        F.count("*").alias("attempts_waiting"),
        F.count_distinct("user_id").alias("users_waiting"),
    )
    count_columns = ["attempts_waiting", "users_waiting"]
    joined = outages.join(backlog, "first_run_id", "left").fillna(0, count_columns)
    return joined.select(*outages.columns, *count_columns)


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lane job outages and the backlog that accumulated during each.

    One row per sequence of consecutive failed or crashed runs. An outage lasts from the start of
    its first run to the start of the next successful run; ``recovered_at`` is null while ongoing.
    """
    inputs = read_inputs(spark, data_dir)
    return find_outages(inputs.table("job_runs"), arrivals_by_job(inputs))


def audit_reads(runs: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Count processed, watermark-skipped and pending answers per job and arrival date."""
    classified = _classify_arrivals(runs, arrivals)
    wait_micros = F.when(F.col("taken"), micros_between("received_at", "read_at"))
    return classified.groupBy(
        "job_name", utc_date("received_at").alias("arrival_date")
    ).agg(
        *(
            F.count_if(status).alias(status)
            for status in ("taken", "skipped", "pending")
        ),
        (F.avg(wait_micros) / 1e6).alias("avg_wait_seconds"),
    )


def skipped_attempts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report answers that the logged runs never processed, and the wait time of the rest.

    One row per job and UTC arrival date. The first successful run to start after an answer arrives
    processes it if its event time is after the watermark (the latest successful run's finish time).
    Otherwise the answer is permanently skipped. If no such run exists yet, it is pending.
    """
    inputs = read_inputs(spark, data_dir)
    return audit_reads(inputs.table("job_runs"), arrivals_by_job(inputs))


def recount_runs(runs: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return each run with its outcome and recomputed answer, learner and lesson counts.

    A successful run processes all answers received by its start with an event time after its
    watermark. A future-dated answer is therefore reprocessed until the watermark passes it.
    Counts are zero for unsuccessful runs and null for runs with an unknown lane.
    """
    watermarked_runs = materialize(_fill_missing_watermarks(runs), "runs")
    successful_runs = _filter_lane_job_runs(watermarked_runs).filter(
        F.col("status") == SUCCESS
    )
    count_exprs = {
        "attempts_taken": F.count("*"),
        "users_taken": F.count_distinct("user_id"),
        "lessons_taken": F.count_distinct("lesson_id"),
    }
    matches = _match_answers_to_runs(
        successful_runs.select("job_name", "id", "started_at", "mark_before"), arrivals
    )
    run_counts = matches.groupBy("id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    is_lane_job = F.col("lane").isin([lane.job_name for lane in LANES])
    return watermarked_runs.join(run_counts, "id", "left").select(
        "id",
        F.col("lane").alias("job_name"),
        "job_run_id",
        "status",
        "started_at",
        "finished_at",
        "error_message",
        "mark_before",
        F.col("processed_attempts").alias("attempts_recorded"),
        *(F.when(is_lane_job, F.zeroifnull(name)).alias(name) for name in count_exprs),
    )


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged run's actual workload alongside its recorded count.

    Counters in legacy run logs are capped or zero, so they are unusable for capacity planning. One
    row per logged run, with its status, error, watermark and counts of answers, learners and
    lessons processed. An unrecorded watermark defaults to the previous success's finish time.
    """
    inputs = read_inputs(spark, data_dir)
    return recount_runs(inputs.table("job_runs"), arrivals_by_job(inputs))


def daily_reply_health(replies: DataFrame) -> DataFrame:
    """Count model calls per day by outcome: failed, blank or usable summary."""
    summary = strip_to_null("reply_text")
    return replies.groupBy(utc_date("replied_at").alias("reply_date")).agg(
        F.count("*").alias("calls"),
        F.count_if(F.isnull("reply_text")).alias("failed"),
        (F.count("reply_text") - F.count(summary)).alias("blank"),
        F.count(summary).alias("usable"),
        F.count_distinct("user_id", "lesson_id").alias("lessons"),
        F.avg(F.length(summary)).alias("avg_summary_length"),
    )


def summary_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily model call health, since failed calls never cause a run to fail.

    One row per UTC day, with the number of lessons requested and the mean usable summary length.
    """
    return daily_reply_health(read_inputs(spark, data_dir).table("summary_replies"))


def _filter_lane_job_runs(runs: DataFrame) -> DataFrame:
    job_runs = runs.withColumn("job_name", F.col("lane"))
    return job_runs.filter(F.col("job_name").isin([lane.job_name for lane in LANES]))


def _filter_successful_runs(runs: DataFrame) -> DataFrame:
    return filter_not_null(_filter_lane_job_runs(runs), "finished_at").filter(
        F.col("status") == SUCCESS
    )


def _fill_missing_watermarks(runs: DataFrame) -> DataFrame:
    """Backfill ``mark_before`` for records from older schema versions that did not store it."""
    runs = add_missing_columns(runs, JOB_RUNS.schema)
    finish_events = _filter_successful_runs(runs).select(
        "lane", F.col("finished_at").alias("at")
    )
    start_events = runs.withColumn("at", F.col("started_at"))
    events = start_events.unionByName(finish_events, allowMissingColumns=True)
    dated_events = events.withColumns(
        {"lane_key": F.struct("lane"), "day": utc_date("at")}
    )
    is_finish = F.isnull("id")
    max_exprs = {"last_finish": F.when(is_finish, F.col("at"))}
    history = with_running_aggregates(
        dated_events, ["lane_key"], ["at", is_finish], parts=["day"], maxima=max_exprs
    )
    watermark = F.when(F.isnull("rows_submitted"), F.col("last_finish")).otherwise(
        F.col("mark_before")
    )
    return (
        history.filter(~is_finish)
        .withColumn("mark_before", watermark)
        .select(runs.columns)
    )


def _match_answers_to_runs(runs: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Pair each answer with every run that processed it, joining only within its date range."""
    # Null event times sort before every watermark, so only runs without one process those answers.
    event_time = F.coalesce("ts", F.lit(_MIN_WATERMARK))
    started_at = F.col("started_at")
    run_intervals = runs.withColumn("until", F.greatest(started_at, "mark_before"))
    bounds = ("mark_before", "until")
    interval_matches = join_intervals(
        arrivals,
        run_intervals,
        "job_name",
        event_time - _one_microsecond(),
        *bounds,
        "inner",
    )

    last_start = (
        from_unix_micros(runs.agg(F.max(F.unix_micros(started_at))).first()[0])
        or _MIN_WATERMARK
    )
    range_end = F.least(event_time - _one_microsecond(), F.lit(last_start))
    day_buckets = F.sequence(
        time_bucket("received_at", DAY), time_bucket(range_end, DAY)
    )
    future_dated = arrivals.filter(F.col("received_at") <= range_end).withColumn(
        "day", F.explode(day_buckets)
    )
    runs_by_day = run_intervals.withColumn("day", time_bucket(started_at, DAY))
    future_matches = join_lookup(
        future_dated,
        runs_by_day,
        ["job_name", "day"],
        condition=event_time > F.col("until"),
    )
    return interval_matches.unionByName(future_matches.drop("day")).filter(
        F.col("received_at") <= started_at
    )


def _one_microsecond() -> Column:
    return F.expr("INTERVAL 1 MICROSECOND")


def _classify_arrivals(runs: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add each answer's first read time and its ``taken``, ``skipped`` and ``pending`` flags."""
    # Shift by one microsecond because a run reads arrivals up to and including its start time.
    shifted_arrival = F.col("received_at") - _one_microsecond()
    joined = join_intervals(
        arrivals,
        _get_read_windows(runs),
        "job_name",
        shifted_arrival,
        "previous_read_at",
        "read_at",
        "left",
    )
    was_read = F.col("read_at").isNotNull()
    is_new = F.col("mark").isNull() | F.coalesce(
        F.col("ts") > F.col("mark"), F.lit(False)
    )
    return joined.withColumns(
        {
            "taken": was_read & is_new,
            "skipped": was_read & ~is_new,
            "pending": ~was_read,
        }
    )


def _get_read_windows(runs: DataFrame) -> DataFrame:
    """Return each distinct successful run start, the previous one and the watermark in effect."""
    time_columns = ["started_at", "finished_at"]
    events = (
        _filter_successful_runs(runs)
        .unpivot("job_name", time_columns, "event", "at")
        .distinct()
    )
    event_time = F.col("at")
    is_finish = F.col("event") == "finished_at"
    max_exprs = {
        "previous_read_at": F.when(~is_finish, event_time),
        "mark": F.when(is_finish, event_time),
    }
    dated_events = events.withColumn("day", utc_date(event_time))
    history = with_running_aggregates(
        dated_events,
        ["job_name"],
        [event_time, is_finish],
        parts=["day"],
        maxima=max_exprs,
    )
    return history.filter(~is_finish).select(
        "job_name", event_time.alias("read_at"), *max_exprs
    )
