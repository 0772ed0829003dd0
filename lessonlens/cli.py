"""The command line: run the scheduled jobs, the streams, their upkeep and the named queries."""

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import asdict
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.catalog import Query, get_named_queries
from lessonlens.lanes import LANES, SYNONYM
from lessonlens.plans.control import MODEL_VERSION
from lessonlens.plans.dictionary_repair import repair_word_insights
from lessonlens.plans.erasure import erase_learners
from lessonlens.plans.increments import advance_watermarks
from lessonlens.plans.lane_jobs import run_lanes, run_lanes_together
from lessonlens.plans.loading import LOADED_LOGS, QUARANTINE, load_lines
from lessonlens.plans.migration import migrate_run_logs, read_run_logs
from lessonlens.session import build_session
from lessonlens.sources.archive import Archive
from lessonlens.sources.database import Database
from lessonlens.sources.inputs import Inputs, read_inputs, stream_logs
from lessonlens.sources.lakehouse import Lakehouse
from lessonlens.sources.schemas import JOB_CHECKPOINTS, LANE_TABLES
from lessonlens.sources.store import ParquetStore, Store
from lessonlens.streaming import activity, alerts, insights, lessons
from lessonlens.summaries.generation import Summariser
from lessonlens.summaries.hosted import model_from_environment
from lessonlens.summaries.replies import latest_summaries, store_summaries

# LESSONLENS_JDBC_USER becomes the JDBC option "user", and so on.
JDBC_OPTION_PREFIX = "LESSONLENS_JDBC_"

STREAMS = {
    "synonym-words": insights.refresh_synonym_words,
    "synonym-lessons": lessons.refresh_synonym_lessons,
    "spelling-math": insights.refresh_spelling_math,
    "distinct-answers": activity.deduplicate_math_answers,
    "hourly-activity": activity.refresh_hourly_activity,
    "spelling-visits": activity.refresh_spelling_visits,
    "struggle-alerts": alerts.raise_struggle_alerts,
}
KEYED_TABLES = {
    spec.name: spec
    for spec in (
        *LANE_TABLES,
        insights.LIVE_SYNONYM_WORDS,
        insights.LIVE_SPELLING_MATH_ITEMS,
        lessons.LIVE_SYNONYM_LESSONS,
        activity.HOURLY_ACTIVITY,
        activity.SPELLING_VISITS,
    )
}
APPEND_ONLY_TABLES = {
    spec.name: spec
    for spec in (
        *LOADED_LOGS.values(),
        QUARANTINE,
        activity.DISTINCT_MATH_ANSWERS,
        alerts.STRUGGLE_ALERTS,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments`` name."""
    options = _build_parser().parse_args(arguments)
    options.command(options)


def run(options: argparse.Namespace) -> None:
    """Run the lane jobs from their stored marks, and print each run's record."""
    model = model_from_environment() if options.summaries else None
    lanes = [lane for lane in LANES if not options.lane or lane.name in options.lane]
    summariser = Summariser(model) if model else None
    inputs = _open_inputs(options.inputs)
    store = _open_store(options.store)
    job = (inputs, store, options.clock, summariser, lanes, options.model_version)
    records = (
        map(Future.result, run_lanes_together(*job))
        if options.together
        else run_lanes(*job)
    )
    for record in records:
        print(json.dumps(asdict(record), default=str))


def stream(options: argparse.Namespace) -> None:
    """Run a streaming job over the logs that land in a folder."""
    spark = _get_spark_session()
    fixed = _open_inputs(options.inputs or options.landing)
    limits = (
        {"maxBytesPerTrigger": str(options.batch_bytes)} if options.batch_bytes else {}
    )
    inputs = stream_logs(spark, options.landing, fixed, **limits)
    job = STREAMS[options.job](
        inputs, ParquetStore(spark, options.store), options.interval
    )
    job.awaitTermination()


def ingest(options: argparse.Namespace) -> None:
    """Load exported JSON lines into typed tables and a quarantine."""
    lines = _open_inputs(options.inputs).table("attempt_lines")
    load_lines(lines, ParquetStore(_get_spark_session(), options.store))


def archive(options: argparse.Namespace) -> None:
    """Copy the logs into an archive by lane and day of arrival, replacing the days it covers."""
    logs = _open_inputs(options.inputs).whole_logs()
    if options.since:
        midnight = datetime.combine(options.since, time.min, timezone.utc)
        logs = logs.filter(F.col("received_at") >= F.lit(midnight))
    Archive(_get_spark_session(), options.archive).load(logs)


def apply_replies(options: argparse.Namespace) -> None:
    """Set each stored lesson's summary to its latest usable recorded reply."""
    replies = _open_inputs(options.inputs).table("summary_replies")
    if options.after:
        replies = replies.filter(F.col("replied_at") > F.lit(options.after))
    store = _open_store(options.store)
    store_summaries(
        store, latest_summaries(replies), _get_run_time(options), options.model_version
    )


def advance(options: argparse.Namespace) -> None:
    """Move each lane's mark up to its newest answer, so that no run reads the earlier ones."""
    checkpoints = _open_store(options.store).table(JOB_CHECKPOINTS)
    advance_watermarks(
        _open_inputs(options.inputs), checkpoints, _get_run_time(options)
    )


def erase(options: argparse.Namespace) -> None:
    """Erase learners from the lanes' tables for good, and print the old folders left to remove."""
    requests = _get_spark_session().read.parquet(options.learners)
    for folder in erase_learners(
        _open_store(options.store), requests, _get_run_time(options)
    ):
        print(folder)


def revise_words(options: argparse.Namespace) -> None:
    """Carry a revised dictionary into the lifetime word insights that a stream keeps."""
    inputs = _open_inputs(options.inputs)
    former = _open_inputs(options.former_inputs)
    table = ParquetStore(_get_spark_session(), options.store).table(
        insights.LIVE_SYNONYM_WORDS
    )
    repairs = repair_word_insights(
        table, inputs.log(SYNONYM), former.words(), inputs.words()
    )
    _write_or_show(repairs, options.output)


def migrate(options: argparse.Namespace) -> None:
    """Write the old and the current run log as one table with all their columns."""
    migrate_run_logs(
        read_run_logs(_get_spark_session(), options.inputs),
        options.output,
        _get_run_time(options),
    )


def compact(options: argparse.Namespace) -> None:
    """Store a keyed table whole, which makes reading it a plain scan."""
    ParquetStore(_get_spark_session(), options.store).table(
        KEYED_TABLES[options.table]
    ).compact()


def export(options: argparse.Namespace) -> None:
    """Show or write the current rows of a stored table."""
    if options.table in KEYED_TABLES:
        table = _open_store(options.store).table(KEYED_TABLES[options.table])
    else:
        store = ParquetStore(_get_spark_session(), options.store)
        table = store.append_only(APPEND_ONLY_TABLES[options.table])
    _write_or_show(table.read(), options.output)


def query(options: argparse.Namespace) -> None:
    """Show or write the result of a named query."""
    function = get_named_queries()[options.name]
    settings = _parse_query_params(function, options.set)
    _write_or_show(
        function(_get_spark_session(), options.inputs, **settings), options.output
    )


def queries(options: argparse.Namespace) -> None:
    """List the named queries, or describe one with its settings."""
    if options.name is None:
        for name, function in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return
    function = get_named_queries()[options.name]
    print(inspect.getdoc(function))
    for name, default in _get_default_params(function).items():
        values = default if isinstance(default, tuple) else (default,)
        print(f"  --set {name}={','.join(map(str, values))}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lessonlens", description=__doc__)
    commands = parser.add_subparsers(required=True)
    folder = "folder"
    anywhere = "folder, JDBC URL or catalog:NAMESPACE"
    instant = {"type": _instant, "help": "ISO time; UTC unless it has an offset"}
    output = {"help": "new folder for the rows, as Parquet"}

    def add(command: Callable, **locations: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        arguments = commands.add_parser(name, help=purpose, description=purpose)
        arguments.set_defaults(command=command)
        for option, kind in locations.items():
            arguments.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=kind
            )
        return arguments

    arguments = add(run, inputs=anywhere, store=anywhere)
    arguments.add_argument(
        "--lane", action="append", choices=[lane.name for lane in LANES]
    )
    arguments.add_argument("--clock", **instant)
    arguments.add_argument(
        "--together", action="store_true", help="start the lanes at once"
    )
    arguments.add_argument(
        "--summaries", action="store_true", help="also summarise the lessons"
    )
    arguments.add_argument("--model-version", default=MODEL_VERSION)

    arguments = add(stream, landing="folder of the growing logs", store=folder)
    arguments.add_argument("job", choices=STREAMS)
    arguments.add_argument(
        "--inputs", help="where the dictionary is, if not in --landing"
    )
    arguments.add_argument("--interval", help="keep running, as in '5 minutes'")
    arguments.add_argument(
        "--batch-bytes", type=int, help="work off a backlog in such batches"
    )

    add(ingest, inputs=anywhere, store=folder)

    arguments = add(archive, inputs=anywhere, archive=folder)
    arguments.add_argument(
        "--since", type=date.fromisoformat, help="first UTC day to load"
    )

    arguments = add(apply_replies, inputs=anywhere, store=anywhere)
    arguments.add_argument("--after", **instant)
    arguments.add_argument("--clock", **instant)
    arguments.add_argument("--model-version", default=MODEL_VERSION)

    add(advance, inputs=anywhere, store=anywhere).add_argument("--clock", **instant)
    add(erase, learners="Parquet with user_id", store=anywhere).add_argument(
        "--clock", **instant
    )
    arguments = add(revise_words, inputs=anywhere, former_inputs=anywhere, store=folder)
    arguments.add_argument("--output", **output)
    add(migrate, inputs=folder, output=folder).add_argument("--clock", **instant)
    add(compact, store=folder).add_argument("table", choices=KEYED_TABLES)

    arguments = add(export, store=anywhere)
    arguments.add_argument("table", choices=[*KEYED_TABLES, *APPEND_ONLY_TABLES])
    arguments.add_argument("--output", **output)

    arguments = add(query, inputs=folder)
    arguments.add_argument("name", choices=get_named_queries(), metavar="NAME")
    arguments.add_argument(
        "--set", action="append", default=[], metavar="SETTING=VALUE"
    )
    arguments.add_argument("--output", **output)

    add(queries).add_argument(
        "name", nargs="?", choices=get_named_queries(), metavar="NAME"
    )
    return parser


def _get_default_params(function: Query) -> dict[str, object]:
    parameters = inspect.signature(function).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _parse_query_params(
    function: Query, assignments: Sequence[str]
) -> dict[str, object]:
    """A query's settings from text: whole numbers, times, or lists of them with commas between."""
    defaults = _get_default_params(function)
    settings = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise SystemExit(f"{function.__name__} has no setting {name!r}")
        values = tuple(
            int(part) if part.isdigit() else _instant(part) for part in text.split(",")
        )
        settings[name] = values if isinstance(defaults[name], tuple) else values[0]
    return settings


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _get_run_time(options: argparse.Namespace) -> datetime:
    return options.clock or datetime.now(timezone.utc)


def _open_tables(location: str) -> Database | Lakehouse | None:
    """The database or the namespace that ``location`` names; None for a folder."""
    if location.startswith("catalog:"):
        return Lakehouse(_get_spark_session(), location.removeprefix("catalog:"))
    if location.startswith("jdbc:"):
        options = {
            name.removeprefix(JDBC_OPTION_PREFIX).lower(): value
            for name, value in os.environ.items()
            if name.startswith(JDBC_OPTION_PREFIX)
        }
        return Database(_get_spark_session(), location, options)
    return None


def _open_inputs(location: str) -> Inputs:
    tables = _open_tables(location)
    return tables.inputs() if tables else read_inputs(_get_spark_session(), location)


def _open_store(location: str) -> Store:
    return _open_tables(location) or ParquetStore(_get_spark_session(), location)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show()
