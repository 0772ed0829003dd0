"""Ingestion jobs: load exported lines, archive the logs and deduplicate answers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lessonlens.clocks import APRIL_1, APRIL_8
from lessonlens.lanes import LANES, SYNONYM
from lessonlens.operators.frames import cached, union_all, ensure_min_partitions
from lessonlens.sources.archive import Archive
from lessonlens.sources.inputs import to_common_schema, read_inputs
from lessonlens.sources.json_lines import ACCEPTED, parse_lines
from lessonlens.sources.schemas import INPUT_SCHEMAS, LONG, STRING, TableSpec
from lessonlens.sources.scratch import materialize, scratch_folder
from lessonlens.sources.store import ParquetStore, create_scratch_store

LOADED_LOGS = {
    lane: TableSpec(
        f"loaded_{lane.log}",
        StructType([StructField("line_id", LONG), *INPUT_SCHEMAS[lane.log]]),
        key=("line_id",),
    )
    for lane in LANES
}
QUARANTINE = TableSpec(
    "quarantined_lines",
    StructType([*INPUT_SCHEMAS["attempt_lines"], StructField("outcome", STRING)]),
    key=("line_id",),
)


def load_lines(lines: DataFrame, store: ParquetStore) -> None:
    """Append valid lines to their lane's table and quarantine the rest with a rejection reason.

    Lines whose id is already stored are skipped, so a load is idempotent and can be resumed.
    """
    specs = {lane.name: spec for lane, spec in LOADED_LOGS.items()} | {
        QUARANTINE.name: QUARANTINE
    }
    tables = {name: store.append_only(spec) for name, spec in specs.items()}

    # Filter on the id range so that the scan can skip files from unrelated loads.
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    stored_ids = union_all(table.read().select("line_id") for table in tables.values())
    ids_in_range = stored_ids.filter(F.col("line_id").between(min_id, max_id))
    new_lines = ensure_min_partitions(lines).join(ids_in_range, "line_id", "left_anti")

    is_accepted = F.col("outcome") == ACCEPTED
    destination = F.when(is_accepted, F.col("lane")).otherwise(QUARANTINE.name)
    quarantined_payload = F.when(~is_accepted, F.col("payload"))
    with cached(
        parse_lines(new_lines).withColumn("payload", quarantined_payload)
    ) as parsed:
        if parsed.count():
            for name, table in tables.items():
                table.append(parsed.filter(destination == name))


def read_loaded_lines(store: ParquetStore) -> DataFrame:
    """Return every stored line with its outcome and, if it was accepted, its parsed values."""
    accepted = union_all(
        to_common_schema(store.append_only(spec).read(), lane, "line_id")
        for lane, spec in LOADED_LOGS.items()
    ).drop("received_at")
    value_columns = accepted.drop("line_id", "lane").columns
    rejected = store.append_only(QUARANTINE).read().select("line_id", "lane", "outcome")
    return accepted.select(
        "line_id", "lane", F.lit(ACCEPTED).alias("outcome"), *value_columns
    ).unionByName(rejected, allowMissingColumns=True)


def ingest_attempt_lines(
    spark: SparkSession, data_dir: str, num_deliveries: int = 2
) -> DataFrame:
    """Load the exported lines ``num_deliveries`` times and return the outcome of each line.

    One row per line, regardless of redelivery. Its ``outcome`` is either ``accepted``, with the
    typed values, or the quarantine reason: ``unknown_lane``, ``malformed`` or ``bad_field``.
    """
    lines = read_inputs(spark, data_dir).table("attempt_lines")
    store = create_scratch_store(spark, "ingest")
    for _ in range(num_deliveries):
        load_lines(lines, store)
    return read_loaded_lines(store)


def archive_attempt_logs(
    spark: SparkSession,
    data_dir: str,
    first_load_end: datetime = APRIL_8,
    second_load_start: datetime = APRIL_1,
) -> DataFrame:
    """Archive the logs in two overlapping loads bounded at UTC midnight and return daily stats.

    One row per lane and arrival date, read back from the archive, with the answer count, distinct
    learner and item counts, and event time range. Dates covered by both loads are stored once.
    """
    logs = read_inputs(spark, data_dir).whole_logs()
    archive = Archive(spark, scratch_folder(spark, "archive"))
    archive.load(logs.filter(F.col("received_at") < F.lit(first_load_end)))
    archive.load(logs.filter(F.col("received_at") >= F.lit(second_load_start)))
    daily_groups = archive.read().groupBy("lane", "arrival_date")
    return daily_groups.agg(
        F.count("*").alias("attempts"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item").alias("items"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def deduplicate_answers(log: DataFrame) -> DataFrame:
    """Return one row per answer, with its earliest arrival time and delivery count."""
    dedup_keys = [name for name in log.columns if name != "received_at"]
    return log.groupBy(*dedup_keys).agg(
        F.min("received_at").alias("received_at"), F.count("*").alias("copies")
    )


def deduplicate_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated synonym log.

    Devices resend some answers, which inflates every measure. In every course, rows that differ
    only in ``received_at`` are merged, keeping the earliest arrival and the number of ``copies``.
    """
    log = read_inputs(spark, data_dir).table(SYNONYM.log)
    return materialize(deduplicate_answers(log), "distinct-attempts")
