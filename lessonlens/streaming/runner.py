"""Helpers for starting streaming jobs and backfilling them from historical logs."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lessonlens.clocks import APRIL_1, MARCH_1
from lessonlens.functions.times import period_conditions
from lessonlens.lanes import Lane
from lessonlens.session import default_settings
from lessonlens.sources.inputs import Inputs, read_inputs, stream_logs, table_path
from lessonlens.sources.store import ParquetStore, create_scratch_store

# State grows with key cardinality, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

StreamingJob = Callable[[Inputs, ParquetStore], StreamingQuery]


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    store: ParquetStore,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a query that passes each micro-batch's new or updated rows to ``write_batch``.

    The query triggers every ``interval``, such as ``"5 minutes"``. Without an interval, it processes
    the available files and stops. The checkpoint is kept in ``store`` alongside the tables, and
    they must be moved or reset together. After a crash, the last batch may be replayed.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with default_settings(store.spark, _state_defaults(store.spark)):
        return writer.start(checkpointLocation=store.path(f"{name}_progress"))


def backfill(
    spark: SparkSession,
    data_dir: str,
    lanes: Sequence[Lane],
    job: StreamingJob,
    cutoffs: Sequence[datetime] = (MARCH_1, APRIL_1),
) -> ParquetStore:
    """Replay the full logs through a job into a new store, one period at a time in arrival order.

    The job stops after each period and restarts once the next period's files have landed.
    """
    history = read_inputs(spark, data_dir)
    store = create_scratch_store(spark, "stream")
    landing_dir = store.path("landing")
    for period_filter in period_conditions("received_at", cutoffs):
        for lane in lanes:
            period_df = history.table(lane.log).filter(period_filter)
            period_df.write.parquet(table_path(landing_dir, lane.log), mode="append")
        job(stream_logs(spark, landing_dir, history), store).awaitTermination()
    return store


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default settings for a streaming query to inherit from the session at startup."""
    defaults = dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition opens a state store, and the default of 200 overloads one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
