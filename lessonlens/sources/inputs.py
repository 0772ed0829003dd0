"""Read-only access to the input tables, using their declared schemas."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.lanes import LANES, Lane
from lessonlens.operators.frames import (
    add_missing_columns,
    conform_to_schema,
    union_all,
)
from lessonlens.sources.schemas import INPUT_SCHEMAS, TIMESTAMP, schema


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


class Inputs:
    """Access to the input tables; ``table`` returns the DataFrame for a table name.

    Sources that partition their reads by time also provide ``replan``; see :meth:`planned_after`.
    """

    def __init__(
        self,
        table: Callable[[str], DataFrame],
        replan: Callable[[datetime], "Inputs"] | None = None,
    ):
        self.table = table
        self._planned_after = replan

    def planned_after(self, watermark: datetime | None) -> "Inputs":
        """Return the same inputs, partitioned to spread rows after ``watermark`` across tasks."""
        return (
            self._planned_after(watermark)
            if self._planned_after and watermark
            else self
        )

    def narrowed(
        self, column: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> "Inputs":
        """Return the inputs with ``filter_fn`` applied to every table that has ``column``."""

        def read_table(name: str) -> DataFrame:
            df = self.table(name)
            return filter_fn(df) if column in df.columns else df

        return Inputs(
            read_table,
            lambda watermark: self.planned_after(watermark).narrowed(column, filter_fn),
        )

    def words(self) -> DataFrame:
        """Return the dictionary table."""
        return self.table("words")

    def log(self, lane: Lane) -> DataFrame:
        """Return a lane's log, filtered to the lane's courses if it defines any."""
        log = self.table(lane.log)
        return (
            log.filter(F.col("course_id").isin(*lane.courses)) if lane.courses else log
        )

    def answers(self, lanes: Iterable[Lane] = LANES) -> DataFrame:
        """Union the answers of ``lanes`` in the common schema, using each lane's item key."""
        return union_all(
            to_common_schema(
                self.log(lane).withColumn(lane.item, lane.item_key()), lane
            )
            for lane in lanes
        )

    def whole_logs(self) -> DataFrame:
        """Union all logs in the common schema, without filtering courses or normalizing items."""
        return union_all(to_common_schema(self.table(lane.log), lane) for lane in LANES)

    def as_of(self, cutoff: datetime) -> "Inputs":
        """Return a point-in-time view that excludes rows received after ``cutoff``."""
        has_arrived = F.col("received_at") <= F.lit(cutoff)
        return self.narrowed("received_at", lambda df: df.filter(has_arrived))


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read the inputs from a folder of Parquet tables."""
    return Inputs(
        lambda name: spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            table_path(folder, name)
        )
    )


def conform_inputs(table: Callable[[str], DataFrame]) -> Inputs:
    """Cast source tables to the declared input schemas.

    A missing ``received_at`` column is filled with nulls, since the lane jobs do not require it.
    """
    optional_fields = schema(received_at=TIMESTAMP)
    return Inputs(
        lambda name: conform_to_schema(
            add_missing_columns(table(name), optional_fields), INPUT_SCHEMAS[name]
        )
    )


def stream_logs(
    spark: SparkSession, folder: str, static_inputs: Inputs, **options: str
) -> Inputs:
    """Read the answer logs as file streams and all other tables from ``static_inputs``.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits micro-batch size.
    """

    def read_table(name: str) -> DataFrame:
        if all(name != lane.log for lane in LANES):
            return static_inputs.table(name)
        reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(**options)
        return reader.parquet(table_path(folder, name))

    return Inputs(read_table)


def to_common_schema(log: DataFrame, lane: Lane, *extra_columns: str) -> DataFrame:
    """Project a log onto the schema shared by all lanes; the word or question becomes ``item``."""
    course_id = F.col("course_id") if lane.courses else F.lit(None).cast("long")
    return log.select(
        F.lit(lane.name).alias("lane"),
        "user_id",
        course_id.alias("course_id"),
        "lesson_id",
        F.col(lane.item).cast("string").alias("item"),
        "is_correct",
        "response_ms",
        "ts",
        "received_at",
        *extra_columns,
    )
