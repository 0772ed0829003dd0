"""A single archive table for all answer logs, partitioned by lane and arrival date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from lessonlens.functions.times import utc_date
from lessonlens.operators.frames import conform_to_schema, empty_frame, union_all
from lessonlens.sources.commits import list_finished_commits, write_commit
from lessonlens.sources.files import list_paths
from lessonlens.sources.schemas import (
    BOOLEAN,
    LEARNER_COURSE_LESSON,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)

_PARTITION_COLUMNS = ("lane", "arrival_date")
_SCHEMA = schema(
    **LEARNER_COURSE_LESSON,
    item=STRING,
    is_correct=BOOLEAN,
    response_ms=LONG,
    ts=TIMESTAMP,
    received_at=TIMESTAMP,
    lane=STRING,
    arrival_date=DateType(),
)


class Archive:
    """An answer archive that reads each partition from the latest finished commit containing it.

    This makes loads atomic and idempotent. Overwriting partitions in place would lose data if the
    job failed between deleting the old files and moving in the new ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def load(self, answers: DataFrame) -> None:
        """Replace the partitions present in ``answers``, leaving the others unchanged."""
        df = conform_to_schema(
            answers.withColumn("arrival_date", utc_date("received_at")), _SCHEMA
        )
        # Rebalance so that small partitions become one file and large ones are split across tasks.
        write_commit(
            df.hint("rebalance", *_PARTITION_COLUMNS),
            self.folder,
            partition_by=_PARTITION_COLUMNS,
        )

    def read(self) -> DataFrame:
        """Return the current rows. Filters on lane and arrival date use partition pruning."""
        seen_partitions: set[str] = set()
        dfs = [empty_frame(self.spark, _SCHEMA)]
        for commit in reversed(list_finished_commits(self.spark, self.folder)):
            paths = list_paths(self.spark, f"{commit.path}/lane=*/arrival_date=*")
            partitions = {
                path.removeprefix(commit.path) for path in paths
            } - seen_partitions
            seen_partitions |= partitions
            if partitions:
                reader = self.spark.read.schema(_SCHEMA).option("basePath", commit.path)
                dfs.append(
                    reader.parquet(
                        *(commit.path + partition for partition in sorted(partitions))
                    )
                )
        return union_all(dfs)
