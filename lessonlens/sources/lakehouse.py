"""Spark catalog tables as the source for logs and the sink for insights.

Logs can be in any format. Insight tables need a format that supports ``MERGE INTO``, such as Delta
Lake or Apache Iceberg, which also handles write conflicts, compaction and cleanup of old files.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.merge import MergeIntoWriter
from pyspark.sql.types import StructField, StructType

from lessonlens.operators.frames import conform_to_schema, filter_not_null, single_row
from lessonlens.sources.inputs import Inputs, conform_inputs
from lessonlens.sources.schemas import TableSpec


class Lakehouse:
    """Access to the tables in a catalog ``namespace``, such as ``lake.insights``."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace

    def inputs(self) -> Inputs:
        """Return the input tables."""
        return conform_inputs(lambda name: self.spark.table(f"{self.namespace}.{name}"))

    def table(self, spec: TableSpec) -> "LakehouseTable":
        """Get the table for ``spec`` or create it in the default format; add missing columns."""
        name = f"{self.namespace}.{spec.name}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_to_ddl(spec.schema)})")
        existing_columns = self.spark.table(name).columns
        missing_fields = [
            field for field in spec.schema if field.name not in existing_columns
        ]
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({_to_ddl(missing_fields)})"
            )
        return LakehouseTable(self.spark, name, spec)


class LakehouseTable:
    """A keyed table in a :class:`Lakehouse`."""

    def __init__(self, spark: SparkSession, name: str, spec: TableSpec):
        self.spark = spark
        self.name = name
        self.spec = spec

    def read(self) -> DataFrame:
        """Return the current rows."""
        return conform_to_schema(self.spark.table(self.name), self.spec.schema)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows using null-safe key matching. Nulls overwrite stored values."""
        columns = self.spec.schema.names
        update_columns = [name for name in columns if name not in self.spec.insert_only]
        writer = self._update_matches(
            conform_to_schema(df, self.spec.schema), update_columns
        )
        writer.whenNotMatched().insert(
            {name: F.col(f"source.{name}") for name in columns}
        ).merge()

    def put(self, row: Mapping[str, object]) -> None:
        """Upsert a single row. The table format handles concurrent writers."""
        self.upsert(self.spark.createDataFrame(single_row(self.spec.schema, row)))

    def update(self, changes: DataFrame) -> None:
        """Update existing rows with the columns of ``changes``, ignoring null or unmatched keys."""
        self._update_matches(
            filter_not_null(changes, *self.spec.key), changes.columns
        ).merge()

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows that match a row of ``keys_df`` on all its columns. Nulls never match."""
        distinct_keys = filter_not_null(keys_df, *keys_df.columns).distinct()
        self._merge_on(distinct_keys, keys_df.columns).whenMatched().delete().merge()

    def _update_matches(
        self, source_df: DataFrame, update_columns: Iterable[str]
    ) -> MergeIntoWriter:
        key = self.spec.key
        assignments = {
            name: F.col(f"source.{name}") for name in update_columns if name not in key
        }
        return self._merge_on(source_df, key).whenMatched().update(assignments)

    def _merge_on(
        self, source_df: DataFrame, columns: Iterable[str]
    ) -> MergeIntoWriter:
        condition = " AND ".join(
            f"{self.spec.name}.{name} <=> source.{name}" for name in columns
        )
        return source_df.alias("source").mergeInto(self.name, F.expr(condition))


def _to_ddl(fields: Iterable[StructField]) -> str:
    return StructType(list(fields)).toDDL()
