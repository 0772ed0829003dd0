"""Corpus table reader and DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.session import default_settings
from lessonlens.sources.inputs import table_path
from lessonlens.sources.scratch import materialize

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to a shared scratch table and clean up its upstream shuffle files.

    Downstream steps read from the table, so they survive executor loss, and a job only needs enough
    local disk for its largest step.
    """
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df, label)


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` and nest the input columns in a ``row`` struct to avoid name clashes."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(*aliased, F.struct("*").alias("row"))


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``columns``, replacing fields with the same name."""
    passthrough = (
        name for name in df.schema["row"].dataType.names if name.lower() not in columns
    )
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough),
        *(column.alias(name) for name, column in columns.items()),
    )


def with_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` as a column, replacing any of the same name."""
    packed = pack_rows(df, result=result)
    names = packed.schema["result"].dataType.names
    return unpack_rows(packed, **{name: F.col("result")[name] for name in names})


def deduplicate_by_key(df: DataFrame, *order_by: Column) -> DataFrame:
    """Keep the first packed row per ``key`` by ``order_by``, breaking ties by content hash."""
    window = Window.partitionBy("key").orderBy(
        *order_by, F.xxhash64(F.col("row").cast("string"))
    )
    return (
        df.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )
