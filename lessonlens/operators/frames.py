"""DataFrame helpers for unions, joins, schema alignment, partitioning and caching."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from lessonlens.session import default_settings

# Let adaptive query execution (AQE) size cached partitions, and hence the files written from them.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return rows.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in keys}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def add_missing_columns(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Add missing ``schema`` columns, filled with their default or null. Extra columns are kept."""
    existing_cols = set(rows.columns)
    return rows.withColumns(
        {
            field.name: F.lit((defaults or {}).get(field.name)).cast(field.dataType)
            for field in schema
            if field.name not in existing_cols
        }
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. A missing column raises an error."""
    return rows.selectExpr(
        *(_cast_to_field(f"`{field.name}`", field) for field in schema)
    )


def single_row(schema: StructType, values: Mapping[str, object]) -> pa.Table:
    """Build a single-row Arrow table. A DataFrame created from it needs no Python workers."""
    return pa.Table.from_pylist([values], to_arrow_schema(schema))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer prune the joins and unions using it."""
    null_exprs = ", ".join(_cast_to_field("NULL", field) for field in schema)
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def hash_repartition(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash rows across all shuffle partitions before a compute-heavy step on small data.

    The explicit partition count prevents AQE from coalescing the small partitions.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *columns)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan only if it has too few splits to parallelize expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def partition_into_blocks(
    rows: DataFrame, columns: Sequence[str], rows_per_block: int
) -> DataFrame:
    """Hash rows into numbered blocks of about ``rows_per_block``, with at least one block per core.

    Rows with equal ``columns`` values share a ``block``, and each block is one partition. This
    triggers a count, so the input should be cheap to read.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, ceil(rows.count() / rows_per_block))
    with_block_id = rows.withColumn(
        "block", F.pmod(F.hash(*columns), F.lit(num_blocks))
    )
    return with_block_id.repartitionById(num_blocks, "block")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    with default_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _cast_to_field(sql_expr: str, field: StructField) -> str:
    return f"CAST({sql_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
