"""Helpers for building small inputs and comparing results."""

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lessonlens.sources.schemas import INPUT_SCHEMAS, LONG, STRING, TIMESTAMP, schema

SCHEMAS = INPUT_SCHEMAS | {
    "job_runs_legacy": schema(
        id=LONG,
        job_name=STRING,
        status=STRING,
        finished_at=TIMESTAMP,
        error_message=STRING,
    )
}


def at(minute):
    """Return the timestamp ``minute`` minutes after 2024-01-01 10:00 UTC."""
    return datetime(2024, 1, 1, 10, tzinfo=timezone.utc) + timedelta(minutes=minute)


def create_arrow_table(spark_schema, data):
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in data]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(spark, spark_schema, data):
    """Create a DataFrame from tuples; ``spark_schema`` is a StructType or a DDL string."""
    spark_schema = (
        StructType.fromDDL(spark_schema)
        if isinstance(spark_schema, str)
        else spark_schema
    )
    return spark.createDataFrame(create_arrow_table(spark_schema, data))


def append_input_file(folder, name, data):
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(SCHEMAS[name], data), table_dir / f"{uuid4().hex}.parquet"
    )


def write_inputs(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def rows(df, *columns):
    """Collect a DataFrame as a list of tuples, with UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance."""

    def sort_key(row):
        return [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        row = [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]
