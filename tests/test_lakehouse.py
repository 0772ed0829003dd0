"""Tests for Spark catalog tables, limited to what the built-in table formats support."""

from uuid import uuid4

import pytest
from pyspark.errors import UnsupportedOperationException

from lessonlens.cli import main
from lessonlens.lanes import MATH
from lessonlens.sources.lakehouse import Lakehouse
from lessonlens.sources.schemas import (
    LONG,
    MATH_QUESTION_INSIGHTS,
    STRING,
    TableSpec,
    schema,
)
from tests.support import at, create_df, rows

NOTES = TableSpec("notes", schema(id=LONG, note=STRING), key=("id",))


@pytest.fixture
def lakehouse(spark):
    namespace = f"lake_{uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace}")
    return Lakehouse(spark, namespace)


def test_lane_reads_log_with_narrower_types_and_no_ingestion_timestamp(
    spark, lakehouse, store
):
    ddl = "user_id int, lesson_id int, question_id int, is_correct boolean, response_ms int"
    log_df = create_df(spark, f"{ddl}, ts timestamp", [(1, 10, 7, True, 500, at(0))])
    log_df.write.saveAsTable(f"{lakehouse.namespace}.{MATH.log}")
    inputs = f"catalog:{lakehouse.namespace}"
    main(["run", "--lane", "math", "--inputs", inputs, "--store", store.folder])
    stored_df = store.table(MATH_QUESTION_INSIGHTS).read()
    assert rows(stored_df, "question_id", "avg_response_ms") == [("7", 500.0)]


def test_creates_missing_table(lakehouse):
    stored_df = lakehouse.table(NOTES).read()
    assert stored_df.schema == NOTES.schema and stored_df.isEmpty()


def test_schema_evolution_adds_missing_columns_and_keeps_extra_columns(
    spark, lakehouse
):
    table_name = f"{lakehouse.namespace}.{NOTES.name}"
    create_df(spark, "id long, owner string", [(1, "x")]).write.saveAsTable(table_name)
    assert rows(lakehouse.table(NOTES).read()) == [(1, None)]
    assert rows(spark.table(table_name)) == [(1, "x", None)]


def test_upsert_raises_when_format_does_not_support_merge(spark, lakehouse):
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        lakehouse.table(NOTES).upsert(create_df(spark, NOTES.schema, [(1, "hello")]))
