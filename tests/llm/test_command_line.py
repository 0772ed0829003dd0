"""Tests for the operators' command-line interface."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lessonlens.llm.__main__ import JOBS, main
from lessonlens.llm.tables import read_table


def test_job_writes_output_without_overwriting(spark, small_dir, tmp_path):
    args = ["conversation_texts", small_dir, str(tmp_path / "chats")]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    [n_turns] = spark.read.parquet(args[-1]).agg(F.sum("n_turns")).first()
    assert n_turns == read_table(spark, small_dir, "conversations").count()


def test_help_describes_each_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"{name}: {job.__doc__}" in help_text for name, job in JOBS.items())
