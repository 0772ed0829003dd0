"""Run one operator on a directory of tables: ``python -m lessonlens.llm JOB INPUTS OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lessonlens.llm import queries
from lessonlens.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.document_languages,
        queries.exact_copies,
        queries.near_copies,
        queries.unrepeated_words,
        queries.document_licenses,
        queries.source_mixture,
        queries.token_digests,
        queries.conversation_texts,
        queries.embedding_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet. Fails if the output directory already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m lessonlens.llm",
        description="Apply a training-data operator to a folder of Parquet tables.",
        epilog="jobs:\n"
        + "\n".join(f"  {name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("inputs", help="the folder that holds the tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    JOBS[args.job](spark, args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
