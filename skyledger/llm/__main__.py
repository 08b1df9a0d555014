"""``python -m skyledger.llm JOB FOLDER``: run one job on a directory of corpus tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.llm import jobs
from skyledger.session import build_session

JOBS = (
    jobs.simhash_groups,
    jobs.benchmark_overlap,
    jobs.toxicity_scores,
    jobs.secret_findings,
    jobs.embedding_groups,
    jobs.license_labels,
    jobs.url_verdicts,
    jobs.document_token_counts,
    jobs.token_digests,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and either write its full result as Parquet or print the first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m skyledger.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="folder of the corpus tables")
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    result_df = arguments.job(spark or build_session(), arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=100)


if __name__ == "__main__":
    main()
