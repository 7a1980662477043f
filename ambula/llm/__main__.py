"""``python -m ambula.llm JOB --input FOLDER --output FOLDER`` runs one corpus job and writes its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from ambula.llm import queries
from ambula.scratch import workspace
from ambula.session import build_session

JOBS = (
    queries.document_shards,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.nearest_vectors,
    queries.benchmark_contamination,
    queries.licence_labels,
    queries.repeated_passages,
    queries.sampled_pieces,
    queries.near_duplicate_groups,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(
        prog="python -m ambula.llm", description="Spark jobs for training corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("--input", required=True, help="the folder of tables")
        job_parser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = build_session()
    with workspace(spark):
        options.job(spark, options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
