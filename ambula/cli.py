"""Command-line interface: ``python -m ambula <job> --input <location> [--output <location>] [options]``.

Each job's options are derived from the keyword parameters of its function.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from ambula.jobs import JOBS
from ambula.scratch import workspace
from ambula.session import build_session
from ambula.sources.jdbc import Database
from ambula.sources.store import save
from ambula.streaming.runtime import Pace

# argparse settings for parameters that are required or whose type cannot be inferred from their default.
_CLI_OPTIONS = {
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the moment that counts as now (default: the current time)",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "learn before this time, score from it on",
    },
    "year": {"type": int, "required": True},
    "day": {"required": True, "help": "a date such as 2025-06-16"},
    "term": {"required": True},
    "terms": {"nargs": "+", "required": True},
    "query": {"help": "a Spark SQL query"},
    "database": {"help": "the catalog database to create"},
    "model": {"help": "where the trained model was saved"},
    "history": {"help": "Parquet files of an existing audit log"},
    "names": {"nargs": "+", "metavar": "TABLE"},
    "bill_ids": {"nargs": "+", "type": int, "metavar": "ID"},
    "room_ids": {"nargs": "+", "type": int, "metavar": "ID"},
}
_PLAIN_TYPES = (int, str, Decimal)


def _add_job_parser(subparsers, job_name: str) -> None:
    description = inspect.getdoc(JOBS[job_name]).replace("%", "%%")
    parser = subparsers.add_parser(
        job_name,
        help=description.splitlines()[0],
        description=description,
        argument_default=argparse.SUPPRESS,
    )
    parameters = inspect.signature(JOBS[job_name]).parameters
    parser.add_argument("--input", required=True, help="where the tables are")
    parser.add_argument(
        "--output",
        required="output" in parameters,
        help="where to write; a report prints without it",
    )
    for parameter in parameters.values():
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.name in _CLI_OPTIONS:
            parser.add_argument(
                flag,
                **{"required": parameter.default is parameter.empty}
                | _CLI_OPTIONS[parameter.name],
            )
        elif isinstance(parameter.default, _PLAIN_TYPES):
            parser.add_argument(
                flag, type=type(parameter.default), help=f"default: {parameter.default}"
            )
    if "pace" in parameters:
        parser.add_argument(
            "--interval",
            help='keep running and look for new files this often, such as "1 minute"',
        )
        parser.add_argument(
            "--max-bytes",
            type=int,
            help="about how much input one micro-batch may take",
        )
        parser.add_argument(
            "--max-requests", type=int, help="how many requests one commit may decide"
        )
    if job_name == "extract_database":
        parser.add_argument(
            "--properties",
            type=Path,
            help="a file of name=value JDBC options, such as the login",
        )
        parser.add_argument(
            "--server-names",
            nargs="+",
            metavar="TABLE=NAME",
            help="tables named otherwise there",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ambula", description="Spark jobs for outpatient care data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name in JOBS:
        _add_job_parser(subparsers, job_name)
    return parser


def _parse_key_value_pairs(lines: Sequence[str]) -> dict[str, str]:
    return dict(
        line.split("=", 1)
        for line in lines
        if line.strip() and not line.startswith("#")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Write jobs commit to ``--output``; reports are saved there, or printed if it is omitted."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    source = options.pop("input")
    parameters = inspect.signature(JOBS[job_name]).parameters
    if "as_of" in parameters:
        options.setdefault("as_of", datetime.now())
    if "pace" in parameters:
        pace_keys = [field.name for field in fields(Pace) if field.name in options]
        options["pace"] = Pace(**{key: options.pop(key) for key in pace_keys})
    if job_name == "extract_database":
        properties = (
            options.pop("properties").read_text().splitlines()
            if "properties" in options
            else ()
        )
        source = Database(
            source,
            _parse_key_value_pairs(properties),
            _parse_key_value_pairs(options.pop("server_names", ())),
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ambula").setLevel(logging.INFO)
    spark = build_session()
    with workspace(spark):
        if "output" in parameters:
            JOBS[job_name](spark, source, **options)
        elif output := options.pop("output", None):
            save(spark, output, **{job_name: JOBS[job_name](spark, source, **options)})
        else:
            JOBS[job_name](spark, source, **options).show(50, truncate=False)
