"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from modelcensus.functions.times import as_utc
from modelcensus.jobs import Job, discover_jobs, get_job_description
from modelcensus.plans.ingest.artifact_folders import artifact_folder_scan
from modelcensus.session import build_session
from modelcensus.sources.registry import Registry
from modelcensus.sources.scratch import Folder

MAX_DISPLAY_CHARS = 40

# Options that default to the current time.
TIMESTAMP_OPTIONS = ("extracted_at", "refreshed_at", "as_of")

# Options that cannot be inferred, so the user must provide them.
REQUIRED_OPTIONS = ("host", "exported_at", "cutoff")


def timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    return as_utc(datetime.fromisoformat(text))


# argparse settings by parameter type. Parameters of other types are only available from Python.
ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    datetime: {"type": timestamp, "metavar": "TIME"},
    Folder: {"metavar": "FOLDER", "required": True},
}
NAME_LIST_KWARGS = {"nargs": "+", "metavar": "NAME"}


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    now = datetime.now(UTC).replace(microsecond=0)
    option_names = []
    for name, parameter in inspect.signature(job).parameters.items():
        is_name_list = Iterable[str] in getattr(parameter.annotation, "__args__", ())
        kwargs = (
            NAME_LIST_KWARGS
            if is_name_list
            else ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)
        )
        if parameter.kind is parameter.KEYWORD_ONLY and kwargs is not None:
            default = now if name in TIMESTAMP_OPTIONS else parameter.default
            if name in REQUIRED_OPTIONS:
                default = None
                kwargs = kwargs | {"required": True}
            help_text = None if default is None else "default: %(default)s"
            subparser.add_argument(
                "--" + name.replace("_", "-"), default=default, help=help_text, **kwargs
            )
            option_names.append(name)
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    subparser.add_argument(
        "--show", type=int, default=10, metavar="ROWS", help="rows to print"
    )
    subparser.set_defaults(job=job, option_names=option_names)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="modelcensus", description="Report on a model registry."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in (*discover_jobs().values(), artifact_folder_scan):
        subparser = subparsers.add_parser(
            job.__name__, help=get_job_description(job), description=job.__doc__
        )
        if job is artifact_folder_scan:
            subparser.add_argument(
                "source", help="the root folder of the artifact store"
            )
        else:
            subparser.add_argument(
                "source", help="the folder that holds the export's tables"
            )
            subparser.add_argument(
                "--format", choices=("parquet", "orc", "json"), default="parquet"
            )
        _add_job_options(subparser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then optionally save and print its result."""
    source = args.source
    if "format" in args:
        source = Registry(spark, source, args.format)
    options = {name: getattr(args, name) for name in args.option_names}
    result_df = args.job(spark, source, **options)
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    if args.show:
        result_df.show(args.show, truncate=MAX_DISPLAY_CHARS)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the job in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("modelcensus").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            run(spark, args)
        except (AnalysisException, ValueError) as error:
            sys.exit(f"modelcensus: error: {error}")
