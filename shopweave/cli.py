"""Command-line interface with one subcommand per job and one argument per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from shopweave.plans import (
    campaigns,
    cleaning,
    documents,
    graph,
    ingest,
    learning,
    loads,
    quality,
    recommendations,
    search,
    social,
    stored,
    streams,
)
from shopweave.session import build_session
from shopweave.sources.formats import FORMATS

_JOB_MODULES = (
    ingest,
    quality,
    cleaning,
    documents,
    graph,
    loads,
    campaigns,
    recommendations,
    search,
    stored,
    social,
    learning,
    streams,
)

_PARAMETER_HELP = {
    "source": "folder of raw inputs",
    "export_folder": "folder of exported files",
    "model": "location of a stored model",
    "location": "where to store the tables that the job writes",
    "plain_text": "do not gzip the exported files",
    "as_of": "the UTC time to report for (default: now)",
    "every": "keep running and look for new files at this interval, such as '1 minute'",
    "k": "length of the ranking",
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Map command names to the public functions that take ``spark`` and return a DataFrame."""
    return {
        name.replace("_", "-"): job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(job).parameters
        and inspect.signature(job).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shopweave", description="Run a Shopweave job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=list(FORMATS), default="parquet", help="of --output"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print without --output"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> None:
    """Run one job. On failure, exit with an error rather than produce an empty result."""
    arguments = vars(build_parser(modules).parse_args(argv))
    job, output, file_format, num_rows = (
        arguments.pop(key) for key in ("job", "output", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopweave").setLevel(logging.INFO)

    result = job(spark or build_session(), **arguments)
    if output:
        FORMATS[file_format].writer(result).save(output)
    else:
        result.show(num_rows, truncate=False)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a CLI argument: positional if it has no default, a flag if boolean.

    ``location`` is required because temporary storage is removed when the command exits.
    """
    arg_type, *_ = get_args(parameter.annotation) or (parameter.annotation,)
    help_text = _PARAMETER_HELP.get(parameter.name, "")
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type, help=help_text)
    elif parameter.name == "location":
        parser.add_argument(option, required=True, help=help_text)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true", help=help_text)
    else:
        default_help = "" if parameter.default is None else " (default: %(default)s)"
        parser.add_argument(
            option,
            type=arg_type,
            default=parameter.default,
            help=help_text + default_help,
        )
