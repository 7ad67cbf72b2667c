"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from shelfmark.jobs import (
    cleaning,
    editing,
    learning,
    loading,
    network,
    quality,
    querying,
    reports,
    streams,
    upkeep,
)
from shelfmark.session import build_session
from shelfmark.sources.tables import DataDir

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    loading,
    cleaning,
    editing,
    querying,
    quality,
    upkeep,
    reports,
    network,
    learning,
    streams,
)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run a job, then show the first rows or save the full result."""
    parser = _build_parser(jobs)
    args = vars(parser.parse_args(argv))
    job = jobs[args.pop("job")]
    n_rows, output_path, file_format = (
        args.pop(name) for name in ("show", "save", "format")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)

    try:
        result_df = job(build_session(), **args)
    except FileNotFoundError as error:
        parser.error(str(error))
    if output_path:
        result_df.write.save(output_path, file_format)
    else:
        result_df.show(n_rows, truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfmark", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        group = subparser.add_argument_group("result")
        group.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        group.add_argument(
            "--save", metavar="FOLDER", help="write all rows to a new folder"
        )
        group.add_argument("--format", choices=["parquet", "json"], default="parquet")
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = _ARGUMENT_OPTIONS_BY_TYPE[parameter.annotation]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
        return
    default_help = None if parameter.default is None else "default: %(default)s"
    help_text = "; ".join(filter(None, [options.get("help"), default_help]))
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, **{**options, "default": parameter.default, "help": help_text}
    )


def _row_limit(text: str) -> int | None:
    if text == "all":
        return None
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(
            f"expected a number of rows or 'all', not {text!r}"
        )
    return int(text)


_ARGUMENT_OPTIONS_BY_TYPE: dict[Any, dict[str, Any]] = {
    DataDir: {"nargs": "+", "help": "folders of tables, searched in order"},
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": _row_limit, "help": "a number, or 'all'"},
    Sequence[int] | None: {"type": int, "nargs": "+"},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime.date: {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Mapping[str, Any]
    | None: {"type": json.loads, "help": "a JSON object of names and values"},
}
