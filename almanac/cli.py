"""Run any job from the command line: ``python -m almanac <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame

import almanac
from almanac.session import build_session

Job = Callable[..., DataFrame]

JOB_PACKAGES = tuple(
    f"almanac.{name}"
    for name in (
        "models",
        "operators",
        "plans",
        "reports",
        "series",
        "sources",
        "streaming",
    )
)

_parse_timestamp = {
    "root": "the folder that holds the store and all tables written by jobs",
    "run_id": "names this run's writes; give the id of a stopped run to finish it",
    "files_per_batch": "read at most this many input files per micro-batch",
    "screen": "hold back datasets with a changed file that is empty, an error page, the wrong series or cut off",
    "probe": "ask the store about every key first, and write again what was deleted or altered",
    "catch_up": "also revise datasets whose files other jobs have stored but not released",
    "announced_only": "look only at datasets that jobs have uploaded to since their last revision",
    "keys": "a Parquet table of the buckets and object keys to look at",
    "close_week": "take the newest week for complete and publish it now",
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_OPTION_TYPES = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: _instant,
}


def find_jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Job]:
    """Discover the jobs in ``packages``, keyed by name. A job is a function ``<name>_job(spark, data_dir, ...)``."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if name.endswith("_job"):
                    jobs[name.removesuffix("_job")] = function
    return dict(sorted(jobs.items()))


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter after ``spark`` and ``data_dir`` that has a supported type."""
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        param_type = (typing.get_args(hints[name]) or (hints[name],))[0]
        option = "--" + name.replace("_", "-")
        if param_type is bool:
            parser.add_argument(
                option, action="store_true", help=_parse_timestamp.get(name)
            )
        elif isinstance(param_type, type) and param_type in _OPTION_TYPES:
            parser.add_argument(
                option,
                type=_OPTION_TYPES[param_type],
                nargs="+" if typing.get_origin(hints[name]) is Sequence else None,
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=_parse_timestamp.get(name, "default: %(default)s"),
            )


def build_parser(packages: Sequence[str] = JOB_PACKAGES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="almanac", description=almanac.__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        _add_job_arguments(command, job)
        command.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    """Run one job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    spark_conf = dict(options.pop("conf") or ())
    result_df = job(build_session(settings=spark_conf), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
