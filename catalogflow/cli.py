"""Command-line interface for listing jobs, running them and locating output files."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame

from catalogflow import plans, streaming
from catalogflow.functions.html_tables import Selector
from catalogflow.session import build_session
from catalogflow.sources.manifests import Output, current_folders

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: public `plans` and `streaming` functions mapping a data_dir or path to a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                has_job_params = list(signature.parameters)[:2] in (
                    ["spark", "data_dir"],
                    ["spark", "path"],
                )
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if (
                    is_public_definition
                    and has_job_params
                    and signature.return_annotation is DataFrame
                ):
                    jobs[name] = function
    return jobs


def parse_job_settings(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse 'name=value' pairs into keyword arguments. String settings are kept as is; others are parsed as JSON."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    settings = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it has {', '.join(parameters) or 'none'}"
            )
        annotation = parameters[name].annotation
        is_string = annotation in (str, str | None) or (
            annotation == Selector and not value.startswith("[")
        )
        settings[name] = value if is_string else json.loads(value)
    return settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run the catalogue CLI."""
    parser = argparse.ArgumentParser(
        prog="catalogflow", description="Keep a hand-labelled catalogue up to date."
    )
    run_command(parser, discover_jobs(), argv)


def run_command(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Job], argv: Sequence[str] | None
) -> None:
    """Parse the arguments and run the selected subcommand."""
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run_cmd = subparsers.add_parser("run", help="run one job")
    run_cmd.add_argument("job", choices=jobs, metavar="JOB")
    run_cmd.add_argument(
        "data_dir",
        help="the folder of the input tables, or the path that the job takes instead",
    )
    run_cmd.add_argument(
        "settings",
        nargs="*",
        metavar="NAME=VALUE",
        help="such as out_dir=/catalogue or month=202607",
    )
    run_cmd.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    where_cmd = subparsers.add_parser(
        "where", help="name the folders that hold the current files of an output"
    )
    where_cmd.add_argument(
        "output", help="such as /catalogue/labelled_csv/snapshot_month=202607"
    )
    abandoned_cmd = subparsers.add_parser(
        "abandoned", help="name the folders that killed writers left in an output"
    )
    abandoned_cmd.add_argument("output", help="such as /catalogue/ranking")
    abandoned_cmd.add_argument(
        "--days",
        type=float,
        default=7,
        help="leave out younger ones, whose writers may still run",
    )
    args = parser.parse_args(argv)

    if args.command == "abandoned":
        for folder in Output(build_session(), args.output).abandoned_writes(
            timedelta(days=args.days)
        ):
            print(folder)
        return
    if args.command == "where":
        print(*current_folders(build_session(), args.output), sep="\n")
        return
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return
    try:
        settings = parse_job_settings(jobs[args.job], args.settings)
    except ValueError as error:
        run_cmd.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("catalogflow").setLevel(logging.INFO)
    result_df = jobs[args.job](build_session(), args.data_dir, **settings)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()
