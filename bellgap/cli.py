"""Command-line interface with one subcommand per job and an option per keyword argument."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date, datetime, time
from typing import Any, get_args, get_origin

from bellgap import models, plans, streaming
from bellgap.columns import SchemaError
from bellgap.session import build_session
from bellgap.settings import GapRule

JOBS: dict[str, Callable] = {
    name: getattr(package, name)
    for package in (plans, streaming, models)
    for name in package.__all__
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the job named in `argv`, show or save its result, and return the exit status."""
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    data_dir = options.pop("data_dir")
    output_path = options.pop("save_to")
    if "rule" in inspect.signature(job).parameters:
        rule_kwargs = {field.name: options.pop(field.name) for field in fields(GapRule)}
        try:
            options["rule"] = GapRule(**rule_kwargs)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bellgap").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), data_dir, **options)
    except (FileNotFoundError, SchemaError) as error:
        print(f"bellgap: {error}", file=sys.stderr)
        return 1
    if output_path is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(output_path)
    return 0


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="bellgap", description="Opening-gap analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="the folder of raw tables")
        command.add_argument(
            "--save-to", help="a new folder for the result, instead of showing it"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is GapRule:
                for field in fields(GapRule):
                    _add_option(command, field.name, field.type, field.default)
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    """Add an option for an argument annotated as `T`, `T | None` or `Sequence[T]`."""
    option = f"--{name.replace('_', '-')}"
    arg_type = (get_args(annotation) or [annotation])[0]
    if arg_type is bool:
        command.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
        return
    command.add_argument(
        option,
        type=arg_type.fromisoformat if arg_type in (date, datetime, time) else arg_type,
        nargs="+" if get_origin(annotation) is Sequence else None,
        default=default,
        help="default: %(default)s",
    )
