"""Command-line interface: `python -m lacuna complete | run | jobs`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from lacuna.errors import InputError
from lacuna.jobs import (
    completion,
    evaluation,
    files,
    models,
    preparation,
    profiling,
    steps,
    streams,
)
from lacuna.methods.files import METHODS, Method, complete_files
from lacuna.session import build_session
from lacuna.sources.storage import write_table

JOB_MODULES = (
    files,
    preparation,
    profiling,
    steps,
    models,
    completion,
    evaluation,
    streams,
)


def find_jobs() -> dict[str, Callable]:
    """Return the built-in jobs (the public functions of the job modules), keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lacuna").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lacuna", description="Low-rank matrix completion on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    complete_parser = subparsers.add_parser(
        "complete", help="estimate the requested cells of a matrix in text files"
    )
    complete_parser.add_argument(
        "data", help="headerless i,j,value text: a file, folder or glob"
    )
    complete_parser.add_argument("requests", help="headerless i,j text")
    complete_parser.add_argument(
        "output", help="a folder for the predictions, the quarantine and the report"
    )
    complete_parser.add_argument("--method", choices=METHODS, default="converged")
    complete_parser.add_argument(
        "--rank", type=int, help="instead of the method's own rank"
    )
    complete_parser.add_argument(
        "--passes", type=int, help="instead of the method's own pass cap"
    )
    complete_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on faulty input instead of skipping it",
    )
    complete_parser.add_argument(
        "--single-file", action="store_true", help="write the predictions as one file"
    )
    complete_parser.set_defaults(command=_complete)

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=find_jobs(), metavar="job")
    run_parser.add_argument("tables", help="the folder of tables")
    run_parser.add_argument(
        "--output", help="the folder for what the job itself writes"
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on faulty input instead of skipping it",
    )
    run_parser.add_argument(
        "--result",
        help="write the resulting table here instead of showing its first rows",
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _complete(arguments: argparse.Namespace) -> None:
    overrides = {
        name: value
        for name in ("rank", "passes")
        if (value := getattr(arguments, name)) is not None
    }
    method = Method(
        replace(METHODS[arguments.method].recipe_for(arguments.data), **overrides)
    )
    paths = arguments.data, arguments.requests, arguments.output
    result = complete_files(
        build_session(), *paths, method, arguments.strict, arguments.single_file
    )
    if result.report.filter("NOT refused").isEmpty():
        raise InputError(f"nothing could be fitted to {arguments.data}")


def _run(arguments: argparse.Namespace) -> None:
    job = find_jobs()[arguments.job]
    options = {
        name: value
        for name in ("output", "strict")
        if (value := getattr(arguments, name))
    }
    if unsupported_options := sorted(
        options.keys() - inspect.signature(job).parameters.keys()
    ):
        raise InputError(f"{arguments.job} does not take --{unsupported_options[0]}")
    result_df = job(build_session(), arguments.tables, **options)
    if arguments.result:
        write_table(result_df, arguments.result)
    else:
        result_df.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:24}{inspect.getdoc(job).splitlines()[0]}")
