"""Command-line interface: ``python -m forgepulse <job> --source <folder> [--store <folder>] [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame

from forgepulse.scope import FULL_SCOPE, Scope, parse_time
from forgepulse.session import build_session
from forgepulse.sources.store import Store

Job = Callable[..., DataFrame]

_JOB_SUBPACKAGES = "dependencies exports git identity ingest insights metrics plans registry streaming text views".split()


def discover_jobs() -> dict[str, Job]:
    """Return the public functions with signature ``(spark, source, ...) -> DataFrame``, keyed by name."""
    jobs = {}
    packages = [
        importlib.import_module(f"forgepulse.{name}") for name in _JOB_SUBPACKAGES
    ]
    for module_info in chain(
        *[
            pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
            for package in packages
        ]
    ):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            is_job = list(signature.parameters)[:2] == ["spark", "source"]
            if (
                is_job
                and signature.return_annotation == "DataFrame"
                and not name.startswith("_")
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def parse_job_options(job: Job, args: argparse.Namespace) -> dict[str, object]:
    """Build a job's keyword arguments from the CLI arguments. Raise ValueError for unsupported options."""
    signature = inspect.signature(job)
    options: dict[str, object] = {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        options[name] = _parse_option_value(
            text,
            (
                signature.parameters[name].annotation
                if name in signature.parameters
                else ""
            ),
        )
    scope = Scope(args.repo, args.group, args.begin, args.end)
    if scope != FULL_SCOPE:
        options["scope"] = scope
    accepts_kwargs = any(
        parameter.kind is parameter.VAR_KEYWORD
        for parameter in signature.parameters.values()
    )
    if not accepts_kwargs and (
        unknown_options := options.keys() - signature.parameters.keys()
    ):
        raise ValueError(
            f"{job.__name__} takes no {', '.join(sorted(unknown_options))}"
        )
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show or save its result. List the available jobs if none is specified."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if not args.job:
        for name, job in jobs.items():
            print(f"{name:36} {inspect.getdoc(job).splitlines()[0]}")
        return
    if not (args.source or args.store):
        parser.error("name a --source folder, a --store, or both")
    try:
        options = parse_job_options(jobs[args.job], args)
    except ValueError as error:
        parser.error(str(error))

    spark = build_session(args.master)
    result_df = jobs[args.job](spark, Store(spark, args.source, args.store), **options)
    if args.output:
        result_df.write.save(args.output, format=args.format)
    else:
        result_df.show()


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forgepulse", description="Community-health analytics on Spark."
    )
    parser.add_argument(
        "job", nargs="?", choices=jobs, metavar="job", help="leave out to list the jobs"
    )
    parser.add_argument(
        "--source", help="folder with one <table>.parquet per input table"
    )
    parser.add_argument(
        "--store", help="folder that keeps what jobs write; without it, a trial run"
    )
    parser.add_argument(
        "--repo",
        type=int,
        action="append",
        help="only this repository; may be repeated",
    )
    parser.add_argument("--group", type=int, help="only this repository group")
    parser.add_argument(
        "--begin", help="start of the time window, such as 2023 or 2023-10-05"
    )
    parser.add_argument("--end", help="end of the time window")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job, like as_of=now",
    )
    parser.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "json", "csv"]
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    return parser


def _parse_option_value(text: str, annotation: str) -> object:
    """Parse a value as a datetime or string if so annotated, otherwise as JSON, falling back to the raw string."""
    if "datetime" in annotation:
        return parse_time(datetime.now(UTC) if text == "now" else text)
    if annotation in ("str", "str | None"):
        return text
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
