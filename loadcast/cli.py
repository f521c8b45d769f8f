"""Run a job from the command line: `python -m loadcast JOB [options]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path
from typing import Any

from loadcast.plans import Job, discover_jobs
from loadcast.session import build_session
from loadcast.sources.job_database import JobDatabase
from loadcast.sources.metric_store import MetricStore
from loadcast.sources.settings import Sources
from loadcast.storage.paths import SharedPath
from loadcast.storage.workspace import temporary_scratch, write_table
from loadcast.time_range import TimeRange

_PATH_OPTIONS = {
    "data_dir": "folder with one <table>.parquet per input table",
    "csv_path": "CSV files to read in place of the tables of CSV lines",
    "models_path": "model table to read in place of saved_models",
    "feed_dir": "folder in which files for the streaming jobs arrive",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then write its result or show its first rows."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    options = parser.parse_args(argv)
    if options.job not in jobs:
        parser.error(f"there is no job {options.job!r}; --help lists them")
    job = jobs[options.job]
    try:
        sources = resolve_sources(options)
        arguments = build_job_arguments(job, options)
    except (AttributeError, OSError, TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loadcast").setLevel(logging.INFO)
    spark = build_session(options.master)
    with temporary_scratch(spark):
        result = job(spark, sources, **arguments)
        if options.result:
            write_table(result, SharedPath(spark, options.result))
        else:
            result.show(truncate=40)


def resolve_sources(options: argparse.Namespace) -> Sources:
    """Load sources from the config file, with command-line paths taking precedence."""
    settings = (
        tomllib.loads(options.config.read_text(encoding="utf-8"))
        if options.config
        else {}
    )
    for name, source_cls in (
        ("metric_store", MetricStore),
        ("job_database", JobDatabase),
    ):
        if name in settings:
            settings[name] = source_cls(**settings[name])
    path_overrides = {
        name: path for name in _PATH_OPTIONS if (path := getattr(options, name))
    }
    return Sources(**settings | path_overrides)


def build_job_arguments(job: Job, options: argparse.Namespace) -> dict[str, Any]:
    """Build a job's keyword arguments from CLI options. Raises ValueError for unknown arguments."""
    overrides = dict(map(_name_and_value, options.set))
    if options.output_dir:
        overrides["output_dir"] = options.output_dir
    if options.time_range:
        overrides["time_range"] = TimeRange(*options.time_range)
    _, _, *parameters = inspect.signature(job).parameters.values()
    arguments = {parameter.name: parameter.default for parameter in parameters}
    for dotted_name, value in overrides.items():
        name, *fields = dotted_name.split(".")
        if name not in arguments:
            raise ValueError(
                f"{job.__name__} does not take {name}; it takes {list(arguments)}"
            )
        arguments[name] = _replace_nested_field(arguments[name], fields, value)
    return arguments


def _name_and_value(assignment: str) -> tuple[str, Any]:
    name, _, raw_value = assignment.partition("=")
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


def _replace_nested_field(settings: Any, fields: Sequence[str], value: Any) -> Any:
    """Copy a dataclass with one nested field replaced, or return `value` if `fields` is empty."""
    if not fields:
        return value
    name, *rest = fields
    return replace(
        settings, **{name: _replace_nested_field(getattr(settings, name), rest, value)}
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="loadcast",
        description="Build training tables from cluster telemetry and predict container load.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", help="one of the jobs listed below")
    parser.add_argument(
        "--config", type=Path, help="TOML file with sources and their credentials"
    )
    for name, help_text in _PATH_OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    parser.add_argument(
        "--time-range",
        nargs=2,
        type=int,
        metavar=("START_NS", "END_NS"),
        help="exclusive bounds in epoch nanoseconds",
    )
    parser.add_argument("--output-dir", help="folder for what the job stores")
    parser.add_argument(
        "--result", help="write the job's result to this new Parquet table"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another argument of the job, such as page_size=500 or schedule.optimizer.rate=0.01",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    return parser
