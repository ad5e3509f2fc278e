"""Run a warehouse job. The exit status is 1 if the job failed a check."""

import argparse
import inspect
import json
import sys
from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse.errors import MissingTableError, QualityError
from tillhouse.jobs import (
    Job,
    discover_jobs,
    invoke_job,
    get_job_settings,
    uses_warehouse,
)
from tillhouse.plans.loads.landing import landing_as_source
from tillhouse.plans.loads.models import MODELS
from tillhouse.plans.loads.stars import star_as_source
from tillhouse.run import Run
from tillhouse.session import build_session
from tillhouse.sources.csv_files import read_lines
from tillhouse.sources.database import read_database
from tillhouse.sources.tables import Source, read_folder

_SETTING_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return the exit status."""
    parser, jobs = _build_parser(), discover_jobs()
    args = parser.parse_args(argv)
    if args.job is None:
        _print_jobs(jobs)
        return 0
    try:
        job, settings = _resolve_job(args, jobs)
    except ValueError as error:
        parser.error(str(error))

    spark = SparkSession.getActiveSession() or build_session()
    run = None
    if args.warehouse:
        run = Run.start(
            spark,
            args.warehouse,
            run_id=args.run_id,
            time=args.run_time,
            strict=args.strict,
        )
    try:
        result_df = invoke_job(
            job, spark, _build_source(spark, args, run), run, **settings
        )
    except (MissingTableError, QualityError) as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=60)
    failures = run.failures() if run else []
    if failures:
        print(f"{args.job}: failed {', '.join(failures)}", file=sys.stderr)
    return 1 if failures else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    add = parser.add_argument
    add("job", nargs="?", help="the job to run; without one, all jobs are listed")
    add(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )

    add = parser.add_argument_group(
        "input (later kinds override earlier ones)"
    ).add_argument
    add(
        "--source", metavar="FOLDER", help="a folder with one <table>.parquet per table"
    )
    add("--layer", choices=["source", "raw", *MODELS], help="a layer of the warehouse")
    add(
        "--database",
        metavar="FILE",
        type=Path,
        help="JSON with Spark's JDBC options and the url",
    )
    add("--payment-files", metavar="FOLDER", help="a folder of delivered CSV files")

    add = parser.add_argument_group("run").add_argument
    add("--warehouse", metavar="FOLDER", help="where the job writes")
    add("--run-id", help="the id of a stopped run to go on with, or a new one")
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="stamps reports and backups (default: now)",
    )
    add("--strict", action="store_true", help="stop at the first failed check")

    add = parser.add_argument_group("result").add_argument
    add(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    add(
        "--show",
        metavar="ROWS",
        type=int,
        default=25,
        help="else print this many, sorted",
    )
    return parser


def _print_jobs(jobs: Mapping[str, Job]) -> None:
    for name, job in jobs.items():
        settings = ", ".join(get_job_settings(job))
        summary = inspect.getdoc(job).splitlines()[0]
        print(f"{name:32}{summary}" + (f" [{settings}]" if settings else ""))


def _resolve_job(args: argparse.Namespace, jobs: Mapping[str, Job]) -> tuple[Job, dict]:
    if args.job not in jobs:
        raise ValueError(
            f"there is no job {args.job}; run without arguments to list them"
        )
    job = jobs[args.job]
    if (uses_warehouse(job) or args.layer) and not args.warehouse:
        raise ValueError("--warehouse is needed for this job or this input")
    parameters, settings = get_job_settings(job), {}
    for name, _, raw_value in (assignment.partition("=") for assignment in args.set):
        if name not in parameters:
            raise ValueError(f"{args.job} has no setting {name}")
        settings[name] = _SETTING_PARSERS.get(parameters[name].annotation, str)(
            raw_value
        )
    for name in sorted(parameters.keys() - settings.keys()):
        default = parameters[name].default
        if default is inspect.Parameter.empty:
            raise ValueError(f"{args.job} needs --set {name}=...")
        if isinstance(default, date):
            print(
                f"{args.job}: {name} is not set and defaults to {default}",
                file=sys.stderr,
            )
    return job, settings


def _build_source(
    spark: SparkSession, args: argparse.Namespace, run: Run | None
) -> Source:
    sources = []
    if args.source:
        sources.append(read_folder(spark, args.source))
    if args.layer == "source":
        sources.append(run.warehouse.read_layer(args.layer))
    elif args.layer == "raw":
        sources.append(landing_as_source(run))
    elif args.layer:
        sources.append(star_as_source(run.warehouse, MODELS[args.layer]))
    if args.database:
        options = json.loads(args.database.read_text(encoding="utf-8"))
        sources.append(read_database(spark, options.pop("url"), options))
    if args.payment_files:
        sources.append({"payment_file_lines": read_lines(spark, args.payment_files)})
    return ChainMap(*reversed(sources))
