"""CLI entry point: ``python -m lakewarden <job> ...``. Job parameters are exposed as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from lakewarden.operators.archive import locate_files
from lakewarden.operators.loading import Zones
from lakewarden.plans import (
    access,
    audit,
    deploy,
    ingest,
    policy,
    quality,
    reports,
    students,
    tables,
)
from lakewarden.session import open_session
from lakewarden.streaming import grants as grant_stream
from lakewarden.streaming import landing as landing_stream
from lakewarden.streaming import quality as quality_stream

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingest,
    quality,
    quality_stream,
    tables,
    deploy,
    policy,
    grant_stream,
    access,
    audit,
    reports,
    students,
)


def landing_to_sql(
    spark: SparkSession,
    landing: str,
    work_dir: str,
    *,
    database: str = "enroll",
    sql: str = tables.ENROLLMENT_QUERY,
    on_error: str = "null",
) -> DataFrame:
    """Route and convert new files in a landing directory, register the tables and run SQL."""
    return ingest.landing_to_sql(
        spark, landing, Zones(work_dir), database, sql, on_error
    )


def route_landing_files(
    spark: SparkSession, landing: str, work_dir: str, *, every: str | None = None
) -> DataFrame:
    """Route landing files to the raw tables, either once or continuously on a trigger interval."""
    zones = Zones(work_dir)
    landing_stream.route_landing_files(
        spark, landing, zones, every=every
    ).awaitTermination()
    return ingest.routing_report(spark, zones)


def archive_landing_files(
    spark: SparkSession, landing: str, work_dir: str, *, every: str | None = None
) -> DataFrame:
    """Route landing files, move each to the archive or unrouted directory and report its path."""
    zones = Zones(work_dir)
    query = landing_stream.route_landing_files(
        spark, landing, zones, every=every, archive=True
    )
    query.awaitTermination()
    return locate_files(spark, landing, zones)


def stream_landing_to_typed(
    spark: SparkSession, landing: str, work_dir: str, *, every: str | None = None
) -> DataFrame:
    """Load landing files into the typed tables, once or continuously on a trigger interval."""
    zones = Zones(work_dir)
    landing_stream.stream_landing_to_typed(
        spark, landing, zones, every=every
    ).awaitTermination()
    return ingest.loading_report(spark, zones)


def discover_jobs() -> dict[str, Job]:
    """Return landing jobs and job-module functions taking ``(spark, data_dir, ...)``, by name."""
    jobs = [
        landing_to_sql,
        ingest.csv_landing_to_sql,
        route_landing_files,
        archive_landing_files,
        stream_landing_to_typed,
    ]
    for module in _JOB_MODULES:
        for function in filter(inspect.isfunction, vars(module).values()):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs.append(function)
    return {job.__name__: job for job in jobs}


def main(argv: Sequence[str] | None = None) -> None:
    run_selected_job(discover_jobs(), argv)


def run_selected_job(
    jobs: Mapping[str, Job], argv: Sequence[str] | None = None
) -> None:
    """Run the job selected on the command line and write or print its report."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    num_rows = options.pop("show")
    report_df = job(open_session(), **options)
    if output_path:
        report_df.write.parquet(output_path)
    else:
        report_df.show(num_rows, truncate=False)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakewarden", description="Run one job of the lake."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name, help=doc.split("\n")[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="a new folder for the whole report, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print without --output"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=int if int in (annotation, *get_args(annotation)) else str,
        nargs="+" if get_origin(annotation) is Sequence else None,
        required=parameter.default is parameter.empty,
        default=argparse.SUPPRESS,
    )
