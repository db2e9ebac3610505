"""Command-line interface for listing jobs, running batch and streaming jobs, and showing stored tables."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from earlyrisk import features, ingest, models, quality, reports, streaming, study
from earlyrisk.errors import InputError
from earlyrisk.session import build_session, short_lived_scratch
from earlyrisk.settings import DEFAULTS, Settings
from earlyrisk.sources.catalog import Catalog, Source
from earlyrisk.sources.csv_files import FILE_NAMES, load_csv_folder
from earlyrisk.sources.store import TableStore

_JOB_PACKAGES = (ingest, quality, features, reports, models)

BATCH_JOBS: Mapping[str, Callable[..., DataFrame]] = {
    "full_study_run": study.full_study_run,
    **{
        name: getattr(package, name)
        for package in _JOB_PACKAGES
        for name in package.__all__
    },
}
STREAM_JOBS: Mapping[str, type[streaming.StreamJob]] = {
    job.table: job
    for job in (
        streaming.EngagementFeatures,
        streaming.AssessmentFeatures,
        streaming.FailureAlerts,
        streaming.CourseDailyActivity,
        streaming.StudySpells,
        streaming.ActivityBeforeSubmission,
        streaming.RiskScores,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for command, jobs in {"run": BATCH_JOBS, "stream": STREAM_JOBS}.items():
            for name, job in jobs.items():
                print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        options.action(build_session(options.master), options).show(
            options.rows, truncate=40
        )
    except InputError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="earlyrisk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it is for")

    run_parser = subparsers.add_parser("run", help="run a batch job")
    run_parser.set_defaults(action=_run)
    run_parser.add_argument("job", choices=BATCH_JOBS, metavar="JOB")
    run_parser.add_argument("--input", required=True, help="folder of the input tables")
    run_parser.add_argument("--output", help="folder in which to store the results")

    stream_parser = subparsers.add_parser("stream", help="run a streaming job")
    stream_parser.set_defaults(action=_run_stream_job)
    stream_parser.add_argument("job", choices=STREAM_JOBS, metavar="JOB")
    stream_parser.add_argument(
        "--input", help="folder of the tables that are not streamed"
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder for this job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--clicks", help="folder in which Parquet files of clicks arrive"
    )
    stream_parser.add_argument(
        "--submissions", help="folder in which Parquet files of submissions arrive"
    )
    stream_parser.add_argument(
        "--study", help="output folder of the study whose forest is to give the scores"
    )
    stream_parser.add_argument(
        "--every",
        help='keep running at this interval, such as "10 minutes"; default: run once',
    )

    for subparser in (run_parser, stream_parser):
        subparser.add_argument(
            "--settings",
            type=_load_settings,
            default=DEFAULTS,
            help="JSON file of study settings",
        )
        subparser.add_argument(
            "--csv",
            action="store_true",
            help="the input folder holds CSV files, not Parquet",
        )
        subparser.add_argument(
            "--file-names",
            type=_parse_file_names,
            default=FILE_NAMES,
            help="JSON: CSV file name by table",
        )

    show_parser = subparsers.add_parser("show", help="print a stored table")
    show_parser.set_defaults(
        action=lambda spark, options: TableStore(spark, options.output).read(
            options.table
        )
    )
    show_parser.add_argument("table")
    show_parser.add_argument(
        "--output", required=True, help="folder to which the table was written"
    )

    for subparser in (run_parser, stream_parser, show_parser):
        subparser.add_argument(
            "--master", help="Spark master; default: as spark-submit sets it, or local"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="number of result rows to print"
        )
    return parser


def _load_settings(path: str) -> Settings:
    return Settings.from_json(Path(path).read_text())


def _parse_file_names(text: str) -> dict[str, str]:
    return {**FILE_NAMES, **json.loads(text)}


def _source(spark: SparkSession, options: argparse.Namespace) -> Source:
    input_dir = _get_required_option(options, "input")
    return (
        load_csv_folder(spark, input_dir, options.file_names).tables
        if options.csv
        else input_dir
    )


def _get_required_option(options: argparse.Namespace, name: str) -> str:
    if not getattr(options, name):
        raise SystemExit(f"{options.job} needs --{name}")
    return getattr(options, name)


def _call_with_supported_args(
    job: Callable[..., Any], arg_factories: Mapping[str, Callable[[], object]]
) -> Any:
    """Call ``job``, building only the arguments that its signature accepts."""
    return job(
        **{
            name: arg_factories[name]()
            for name in inspect.signature(job).parameters
            if name in arg_factories
        }
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = BATCH_JOBS[options.job]
    arg_factories = {
        "spark": lambda: spark,
        "source": lambda: _source(spark, options),
        "folder": lambda: options.input,
        "output": lambda: options.output,
        "settings": lambda: options.settings,
        "file_names": lambda: options.file_names,
    }
    if not options.output or "output" in inspect.signature(job).parameters:
        return _call_with_supported_args(job, arg_factories)
    with short_lived_scratch(spark):
        return TableStore(spark, options.output).save(
            options.job, _call_with_supported_args(job, arg_factories)
        )


def _run_stream_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    arg_factories = {
        "clicks": lambda: streaming.read_stream(
            spark, _get_required_option(options, "clicks"), "student_vle"
        ),
        "submissions": lambda: streaming.read_stream(
            spark, _get_required_option(options, "submissions"), "student_assessment"
        ),
        "tables": lambda: Catalog(spark, _source(spark, options)),
        "model": lambda: TableStore(
            spark, _get_required_option(options, "study")
        ).folder(study.FOREST_FOLDER),
        "store": lambda: TableStore(spark, options.output),
        "settings": lambda: options.settings,
    }
    job = _call_with_supported_args(STREAM_JOBS[options.job], arg_factories)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
    return job.result()
