"""Run any job from the command line, with its parameters exposed as options."""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from beatbook import plans, streaming
from beatbook.sources.curated import FILE_FORMATS, write_table
from beatbook.sources.folder import DataFolder
from beatbook.streaming.runner import FILES_PER_BATCH, report_stream, update_stream

JobFunction = Callable[..., DataFrame]

# Readers for the DataFrame parameters of a streaming job, keyed by parameter name.
_STREAM_JOBS = {"reports": report_stream, "updates": update_stream}
_LOOKUP_READERS = {
    "geocodes": DataFolder.geocodes,
    "incomes": DataFolder.incomes,
    "stations": DataFolder.located_stations,
}


def discover_jobs() -> dict[str, JobFunction]:
    """Return all jobs by name: streaming jobs and functions taking a session and a directory."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {
                name: f
                for name, f in functions
                if f.__module__ == module.name and _is_job(f)
            }
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="beatbook", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
        output = subparser.add_argument_group("what to do with the result")
        output.add_argument(
            "--show", type=int, default=100, metavar="ROWS", help="default: 100"
        )
        output.add_argument(
            "--save-to", metavar="FOLDER", help="store it over earlier output"
        )
        output.add_argument("--save-format", choices=FILE_FORMATS, default="parquet")
        output.add_argument(
            "--explain", action="store_true", help="print its physical plan"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and write or print its result."""
    args = build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"beatbook {args.job.__name__}")
    spark = builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()
    parameters = inspect.signature(args.job).parameters
    result_df = args.job(
        **{name: _resolve_argument(spark, name, args) for name in parameters}
    )
    if args.explain:
        result_df.explain("formatted")
    if args.save_to:
        write_table(result_df, args.save_to, args.save_format)
    else:
        result_df.show(args.show, truncate=False)


def _is_job(function: Callable) -> bool:
    if function.__module__.startswith(streaming.__name__):
        return function.__name__.startswith("stream_")
    param_names = list(inspect.signature(function).parameters)
    has_dir_param = any(name.endswith("_dir") for name in param_names)
    return (
        not function.__name__.startswith("_")
        and param_names[:1] == ["spark"]
        and has_dir_param
    )


def _add_job_options(subparser: argparse.ArgumentParser, job: JobFunction) -> None:
    parameters = inspect.signature(job).parameters
    if parameters.keys() & _STREAM_JOBS:
        subparser.add_argument(
            "--inbox-dir", required=True, help="where the files arrive"
        )
        subparser.add_argument("--file-format", choices=FILE_FORMATS, default="parquet")
        subparser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    if parameters.keys() & _LOOKUP_READERS:
        subparser.add_argument(
            "--data-dir", required=True, help="where the lookup tables are"
        )
    for name, parameter in parameters.items():
        if parameter.annotation not in (SparkSession, DataFrame):
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **_build_option_kwargs(parameter)
            )


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    value_type = next(iter(typing.get_args(annotation)), annotation)
    kwargs = {
        "type": (
            value_type.fromisoformat if value_type in (date, datetime) else value_type
        )
    }
    if typing.get_origin(annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    return kwargs | {"default": parameter.default, "help": "default: %(default)s"}


def _resolve_argument(spark: SparkSession, name: str, args: argparse.Namespace):
    if name == "spark":
        return spark
    if name in _STREAM_JOBS:
        read_stream = _STREAM_JOBS[name]
        return read_stream(
            spark, args.inbox_dir, args.file_format, args.files_per_batch
        )
    if name in _LOOKUP_READERS:
        return _LOOKUP_READERS[name](DataFolder(spark, args.data_dir))
    return getattr(args, name)
