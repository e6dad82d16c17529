"""Run any job of the library on a data folder."""

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from tracetide.plans import get_all_jobs
from tracetide.session import build_session
from tracetide.sources.workspace import get_shared_folder


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Parse the command line and run one of ``jobs`` (the trace jobs by default) in its own Spark session."""
    args = build_parser(jobs).parse_args(argv)
    with build_session(
        args.local_cores, dict(setting.split("=", 1) for setting in args.conf)
    ) as spark:
        run(spark, args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then write its result or show the first rows."""
    job_kwargs = {name: getattr(args, name) for name in args.job.__kwdefaults__ or {}}
    if any(job_kwargs.get(name, "") is None for name in ("results_dir", "state_dir")):
        print(
            f"No folder was given, so files are saved below {get_shared_folder(spark)}",
            file=sys.stderr,
        )
    result_df = args.job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="tracetide", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="a folder of Parquet tables, or of raw input files"
        )
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows to print when there is no --output",
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this machine, with so many threads"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        _add_parameters(subparser, job)
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Callable) -> None:
    group = subparser.add_argument_group("parameters of the job")
    type_hints = typing.get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        type_hint = type_hints[name]
        group.add_argument(
            f"--{name.replace('_', '-')}",
            type=next(iter(typing.get_args(type_hint)), type_hint),
            nargs="+" if typing.get_origin(type_hint) is Sequence else None,
            default=default,
            help="default: %(default)s",
        )
