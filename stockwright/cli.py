"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import typing
from collections.abc import Mapping, Sequence
from decimal import Decimal

from stockwright.jobs import JOBS, Job
from stockwright.session import build_session


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "stockwright",
) -> None:
    options = vars(_build_parser(jobs, program).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    num_rows = options.pop("show")
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    elif num_rows:
        result.show(num_rows, truncate=False)


def _build_parser(jobs: Mapping[str, Job], program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_job_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the exported tables, one Parquet data set each",
    )
    if "store_dir" in parameters:
        parser.add_argument(
            "--store-dir",
            help="where jobs write (default: a new folder in spark.checkpoint.dir)",
        )
    for parameter in parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
            continue
        allowed_types = typing.get_args(parameter.annotation) or (parameter.annotation,)
        arg_type = next(
            (
                numeric_type
                for numeric_type in (int, float, Decimal)
                if numeric_type in allowed_types
            ),
            str,
        )
        required = parameter.default is parameter.empty
        help_text = (
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        )
        parser.add_argument(
            flag,
            type=arg_type,
            required=required,
            default=parameter.default,
            help=help_text,
        )
    parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="else print this many rows (default: 20)",
    )
