"""Command-line interface: ``python -m earmark <job> --source <folder> --output <folder> [job options]``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from earmark.jobs import JOBS
from earmark.schemas import TABLE_SCHEMAS
from earmark.session import build_session
from earmark.sources.inputs import table_path
from earmark.sources.tables import TableStore


def _argparse_kwargs(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter's type annotation."""
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    arg_type = next(iter(get_args(annotation)), annotation)
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": arg_type.fromisoformat if arg_type in (date, datetime) else arg_type
    }


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLE_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, where NAME is one of {', '.join(TABLE_SCHEMAS)}"
        )
    return name, path


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="earmark", description="Content-based track picks on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--source", help="folder that holds <table>.parquet for each input table"
        )
        subparser.add_argument(
            "--table",
            type=_parse_table_location,
            action="append",
            default=[],
            help="NAME=PATH of a table kept elsewhere",
        )
        subparser.add_argument(
            "--output",
            help="folder for the job's tables; without it, the first rows are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "output":
                option = f"--{parameter.name.replace('_', '-')}"
                kwargs = _argparse_kwargs(parameter.annotation)
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs,
                )
    return parser


def run(
    spark: SparkSession,
    job: str,
    source: str | None,
    table: list,
    output: str | None,
    **options,
) -> None:
    """Run a job. If it writes no tables itself, save its result under the job name. Without ``output``, show it."""
    locations = {
        name: table_path(source, name) for name in TABLE_SCHEMAS if source
    } | dict(table)
    writes_tables = "output" in inspect.signature(JOBS[job]).parameters
    result_df = JOBS[job](
        spark, locations, **options, **({"output": output} if writes_tables else {})
    )
    if output is None:
        result_df.show(truncate=60)
    elif not writes_tables:
        TableStore(spark, output).save(job, result_df)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    with build_session(f"earmark {args.job}") as spark:
        run(spark, **vars(args))
