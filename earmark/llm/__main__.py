"""Command-line interface: ``python -m earmark.llm <job> <input folder> <new Parquet output folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from earmark.llm import jobs
from earmark.session import build_session

JOBS = (
    jobs.page_texts,
    jobs.quality_verdicts,
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.secret_spans,
    jobs.texts_without_boilerplate,
    jobs.near_duplicate_texts,
    jobs.near_duplicate_embeddings,
    jobs.source_mix,
    jobs.packed_pieces,
    jobs.training_sequences,
)


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="earmark.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "source", help="folder that holds <table>.parquet for each input table"
        )
        subparser.add_argument(
            "output", help="folder for the result; it must not exist yet"
        )
        subparser.set_defaults(job=job)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    args.job(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    chosen = parse()
    with build_session(f"earmark {chosen.job.__name__}") as session:
        run(session, chosen)
