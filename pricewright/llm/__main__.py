"""Command-line interface for corpus jobs: ``python -m pricewright.llm <job> <tables> <output>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pricewright.llm import queries
from pricewright.session import build_session
from pricewright.storage import exists

_JOBS = (
    queries.document_quality,
    queries.document_languages,
    queries.duplicate_classes,
    queries.benchmark_contamination,
    queries.secret_spans,
    queries.personal_data_spans,
    queries.document_token_counts,
    queries.bpe_round_trip,
    queries.token_shard_checksums,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on the corpus tables and write its result to a new directory."""
    parser = argparse.ArgumentParser(
        prog="pricewright.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "folder", metavar="tables", help="folder that holds the corpus tables"
        )
        subparser.add_argument("output", help="new folder for the result, as Parquet")
        if job is queries.token_shard_checksums:
            subparser.add_argument(
                "--shards", help="new folder in which to keep the token shards"
            )

    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("output")
    spark = SparkSession.getActiveSession() or build_session()
    if exists(spark, output_path):
        parser.error(f"{output_path} already exists")
    job(spark, **args).write.parquet(output_path)


if __name__ == "__main__":
    main()
