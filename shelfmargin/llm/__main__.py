"""Run a corpus query over the tables in a folder, and save its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfmargin.llm import queries
from shelfmargin.session import build_session

QUERIES = (
    queries.main_texts,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.similarity_components,
    queries.repeated_bytes,
    queries.repeated_phrases,
    queries.benchmark_overlap,
    queries.shard_assignment,
    queries.infilling_examples,
    queries.packed_pieces,
    queries.whitened_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfmargin.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0].replace("``", "")
        )
        command.set_defaults(query=query)
        command.add_argument("folder", help="holds the tables as <name>.parquet")
        command.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.folder
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
