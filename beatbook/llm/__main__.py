"""Run one operator on a directory of corpus tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from beatbook.llm import queries
from beatbook.sources.scratch import overwrite_table

QUERIES = (
    queries.best_inner_products,
    queries.nearest_embeddings,
    queries.packed_sequences,
    queries.url_verdicts,
    queries.mixing_rates,
    queries.secret_findings,
    queries.corpus_languages,
    queries.similar_documents,
    queries.pseudonymized_documents,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line."""
    parser = argparse.ArgumentParser(prog="beatbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data-dir", required=True, help="where the corpus tables are"
        )
        subparser.add_argument(
            "--save-to", required=True, help="replaces earlier output there"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(
        f"beatbook {args.query.__name__}"
    ).getOrCreate()
    overwrite_table(args.query(spark, args.data_dir), args.save_to)


if __name__ == "__main__":
    main()
