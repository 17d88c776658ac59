"""Apply one training-data operator to a data folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tallymark.llm import queries
from tallymark.session import session_builder

_QUERIES = {
    query.__name__.replace("_", "-"): query
    for query in (
        queries.quality_scores,
        queries.toxicity_scores,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.pseudonymised_documents,
        queries.token_round_trip,
        queries.packed_documents,
        queries.chat_examples,
        queries.approximate_neighbours,
        queries.exact_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command. Cluster configuration is left to ``spark-submit``."""
    parser = argparse.ArgumentParser(
        prog="python -m tallymark.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in _QUERIES.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "data_dir", help="the folder that holds the tables as <name>.parquet"
        )
        subparser.add_argument("output", help="a new folder to write to")
    args = parser.parse_args(argv)
    spark = session_builder(f"tallymark {args.command}").getOrCreate()
    _QUERIES[args.command](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
