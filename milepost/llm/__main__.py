"""Apply one operator to a corpus, and write its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from milepost.llm import queries
from milepost.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, validating the arguments before starting Spark."""
    parser = ArgumentParser(prog="python -m milepost.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--input", required=True, help="folder with the corpus's tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(start_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
