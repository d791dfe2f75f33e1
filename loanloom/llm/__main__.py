"""CLI for the corpus operators: ``python -m loanloom.llm <report> <data_dir> <output_dir>``."""

import argparse
import inspect
from collections.abc import Sequence

from loanloom.llm.queries import REPORTS
from loanloom.session import start_session
from loanloom.sources.storage import overwrite_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m loanloom.llm", description="Corpus preparation on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=inspect.getdoc(report))
        subparser.add_argument("data_dir")
        subparser.add_argument("output_dir")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    overwrite_table(
        args.report(start_session(args.master), args.data_dir), args.output_dir
    )


if __name__ == "__main__":
    main()
