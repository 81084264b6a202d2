"""CLI entry point: ``python -m sightline.llm <query> <folder> <output>`` writes a query's result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from sightline.llm import queries
from sightline.session import build_session
from sightline.storage.files import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in ``argv`` and write its result."""
    parser = argparse.ArgumentParser(
        prog="sightline.llm", description="Run one of the corpus operators."
    )
    parser.add_argument("query", choices=queries.__all__)
    parser.add_argument(
        "folder", help="the folder with documents.parquet and the other corpus tables"
    )
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args(argv)
    spark = build_session(f"sightline {args.query}")
    write_table(getattr(queries, args.query)(spark, args.folder), args.output)


if __name__ == "__main__":
    main()
