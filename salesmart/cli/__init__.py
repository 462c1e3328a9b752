"""Load marketplace orders into a lake and a star schema, maintain the tables and run reports."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from salesmart.catalog import discover_queries
from salesmart.cli.jobs import JOBS
from salesmart.cli.streams import STREAMS
from salesmart.session import build_session
from salesmart.workspace import tidy

COMMANDS = {**JOBS, **STREAMS}
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    # Warehouse commands need the Hive metastore so that the catalog persists across sessions.
    spark = spark or build_session(hive="warehouse" in args)
    with tidy(spark):
        result_df = COMMANDS[args.command].job(spark, args)
        if result_df is not None and args.output:
            result_df.write.parquet(args.output)
        elif result_df is not None:
            result_df.show(MAX_DISPLAY_ROWS)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="salesmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")
    for name, command in COMMANDS.items():
        help_text = command.job.__doc__
        command.declare(
            subparsers.add_parser(name, help=help_text, description=help_text)
        )
    return parser
