"""Shared CLI argument groups, the command registry, and source and warehouse factories."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from salesmart.exports.pseudonyms import MIN_BUYERS
from salesmart.schemas import SCHEMAS, SOURCE_SCHEMAS
from salesmart.sources.database import Database
from salesmart.sources.tables import ParquetSource
from salesmart.sources.warehouse import Warehouse

PASSWORD_ENV_VAR = "SALESMART_DB_PASSWORD"
SECRET_ENV_VAR = "SALESMART_EXPORT_SECRET"

Job = Callable[[SparkSession, Namespace], DataFrame | None]


def _parse_table_setting(text: str) -> tuple[str, str]:
    table, _, value = text.partition("=")
    if table not in SCHEMAS or not value:
        raise ArgumentTypeError(
            f"expected TABLE=VALUE with one of {', '.join(SCHEMAS)}"
        )
    return table, value


_ARGUMENT_GROUPS = {
    "source": {
        "--source": dict(
            required=True, help="folder of NAME.parquet tables, or a jdbc: address"
        ),
        "--user": dict(
            help=f"database user; the password is read from ${PASSWORD_ENV_VAR}"
        ),
        "--jdbc-class": dict(help="class that implements the database's JDBC protocol"),
        "--connections": dict(type=int, default=8, help="most connections per table"),
        "--table": dict(
            type=_parse_table_setting,
            action="append",
            default=[],
            metavar="TABLE=NAME",
            help="the database's own name for a table",
        ),
    },
    "lake": {"--lake": dict(required=True, help="folder of the lake")},
    "from_lake": {
        "--from-lake": dict(action="store_true", help="--source is a lake's folder")
    },
    "warehouse": {
        "--warehouse": dict(required=True, help="folder for the warehouse's files"),
        "--database": dict(default="default", help="catalog database of the warehouse"),
    },
    "date": {
        "--date": dict(type=date.fromisoformat, help="day to load; today by default"),
        "--lookback-days": dict(
            type=int, default=0, help="earlier days to search for late orders"
        ),
    },
    "range": {
        "--first": dict(
            type=date.fromisoformat, required=True, help="first day to load"
        ),
        "--last": dict(type=date.fromisoformat, required=True, help="last day to load"),
    },
    "month": {"--month": dict(required=True, help="purchase month as yyyy-MM")},
    "releases": {
        "--releases": dict(required=True, help="folder of the published star schema")
    },
    "files": {
        "files": dict(
            type=_parse_table_setting, nargs="+", metavar="TABLE=PATH", help="CSV files"
        ),
        "--single-line": dict(
            action="store_true", help="no field spans lines, so split files"
        ),
    },
    "quarantine": {
        "--quarantine": dict(required=True, help="folder for rejected records"),
        "--complete-products-only": dict(
            action="store_true", help="reject products with gaps"
        ),
    },
    "products": {"path": dict(help="product CSV files")},
    "export": {
        "--export": dict(required=True, help="folder whose earlier export is replaced")
    },
    "areas": {
        "--min-buyers": dict(
            type=int, default=MIN_BUYERS, help="fewest buyers in an area"
        )
    },
    "curated": {"--curated": dict(required=True, help="folder of the trusted layer")},
    "load_id": {
        "--load-id": dict(required=True, help="name under which the items load once")
    },
    "batch": {
        "path": dict(help="the batch's Parquet files"),
        "--number": dict(
            type=int, required=True, help="number under which it is stored once"
        ),
        "--root": dict(required=True, help="folder of the table and its quarantine"),
    },
    "query": {
        "name": dict(help="see the list command"),
        "--tables": dict(required=True, help="folder of NAME.parquet tables"),
    },
    "stream": {
        "--inbox": dict(required=True, help="folder in which files arrive"),
        "--root": dict(
            required=True, help="folder for the stream's progress and tables"
        ),
        "--interval": dict(
            help="such as '1 minute'; without it, stop when the inbox is done"
        ),
    },
    "csv_table": {
        "name": dict(choices=SOURCE_SCHEMAS, help="table that the files belong to")
    },
    "reviews": {
        "--review-inbox": dict(required=True, help="folder in which reviews arrive")
    },
    "grace": {
        "--grace-days": dict(type=int, default=2, help="days until a day is closed")
    },
    "output": {
        "--output": dict(help="new folder for the whole result, instead of showing it")
    },
}


class Command(NamedTuple):
    """A job and its argument groups. The job's docstring is used as the help text."""

    job: Job
    groups: tuple[str, ...]

    def declare(self, parser: ArgumentParser) -> None:
        """Add the command's arguments to its parser."""
        for group in self.groups:
            for argument, options in _ARGUMENT_GROUPS[group].items():
                parser.add_argument(argument, **options)
        # Capture the date now: session startup could push a run launched at 23:59 past midnight.
        parser.set_defaults(date=date.today())


class Commands(dict[str, Command]):
    """Registry of CLI commands, keyed by name."""

    def add(self, name: str, *groups: str) -> Callable[[Job], Job]:
        """Return a decorator that registers a function as the command ``name``."""

        def register(job: Job) -> Job:
            self[name] = Command(job, groups)
            return job

        return register


def get_source(spark: SparkSession, args: Namespace) -> Database | ParquetSource:
    """Return the JDBC or Parquet source specified by the CLI arguments."""
    if not args.source.startswith("jdbc:"):
        return ParquetSource(spark, args.source)
    password = os.environ.get(PASSWORD_ENV_VAR)
    return Database(
        spark,
        args.source,
        args.user,
        password,
        args.jdbc_class,
        dict(args.table),
        args.connections,
    )


def get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Return the warehouse specified by the CLI arguments."""
    return Warehouse(spark, args.warehouse, args.database, hive_compatible=True)
