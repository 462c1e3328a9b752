"""CLI commands for batch jobs."""

from __future__ import annotations

import os
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from salesmart.catalog import discover_queries
from salesmart.cli.arguments import SECRET_ENV_VAR, Commands, get_source, get_warehouse
from salesmart.exports.documents import build_order_documents, write_documents
from salesmart.exports.pseudonyms import export_pseudonymised
from salesmart.landing import delivery
from salesmart.plans import upkeep
from salesmart.plans.curate import CuratedLayer
from salesmart.plans.load import build_warehouse
from salesmart.plans.nightly import backfill, run_nightly
from salesmart.plans.publish import Releases
from salesmart.plans.resync import resync
from salesmart.plans.surrogates import SurrogateKeyStar
from salesmart.quality.reconcile import compare_tables, missed_orders
from salesmart.schemas import (
    LAKE_TABLES,
    ORDER_CHANGES,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLER_CHANGES,
)
from salesmart.sources.csv_files import (
    list_delivery,
    read_delivery,
    read_header,
    read_records,
    write_csv,
)
from salesmart.sources.evolving import EvolvingTable
from salesmart.sources.lake import ORDER_INDEX, Lake
from salesmart.star.schema import build_star_schema

JOBS = Commands()


@JOBS.add("nightly", "source", "lake", "warehouse", "date")
def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load one day into the lake and warehouse; the first run does a full load."""
    stores = get_source(spark, args), Lake(spark, args.lake), get_warehouse(spark, args)
    run_nightly(*stores, args.date, lookback_days=args.lookback_days)


@JOBS.add("backfill", "source", "lake", "warehouse", "range", "output")
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill a range of missed days."""
    lake = Lake(spark, args.lake)
    return backfill(
        get_source(spark, args), lake, get_warehouse(spark, args), args.first, args.last
    )


@JOBS.add("missed-days", "source", "lake", "output")
def _missed_days(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the purchase dates with orders missing from the lake."""
    return missed_orders(
        get_source(spark, args).read(ORDERS), Lake(spark, args.lake).read(ORDERS)
    )


@JOBS.add("resync", "source", "lake", "warehouse")
def _resync(spark: SparkSession, args: Namespace) -> None:
    """Sync source inserts, updates and deletes of any age to the lake and warehouse."""
    resync(get_source(spark, args), Lake(spark, args.lake), get_warehouse(spark, args))


@JOBS.add("curate", "lake", "curated")
def _curate(spark: SparkSession, args: Namespace) -> None:
    """Build curated tables with unique keys and referential integrity, and print their path."""
    layer = CuratedLayer(spark, args.curated)
    layer.build(Lake(spark, args.lake))
    print(layer.tables().folder)


@JOBS.add("load-keyed", "source", "warehouse", "load_id")
def _load_keyed(spark: SparkSession, args: Namespace) -> None:
    """Load source order items into the star schema with integer surrogate keys."""
    SurrogateKeyStar(get_warehouse(spark, args)).load(
        args.load_id, get_source(spark, args).snapshot()
    )


@JOBS.add("append-batch", "batch")
def _append_batch(spark: SparkSession, args: Namespace) -> None:
    """Append a batch to a table with schema evolution; fail if the batch is quarantined."""
    table = EvolvingTable(spark, args.root)
    if not table.offer(args.number, spark.read.parquet(args.path)):
        raise SystemExit(
            f"Batch {args.number} is quarantined: {table.refused(args.number)[1]}"
        )


@JOBS.add("rebuild", "lake", "warehouse")
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema from the entire lake."""
    build_warehouse(Lake(spark, args.lake), get_warehouse(spark, args))


@JOBS.add("restate", "lake", "warehouse", "month")
def _restate(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one month of the sales fact table without duplicate rows."""
    upkeep.restate_month(Lake(spark, args.lake), get_warehouse(spark, args), args.month)


@JOBS.add("merge-orders", "source", "lake", "output")
def _merge_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the order change log into the lake."""
    changes_df = get_source(spark, args).read(ORDER_CHANGES)
    return upkeep.merge_order_changes(Lake(spark, args.lake), changes_df)


@JOBS.add("merge-sellers", "source", "warehouse")
def _merge_sellers(spark: SparkSession, args: Namespace) -> None:
    """Merge the seller change log into the seller dimension."""
    changes_df = get_source(spark, args).read(SELLER_CHANGES)
    upkeep.merge_seller_changes(get_warehouse(spark, args), changes_df)


@JOBS.add("catch-up-reviews", "source", "lake", "output")
def _catch_up_reviews(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest late-arriving reviews written after their order's purchase date was loaded."""
    return upkeep.catch_up_reviews(
        Lake(spark, args.lake), get_source(spark, args).read(REVIEWS)
    )


@JOBS.add("compact", "lake", "output")
def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate the lake and compact it into fewer files."""
    return upkeep.compact_lake(Lake(spark, args.lake))


@JOBS.add("superseded", "lake")
def _superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the lake directories superseded by merges and compaction, for retention cleanup."""
    lake = Lake(spark, args.lake)
    for name in (*LAKE_TABLES, ORDER_INDEX):
        for path in lake.superseded(name):
            print(path)


@JOBS.add("reconcile", "source", "lake", "output")
def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the lake against the source, counting missing and extra rows."""
    return compare_tables(
        get_source(spark, args).snapshot(), Lake(spark, args.lake).snapshot()
    )


@JOBS.add("publish", "lake", "releases")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Build, audit and publish the five star schema tables as a single release."""
    Releases(spark, args.releases).publish(
        build_star_schema(Lake(spark, args.lake).snapshot())
    )


@JOBS.add("roll-back", "releases")
def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back to the previous release."""
    Releases(spark, args.releases).roll_back()


@JOBS.add("validate-csv", "files", "output")
def _validate_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the records in each CSV file that a load would reject."""
    paths = dict(args.files)
    records = read_delivery(spark, paths, multi_line=not args.single_line)
    return delivery.validate_files(list_delivery(spark, paths), records)


@JOBS.add("load-csv", "files", "source", "quarantine")
def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Append CSV files to the source tables, once per file, and quarantine invalid records."""
    paths = dict(args.files)
    delivery.load_delivery(
        read_delivery(spark, paths, multi_line=not args.single_line),
        get_source(spark, args),
        args.quarantine,
        tables=paths,
        ledger=f"{args.quarantine}/_loaded",
        complete_products_only=args.complete_products_only,
    )


@JOBS.add("clean-products", "products", "export")
def _clean_products(spark: SparkSession, args: Namespace) -> None:
    """Export the complete records from product CSV files, and print the output path."""
    records = read_records(
        spark.read, args.path, PRODUCTS, names=read_header(spark, args.path)
    )
    print(write_csv(delivery.filter_complete_products(records), args.export))


@JOBS.add("export-csv", "csv_table", "source", "export")
def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export a source table as CSV files that round-trip losslessly, and print the output path."""
    print(write_csv(get_source(spark, args).read(args.name), args.export))


@JOBS.add("export-pseudonymised", "lake", "export", "areas")
def _export_pseudonymised(spark: SparkSession, args: Namespace) -> None:
    """Export the lake with ids pseudonymised using $SALESMART_EXPORT_SECRET, and print the path."""
    if not (secret := os.environ.get(SECRET_ENV_VAR)):
        raise SystemExit(
            f"Set {SECRET_ENV_VAR} to the secret from which pseudonyms are made"
        )
    tables = Lake(spark, args.lake).snapshot()
    print(export_pseudonymised(tables, args.export, secret, args.min_buyers))


@JOBS.add("export-orders", "lake", "export")
def _export_orders(spark: SparkSession, args: Namespace) -> None:
    """Export each order in the lake as a nested JSON document, and print the output path."""
    print(
        write_documents(
            build_order_documents(Lake(spark, args.lake).snapshot()), args.export
        )
    )


@JOBS.add("query", "query", "output")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a directory of Parquet tables."""
    queries = discover_queries()
    if args.name not in queries:
        raise SystemExit(
            f"There is no query {args.name!r}; the list command names them"
        )
    return queries[args.name](spark, args.tables)
