"""Batch jobs that load, validate and profile a delivery of CSV files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.files import get_append_options, exists
from salesmart.landing.records import (
    BAD_VALUE,
    DECIMAL_PATTERN,
    MISSING_VALUE_MARKERS,
    NULL_MARKERS,
    WRONG_FIELD_COUNT,
    get_accepted_rows,
    validate_records,
    is_full_match,
    parse_value,
    get_rejected_records,
)
from salesmart.operators.joins import semi_join, anti_join
from salesmart.operators.rows import drop_incomplete, union_all
from salesmart.schemas import PRODUCTS, SOURCE_SCHEMAS
from salesmart.sources.csv_files import split_files
from salesmart.sources.database import Database
from salesmart.sources.tables import ParquetSource
from salesmart.workspace import run_concurrently, materialize, tidy

INCOMPLETE_PRODUCT = "incomplete_product"


def load_delivery(
    records: DataFrame,
    target: ParquetSource | Database,
    quarantine: str,
    *,
    tables: Iterable[str] = tuple(SOURCE_SCHEMAS),
    ledger: str | None = None,
    complete_products_only: bool = False,
) -> None:
    """Append valid records to their source tables and rejected records to a quarantine folder.

    Missing ``tables`` are created even if the delivery has no records for them. The input is parsed
    once and staged by table, so each write reads only its own partition.

    If a ``ledger`` folder is given (one per target), each write records its file names and content
    checksums there and skips files that were already processed. This makes a partially failed load
    safe to retry.
    """
    validated = validate_records(
        records.select("file_name", "table_name", "record", "fields")
    )
    if complete_products_only:
        has_missing = F.arrays_overlap(
            "fields", F.lit([*NULL_MARKERS, *MISSING_VALUE_MARKERS])
        )
        incomplete = F.when(
            (F.col("table_name") == PRODUCTS) & has_missing, INCOMPLETE_PRODUCT
        )
        validated = validated.withColumn("reason", F.coalesce("reason", incomplete))
    is_rejected = F.col("reason").isNotNull()
    validated = validated.withColumn("record", F.when(is_rejected, F.col("record")))

    spark = records.sparkSession
    with tidy(spark):
        staged = materialize(validated, "table_name")
        with _process_new_files(
            staged.where(is_rejected), ledger, "quarantine"
        ) as pending:
            rejected = get_rejected_records(pending).hint("rebalance")
            rejected.write.options(**get_append_options()).parquet(quarantine, "append")

        def load_table(name: str) -> None:
            with _process_new_files(
                staged.where(F.col("table_name") == name), ledger, name
            ) as pending:
                target.append(name, get_accepted_rows(pending, name))

        run_concurrently(spark, load_table, tables)


def validate_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count each file's records, field-count rejects and bad-value rejects without loading it."""
    validated = validate_records(records).withColumn(
        "outcome", F.coalesce("reason", F.lit("accepted"))
    )
    outcome = F.col("outcome")
    return (
        union_all([files, validated])
        .groupBy("file_name", "table_name")
        .agg(
            F.count(outcome).alias("records"),
            F.count_if(outcome == WRONG_FIELD_COUNT).alias("wrong_field_count"),
            F.count_if(outcome == BAD_VALUE).alias("bad_values"),
            (F.count_if(outcome != "accepted") == 0).alias("is_clean"),
        )
    )


def filter_complete_products(records: DataFrame) -> DataFrame:
    """Return product records with a valid value in every column, matching columns by header."""
    records = _filter_valid_field_count(records.where(F.col("table_name") == PRODUCTS))
    values = []
    for column in SOURCE_SCHEMAS[PRODUCTS]:
        text = F.get(
            "fields", (F.array_position("header", column.name) - 1).cast("int")
        )
        value = parse_value(text, column.dataType.simpleString())
        values.append(
            F.when(~text.isin(*MISSING_VALUE_MARKERS), value).alias(column.name)
        )
    return drop_incomplete(records.select(values))


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer each table's column names and the narrowest type that fits each column's values.

    Unlike Spark's ``inferSchema``, this recognises and counts all missing-value markers. A column
    with no values is inferred as double, as in pandas.
    """
    lines = _filter_valid_field_count(split_files(files, keep_header=True))
    cells = lines.select(
        "table_name",
        "position",
        F.posexplode(F.arrays_zip("header", "fields")).alias("at", "cell"),
    )
    text = F.when(F.col("position") > 0, F.col("cell.fields"))
    type_rank = (
        F.when(text.isNull() | text.isin(*MISSING_VALUE_MARKERS), None)
        .when(is_full_match(text, "[+-]?[0-9]++"), 0)
        .when(is_full_match(text, f"{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]++)?"), 1)
        .otherwise(2)
    )
    types = F.lit(["integer", "double", "string"])
    return cells.groupBy(
        "table_name",
        (F.col("at") + 1).alias("column_position"),
        F.col("cell.header").alias("column_name"),
    ).agg(
        F.coalesce(F.get(types, F.max(type_rank)), F.lit("double")).alias(
            "inferred_type"
        ),
        F.count_if(text.isin(*MISSING_VALUE_MARKERS)).alias("missing_values"),
    )


@contextmanager
def _process_new_files(
    records: DataFrame, ledger: str | None, step: str
) -> Iterator[DataFrame]:
    """Yield records from files that ``step`` has not processed, updating the ledger on success."""
    if ledger is None:
        yield records
        return
    spark = records.sparkSession
    path = f"{ledger}/{step}"
    file_keys = ["file_name", "table_name"]
    checksum = F.sum(F.xxhash64("record", "fields").cast("decimal(28,0)")).alias(
        "content"
    )
    files = records.groupBy(file_keys).agg(checksum)
    if exists(spark, path):
        files = anti_join(
            files, spark.read.schema(files.schema).parquet(path), files.columns
        )
    yield semi_join(records, files, file_keys)
    files.write.options(**get_append_options()).parquet(path, "append")


def _filter_valid_field_count(records: DataFrame) -> DataFrame:
    return records.where(F.array_size("fields") == F.array_size("header"))
