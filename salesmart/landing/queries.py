"""CSV jobs over a folder of Parquet tables, whose ``csv_files`` table holds the delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.landing import delivery
from salesmart.operators.rows import union_all
from salesmart.plans.ingest import ingest_snapshot
from salesmart.plans.load import build_warehouse
from salesmart.quality.profile import profile_columns
from salesmart.schemas import CSV_FILES, PRODUCTS, REVIEWS, SOURCE_SCHEMAS
from salesmart.sources.csv_files import read_csv, split_files, write_csv
from salesmart.sources.lake import Lake
from salesmart.sources.tables import ParquetSource, read_tables
from salesmart.sources.warehouse import FACT_SALES, Warehouse
from salesmart.workspace import new_folder_path


def load_source_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery into new source tables and profile each loaded column."""
    [files] = read_tables(spark, folder, CSV_FILES)
    source, rejected = _load(files)
    profile = profile_columns({name: source.read(name) for name in SOURCE_SCHEMAS})
    by_table = union_all([files, rejected]).groupBy("table_name")
    return profile.join(
        by_table.agg(F.count("reason").alias("rejects")), "table_name"
    ).select(
        "table_name",
        "column_name",
        F.col("row_count").alias("loaded_rows"),
        F.col("rejects").alias("rejected_rows"),
        "null_values",
        "distinct_values",
    )


def load_reviews_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the review files, which contain multiline fields, and return the loaded reviews."""
    [files] = read_tables(spark, folder, CSV_FILES)
    source, _ = _load(files.filter(F.col("table_name") == REVIEWS), tables=[REVIEWS])
    return source.read(REVIEWS)


def csv_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build source tables, lake and warehouse from the delivery and return the sales fact table."""
    source, _ = _load(
        *read_tables(spark, folder, CSV_FILES), complete_products_only=True
    )
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    ingest_snapshot(source, lake)
    build_warehouse(lake, warehouse)
    return warehouse.read(FACT_SALES)


def clean_products_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the complete product records to new CSV files and read them back."""
    products = delivery.filter_complete_products(
        split_files(*read_tables(spark, folder, CSV_FILES))
    )
    path = write_csv(products, new_folder_path(spark, "products"))
    return read_csv(spark, path, SOURCE_SCHEMAS[PRODUCTS])


def csv_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many records a load would reject from each file."""
    [files] = read_tables(spark, folder, CSV_FILES)
    return delivery.validate_files(files, split_files(files))


def csv_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the delivery's column names and types without a declared schema."""
    return delivery.infer_schemas(*read_tables(spark, folder, CSV_FILES))


def export_reviews_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the reviews as CSV files and read them back."""
    path = write_csv(
        *read_tables(spark, folder, REVIEWS), new_folder_path(spark, "reviews")
    )
    return read_csv(spark, path, SOURCE_SCHEMAS[REVIEWS])


def _load(files: DataFrame, **options) -> tuple[ParquetSource, DataFrame]:
    """Load files into new source tables and return the source and the quarantined records."""
    spark = files.sparkSession
    source = ParquetSource(spark, new_folder_path(spark, "source"))
    quarantine = new_folder_path(spark, "quarantine")
    delivery.load_delivery(split_files(files), source, quarantine, **options)
    return source, spark.read.parquet(quarantine)
