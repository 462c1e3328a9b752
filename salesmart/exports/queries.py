"""Queries that export Parquet tables to the shared directory and read the results back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.exports import documents, pseudonyms
from salesmart.sources.tables import ParquetSource
from salesmart.workspace import new_folder_path

# For demos and testing only. The export-pseudonymised command has no default secret.
EXAMPLE_SECRET = "example-secret"


def pseudonymised_export(
    spark: SparkSession,
    folder: str,
    secret: str = EXAMPLE_SECRET,
    min_buyers: int = pseudonyms.MIN_BUYERS,
) -> DataFrame:
    """Export pseudonymised tables, and join the exported items to their buyers and areas."""
    tables = ParquetSource(spark, folder).snapshot()
    export_dir = new_folder_path(spark, "pseudonymised")
    path = pseudonyms.export_pseudonymised(tables, export_dir, secret, min_buyers)
    return pseudonyms.read_exported_sales(spark, path)


def order_documents_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each order as a JSON document, then read the export back and explode its arrays."""
    tables = ParquetSource(spark, folder).snapshot()
    export_dir = new_folder_path(spark, "documents")
    documents.write_documents(documents.build_order_documents(tables), export_dir)
    return documents.explode_document_arrays(
        documents.read_documents(spark, export_dir)
    )
