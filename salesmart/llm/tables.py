"""Readers for the corpus tables, each stored in a folder as ``NAME.parquet``.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id and quality (0 or
1); ``benchmark`` has item_id and text; ``pages`` has page_id, url and html.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def read_texts(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table for expensive per-text processing, rebalancing it if it is a single file."""
    return repartition_single_file(read_table(spark, folder, table_name))


def repartition_single_file(df: DataFrame) -> DataFrame:
    """Rebalance single-file input, since Spark cannot split a file with only one row group."""
    return df.hint("rebalance") if len(df.inputFiles()) == 1 else df
