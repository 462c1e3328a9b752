"""Profiles of the source's columns and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.rows import total, union_all
from salesmart.operators.slicing import Tables
from salesmart.schemas import (
    CATEGORY,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATIONS,
)

# The keys that joins assume and the source does not enforce.
ASSUMED_KEYS = {
    ORDERS: ("order_id",),
    ITEMS: ("order_id", "order_item_id"),
    PAYMENTS: ("order_id", "payment_sequential"),
    REVIEWS: ("review_id",),
    CUSTOMERS: ("customer_id",),
    SELLERS: ("seller_id",),
    PRODUCTS: ("product_id",),
    TRANSLATIONS: (CATEGORY,),
}

# The three kinds of value in a profile, each with the column types that it holds.
_TYPE_GROUPS = {
    "text": ("string",),
    "number": ("double", "float", "int"),
    "time": ("timestamp_ntz",),
}


def profile_columns(tables: Tables) -> DataFrame:
    """One row per column: its nulls, its exact number of distinct values, and its extremes.

    Each table is read once. The values of all columns are counted in a single shuffle, in which a
    number stands for the column, and every measure is taken from those counts.
    """
    columns, cells = [], []
    for table, rows in tables.items():
        cells.append(_unpivot_columns(rows, first_number=len(columns)))
        columns += [(table, name, kind == "string") for name, kind in rows.dtypes]
    table_names, column_names, are_text = (
        F.lit(list(part)) for part in zip(*columns, strict=True)
    )
    # A weightless null for each column keeps the columns of an empty table in the result.
    numbers = (
        cells[0].sparkSession.range(0, len(columns), numPartitions=1).toDF("column")
    )
    values = (
        union_all([*cells, numbers.withColumn("copies", F.lit(0))])
        .groupBy("column", *_TYPE_GROUPS)
        .agg(F.sum("copies").alias("copies"))
    )
    number = F.col("column").cast("int")
    is_null = F.col("text").isNull() & F.col("number").isNull() & F.col("time").isNull()
    is_blank = F.btrim("text", F.lit(" \t\r\n")) == ""
    return (
        values.groupBy("column")
        .agg(
            F.get(table_names, number).alias("table_name"),
            F.get(column_names, number).alias("column_name"),
            F.sum("copies").alias("row_count"),
            total("copies", is_null).alias("null_values"),
            F.count_if(~is_null).alias("distinct_values"),
            F.when(F.get(are_text, number), total("copies", is_blank)).alias(
                "blank_values"
            ),
            F.max(F.length("text")).alias("max_length"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
        .drop("column")
    )


def audit_keys(tables: Tables) -> DataFrame:
    """One row per table: how often its assumed key is null, repeated, or on rows that disagree."""

    def audit(name: str, rows: DataFrame) -> DataFrame:
        key = ASSUMED_KEYS[name]
        variants = rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
        keys = variants.groupBy(*key).agg(
            F.sum("copies").alias("copies"), F.count("*").alias("variants")
        )
        known = F.least(F.lit(True), *(F.col(column).isNotNull() for column in key))
        return keys.agg(
            F.lit(name).alias("table_name"),
            total("copies").alias("row_count"),
            total("copies", ~known).alias("null_key_rows"),
            F.count_if(known).alias("distinct_keys"),
            F.count_if(known & (F.col("copies") > 1)).alias("repeated_keys"),
            F.count_if(known & (F.col("variants") > 1)).alias("conflicting_keys"),
            total(F.col("copies") - F.col("variants")).alias("surplus_copies"),
        )

    return union_all(audit(name, tables[name]) for name in ASSUMED_KEYS)


def _unpivot_columns(rows: DataFrame, first_number: int) -> DataFrame:
    """One row per value of a table, with its ``column`` number and the value under its kind."""
    cells = []
    for number, (column, column_type) in enumerate(rows.dtypes, start=first_number):
        if not any(column_type in types for types in _TYPE_GROUPS.values()):
            raise TypeError(f"Cannot profile {column} of type {column_type}")
        slots = ", ".join(
            f"CAST({f'`{column}`' if column_type in types else 'NULL'} AS {types[0]}) AS {kind}"
            for kind, types in _TYPE_GROUPS.items()
        )
        cells.append(f"struct({number} AS column, {slots})")
    return rows.selectExpr(f"inline(array({', '.join(cells)}))", "1 AS copies")
