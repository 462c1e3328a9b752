"""Export orders as nested documents in JSON Lines format, for systems that cannot join tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from salesmart.files import VersionedFolder
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import merge_by_id, union_all
from salesmart.operators.sieve import reduce_duplicate_keys
from salesmart.operators.slicing import Tables
from salesmart.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT,
    REVIEWS,
    SCHEMAS,
)

# Maps each array field of a document to its source table.
ARRAY_FIELD_TABLES = {"items": ITEMS, "payments": PAYMENTS, "reviews": REVIEWS}
DOCUMENT_SCHEMA = StructType(
    [
        *SCHEMAS[ORDERS],
        StructField("customer", SCHEMAS[CUSTOMERS]),
        *(
            StructField(name, ArrayType(SCHEMAS[table]))
            for name, table in ARRAY_FIELD_TABLES.items()
        ),
    ]
)

# By default, Spark omits null fields and truncates timestamps to milliseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# The (label, amount) columns used to summarise the elements of each array field.
_SUMMARY_COLUMNS = {
    "items": ("product_id", "price"),
    "payments": ("payment_type", "payment_value"),
    "reviews": ("review_comment_message", "review_score"),
}


def build_order_documents(tables: Tables) -> DataFrame:
    """Build one row per order id, with a nullable ``customer`` struct and three child arrays.

    Orders and customers with duplicate ids are merged. Arrays keep duplicate rows and are empty
    rather than null. Orphan rows are dropped before aggregation, so skew on a null or unmatched key
    uses no memory. Each document must fit in the memory of one task, and of any downstream reader.
    """
    orders_df = _merge_duplicates(tables[ORDERS])
    customers_df = _merge_duplicates(tables[CUSTOMERS])
    customer_structs_df = customers_df.select(
        "customer_id", F.struct("*").alias("customer")
    )
    df = skew_join(orders_df, customer_structs_df, "customer_id", "left")
    order_ids_df = tables[ORDERS].select("order_id").distinct()
    for name, table in ARRAY_FIELD_TABLES.items():
        # The orphan filter, the aggregation and the join back to orders all reuse this shuffle.
        child_df = tables[table].repartition("order_id")
        columns = tables[table].columns
        child_df = child_df.join(order_ids_df.hint("shuffle_hash"), "order_id")
        arrays_df = child_df.groupBy("order_id").agg(
            F.collect_list(F.struct(*columns)).alias(name)
        )
        df = df.join(arrays_df, "order_id", "left").withColumn(
            name, F.coalesce(name, F.array())
        )
    return df.select(DOCUMENT_SCHEMA.names)


def _merge_duplicates(df: DataFrame) -> DataFrame:
    key = df.columns[0]
    return reduce_duplicate_keys(df.dropna(subset=key), key, merge_by_id)


def write_documents(documents_df: DataFrame, folder: str) -> str:
    """Write a new export version as lossless UTF-8 JSON Lines, and return its path."""
    with VersionedFolder(documents_df.sparkSession, folder).new_version() as path:
        documents_df.write.options(**_JSON_OPTIONS).json(path)
    return path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents from the current export version, failing on malformed records."""
    path = VersionedFolder(spark, folder).require_current()
    return (
        spark.read.schema(DOCUMENT_SCHEMA)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(path)
    )


def explode_document_arrays(documents_df: DataFrame) -> DataFrame:
    """Return a ``label`` and ``amount`` row per array element, and a placeholder per empty array."""

    def summarise_array(name: str) -> Column:
        label_field, amount_field = _SUMMARY_COLUMNS[name]

        def summarise_element(element: Column) -> Column:
            return F.struct(
                F.lit(name).alias("list_name"),
                element.isNull().alias("is_empty"),
                element[label_field].alias("label"),
                element[amount_field].cast("double").alias("amount"),
            )

        elements = F.when(F.size(name) > 0, F.col(name)).otherwise(F.array(F.lit(None)))
        return F.transform(elements, summarise_element)

    exploded = F.inline(F.concat(*map(summarise_array, ARRAY_FIELD_TABLES)))
    return documents_df.select(
        "order_id", PURCHASED_AT, "customer.customer_zip_code_prefix", exploded
    )
