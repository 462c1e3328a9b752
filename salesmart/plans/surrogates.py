"""A star schema whose item facts reference their dimensions by stable integer surrogate keys.

Each load assigns keys to new ids in ascending order after the current maximum key, so the same
loads produce the same keys on any cluster. Key 0 is reserved for the null id. An id with no source
row gets a placeholder with null attributes, which a later load populates under the same key.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_join, anti_join
from salesmart.operators.ordered import OrderedGroups
from salesmart.operators.rows import distinct_except, merge_by_id, union_all
from salesmart.operators.sieve import BloomFilter, reduce_duplicate_keys
from salesmart.operators.slicing import Tables
from salesmart.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, PURCHASED_AT, SELLERS
from salesmart.sources.warehouse import Warehouse
from salesmart.workspace import run_concurrently, materialize, tidy

KEYED_FACTS = "keyed_fact_items"
PLACEHOLDER = "is_placeholder"


class SurrogateKeyDimension(NamedTuple):
    """A dimension table, its source table, natural key (``id``) and surrogate key (``key``)."""

    table: str
    source_table: str
    id: str
    key: str


KEYED_DIMENSIONS = (
    SurrogateKeyDimension(
        "keyed_dim_customer", CUSTOMERS, "customer_id", "customer_key"
    ),
    SurrogateKeyDimension("keyed_dim_seller", SELLERS, "seller_id", "seller_key"),
    SurrogateKeyDimension("keyed_dim_product", PRODUCTS, "product_id", "product_key"),
)


@dataclass(frozen=True)
class SurrogateKeyStar:
    """The three surrogate-key dimensions and their fact table in a warehouse."""

    warehouse: Warehouse

    def load(self, load_id: str, tables: Tables) -> None:
        """Load the dimensions, then append one fact per item row, including duplicates.

        The other tables supply attributes, and their rows with duplicate ids are merged. Facts are
        appended once per ``load_id``, so an interrupted or completed load is safe to rerun.
        """
        orders = tables[ORDERS].select("order_id", "customer_id", PURCHASED_AT)
        orders = reduce_duplicate_keys(
            orders.dropna(subset="order_id"), "order_id", merge_by_id
        )
        with tidy(self.warehouse.spark):
            sales = materialize(
                skew_join(tables[ITEMS], orders, "order_id", "left"), compact=True
            )

            def load_dimension(dimension: SurrogateKeyDimension) -> None:
                self._extend(dimension, sales, tables[dimension.source_table])

            run_concurrently(self.warehouse.spark, load_dimension, KEYED_DIMENSIONS)
            if not self._has_load(load_id):
                facts = self._keyed(sales).withColumn("load_id", F.lit(load_id))
                self.warehouse.append(KEYED_FACTS, facts)

    def sales(self) -> DataFrame:
        """Return the facts joined to their dimensions' natural keys and current attributes."""
        df = self.warehouse.read(KEYED_FACTS)
        for dimension in KEYED_DIMENSIONS:
            dim_df = self.warehouse.read(dimension.table).drop(PLACEHOLDER)
            df = skew_join(df, dim_df, dimension.key)
        return df

    def _has_load(self, load_id: str) -> bool:
        if not self.warehouse.settle(KEYED_FACTS):
            return False
        return (
            not self.warehouse.read(KEYED_FACTS)
            .filter(F.col("load_id") == load_id)
            .isEmpty()
        )

    def _keyed(self, sales: DataFrame) -> DataFrame:
        for dimension in KEYED_DIMENSIONS:
            key_lookup = self.warehouse.read(dimension.table).select(
                dimension.id, dimension.key
            )
            sales = skew_join(sales, key_lookup, dimension.id, match_nulls=True).drop(
                dimension.id
            )
        return sales

    def _extend(
        self, dimension: SurrogateKeyDimension, sales: DataFrame, source: DataFrame
    ) -> None:
        """Append new dimension members, rewriting the table only if a placeholder is populated."""
        table, _, id_col, key_col = dimension
        if not self.warehouse.settle(table):
            unknown_member = (
                self.warehouse.spark.range(1)
                .toDF(key_col)
                .withColumn(PLACEHOLDER, F.lit(False))
            )
            self.warehouse.replace(table, union_all([unknown_member, source.limit(0)]))
        existing = self.warehouse.read(table)
        new_ids = materialize(
            distinct_except(sales.select(id_col).dropna(), existing), compact=True
        )
        next_key = existing.agg(F.max(key_col)).first()[0] + 1
        numbered_ids = OrderedGroups.of(new_ids, [], id_col).with_position(key_col).rows
        placeholders = existing.filter(PLACEHOLDER).select(id_col, key_col)

        lookup_ids = union_all([new_ids, placeholders])
        attributes = merge_by_id(BloomFilter.of(lookup_ids, id_col).caught(source))
        members = union_all(
            [numbered_ids.withColumn(key_col, F.col(key_col) + next_key), placeholders]
        )
        members = members.join(
            attributes.withColumn(PLACEHOLDER, F.lit(False)), id_col, "left"
        )
        is_new = F.col(key_col) >= next_key
        upserts = members.fillna({PLACEHOLDER: True}).filter(
            is_new | ~F.col(PLACEHOLDER)
        )
        upserts = materialize(upserts, compact=True)
        if not upserts.filter(~is_new).isEmpty():
            self.warehouse.replace(
                table, anti_join(existing, upserts, key_col).unionByName(upserts)
            )
        elif not upserts.isEmpty():
            self.warehouse.append(table, upserts)
