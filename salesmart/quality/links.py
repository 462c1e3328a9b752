"""Referential integrity checks: count orphaned keys and join fan-out, and suggest repairs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import skew_join, semi_join
from salesmart.operators.rows import total, union_all
from salesmart.operators.slicing import Tables
from salesmart.schemas import (
    CATEGORY,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATIONS,
)
from salesmart.sources.warehouse import FACT_SALES
from salesmart.star.schema import FACT_JOIN_KEYS
from salesmart.workspace import run_concurrently, materialize


class ForeignKey(NamedTuple):
    """A child table column that references a parent table column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


SOURCE_FOREIGN_KEYS = (
    ForeignKey(ITEMS, "order_id", ORDERS, "order_id"),
    ForeignKey(PAYMENTS, "order_id", ORDERS, "order_id"),
    ForeignKey(REVIEWS, "order_id", ORDERS, "order_id"),
    ForeignKey(ORDERS, "customer_id", CUSTOMERS, "customer_id"),
    ForeignKey(ITEMS, "product_id", PRODUCTS, "product_id"),
    ForeignKey(ITEMS, "seller_id", SELLERS, "seller_id"),
    ForeignKey(PRODUCTS, CATEGORY, TRANSLATIONS, CATEGORY),
    ForeignKey(
        CUSTOMERS,
        "customer_zip_code_prefix",
        GEOLOCATION,
        "geolocation_zip_code_prefix",
    ),
    ForeignKey(
        SELLERS, "seller_zip_code_prefix", GEOLOCATION, "geolocation_zip_code_prefix"
    ),
)


def audit_foreign_keys(tables: Tables) -> DataFrame:
    """Count null keys, orphaned child rows and unreferenced parent values for each foreign key."""

    def audit(fk: ForeignKey) -> DataFrame:
        return _count_child_and_parent_rows(tables, fk).agg(
            F.lit(fk.child_table).alias("child_table"),
            F.lit(fk.parent_table).alias("parent_table"),
            total("children").alias("child_rows"),
            total("children", F.isnull("value")).alias("null_rows"),
            total("children", _is_orphan()).alias("orphan_rows"),
            F.count_if(_is_orphan()).alias("orphan_values"),
            F.count_if(F.col("children") == 0).alias("unused_parent_values"),
        )

    return union_all(audit(fk) for fk in SOURCE_FOREIGN_KEYS)


def audit_star_joins(star_tables: Tables) -> DataFrame:
    """Count the facts that an inner join to each dimension would drop or duplicate.

    ``joined_rows`` is the join's row count, derived from per-key counts without running the join.
    """

    def audit(dimension: str, fact_col: str, dim_col: str) -> DataFrame:
        return _count_child_and_parent_rows(
            star_tables, ForeignKey(FACT_SALES, fact_col, dimension, dim_col)
        ).agg(
            F.lit(dimension).alias("dimension"),
            total("children").alias("fact_rows"),
            total("children", F.isnull("value")).alias("null_key_facts"),
            total("children", _is_orphan()).alias("unmatched_facts"),
            total("children", F.col("parents") > 1).alias("multiplied_facts"),
            total(F.col("children") * F.col("parents")).alias("joined_rows"),
        )

    return union_all(
        audit(dimension, *columns) for dimension, columns in FACT_JOIN_KEYS.items()
    )


def suggest_foreign_key_repairs(tables: Tables) -> DataFrame:
    """Return each orphaned ``written_value`` that matches a parent ``known_value`` once normalized.

    Ids and categories may differ in case and surrounding spaces, zip prefixes in a suffix or missing
    leading zeros. If several parent values match, only one already in normalized form is suggested.
    """

    def suggest_repairs(fk: ForeignKey) -> DataFrame:
        normalized = (
            _normalize_zip_prefix()
            if fk.parent_table == GEOLOCATION
            else _normalize_id()
        )
        orphans = (
            _count_child_and_parent_rows(tables, fk)
            .filter(_is_orphan())
            .withColumn("plain", normalized)
        )
        orphans = materialize(orphans)
        parent_keys = tables[fk.parent_table].select(fk.parent_column).toDF("value")
        canonical_match = F.max(
            F.when(F.col("value") == F.col("plain"), F.col("value"))
        )
        unique_match = F.when(F.min("value") == F.max("value"), F.min("value"))
        matches = (
            semi_join(parent_keys.withColumn("plain", normalized), orphans, "plain")
            .groupBy("plain")
            .agg(F.coalesce(canonical_match, unique_match).alias("known_value"))
        )
        return skew_join(orphans, matches.dropna(), "plain").select(
            F.lit(fk.child_table).alias("child_table"),
            F.lit(fk.child_column).alias("column_name"),
            F.col("value").alias("written_value"),
            "known_value",
            F.col("children").alias("row_count"),
        )

    return union_all(
        run_concurrently(
            tables[ORDERS].sparkSession, suggest_repairs, SOURCE_FOREIGN_KEYS
        ).values()
    )


def _count_child_and_parent_rows(tables: Tables, fk: ForeignKey) -> DataFrame:
    """Return the ``children`` and ``parents`` row counts for each foreign key ``value``.

    Both sides are counted in one aggregation, avoiding a join that a hot key could skew.
    """
    child = tables[fk.child_table].select(fk.child_column, F.lit(True))
    parent = tables[fk.parent_table].select(fk.parent_column, F.lit(False)).dropna()
    by_value = child.union(parent).toDF("value", "is_child").groupBy("value")
    return by_value.agg(
        F.count_if("is_child").alias("children"),
        F.count_if(~F.col("is_child")).alias("parents"),
    )


def _is_orphan() -> Column:
    return F.isnotnull("value") & (F.col("parents") == 0)


def _normalize_id() -> Column:
    return F.lower(F.trim("value"))


def _normalize_zip_prefix() -> Column:
    digits = F.regexp_extract(F.trim("value"), r"\A([0-9]{1,5})(?:-[0-9]+)?\z", 1)
    return F.lpad(F.nullif(digits, F.lit("")), 5, "0")
