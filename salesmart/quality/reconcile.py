"""Reconciliation checks: source vs. lake, items vs. facts, and amounts due vs. payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import day_of
from salesmart.functions.money import cents, from_cents
from salesmart.operators.joins import skew_join
from salesmart.operators.rows import union_all
from salesmart.operators.slicing import Tables
from salesmart.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SELLERS,
)


def compare_tables(source: Tables, lake: Tables) -> DataFrame:
    """Count missing and surplus lake rows per table, comparing full rows, duplicates included."""

    def compare_table(name: str) -> DataFrame:
        columns = source[name].columns
        combined = union_all(
            df.select(*columns, F.lit(in_lake).alias("in_lake"))
            for df, in_lake in ((source[name], False), (lake[name], True))
        )
        row_counts = combined.groupBy(columns).agg(
            F.count_if(~F.col("in_lake")).alias("wanted"),
            F.count_if("in_lake").alias("landed"),
        )
        source_count = F.col("wanted")
        lake_count = F.col("landed")
        metrics = {
            "source_rows": source_count,
            "lake_rows": lake_count,
            "missing_rows": F.greatest(source_count - lake_count, F.lit(0)),
            "surplus_rows": F.greatest(lake_count - source_count, F.lit(0)),
        }
        sums = [F.sum(value).alias(metric) for metric, value in metrics.items()]
        return row_counts.agg(F.lit(name).alias("table_name"), *sums)

    return union_all(compare_table(name) for name in source).fillna(0)


def missed_orders(expected_orders: DataFrame, landed_orders: DataFrame) -> DataFrame:
    """Return the purchase dates to backfill: those with expected order ids that have not landed.

    Each order is counted on its earliest purchase date. Orders with a null date cannot be recovered
    by a backfill.
    """
    tagged_dfs = [
        expected_orders.select(
            "order_id", PURCHASED_AT, F.lit(False).alias("has_landed")
        ),
        landed_orders.select("order_id", F.lit(True).alias("has_landed")),
    ]
    orders = (
        union_all(tagged_dfs)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            day_of(F.min(PURCHASED_AT)).alias("purchase_date"),
            F.bool_or(~F.col("has_landed")).alias("is_known"),
            F.bool_or("has_landed").alias("has_landed"),
        )
    )
    return (
        orders.filter("is_known")
        .groupBy("purchase_date")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(~F.col("has_landed")).alias("missed"),
        )
        .filter(F.col("missed") > 0)
    )


def find_dropped_items(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return items dropped by product cleaning or the fact joins, with the first ``reason``."""
    customer_counts = _row_counts(customers, "customer_id", "accounts")
    order_flags = (
        skew_join(orders, customer_counts, "customer_id", "left")
        .groupBy("order_id")
        .agg((F.count("accounts") > 0).alias("has_customer"))
    )
    is_complete = F.least(*(F.col(name).isNotNull() for name in products.columns))
    product_flags = products.groupBy("product_id").agg(
        F.bool_or(is_complete).alias("is_complete")
    )

    joined = skew_join(items, order_flags, "order_id", "left")
    joined = skew_join(
        joined, _row_counts(sellers, "seller_id", "sellers"), "seller_id", "left"
    )
    joined = skew_join(joined, product_flags, "product_id", "left")
    reason = (
        F.when(F.col("has_customer").isNull(), "no_order")
        .when(~F.col("has_customer"), "no_customer")
        .when(F.col("sellers").isNull(), "no_seller")
        .when(F.col("is_complete").isNull(), "no_product")
        .when(~F.col("is_complete"), "incomplete_product")
    )
    return joined.select(*items.columns, reason.alias("reason")).dropna(subset="reason")


def fact_inflation(tables: Tables) -> DataFrame:
    """Return orders with more fact rows than items, and the sales overstated by that join fan-out.

    The fact row count is a product of source row counts, so the fact table itself is never built.
    """
    customer_counts = _row_counts(tables[CUSTOMERS], "customer_id", "accounts")
    order_counts = (
        skew_join(tables[ORDERS], customer_counts, "customer_id")
        .groupBy("order_id")
        .agg(F.sum("accounts").alias("order_copies"))
    )
    items = tables[ITEMS]
    items = skew_join(
        items, _row_counts(tables[SELLERS], "seller_id", "sellers"), "seller_id"
    )
    items = skew_join(
        items, _row_counts(tables[PRODUCTS], "product_id", "products"), "product_id"
    )
    item_fanout = F.col("sellers") * F.col("products")
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("item_rows"),
        F.sum(cents("price")).alias("item_cents"),
        F.sum(item_fanout).alias("item_copies"),
        F.sum(item_fanout * cents("price")).alias("copied_cents"),
    )
    per_order = (
        item_totals.join(order_counts, "order_id")
        .join(
            _row_counts(tables[PAYMENTS], "order_id", "payment_rows"),
            "order_id",
            "left",
        )
        .join(
            _row_counts(tables[REVIEWS], "order_id", "review_rows"), "order_id", "left"
        )
        .fillna(0, ["payment_rows", "review_rows"])
    )
    one = F.lit(1)
    fanout = (
        F.col("order_copies")
        * F.greatest("payment_rows", one)
        * F.greatest("review_rows", one)
    )
    return per_order.select(
        "order_id",
        "item_rows",
        "payment_rows",
        "review_rows",
        (fanout * F.col("item_copies")).alias("fact_rows"),
        from_cents("item_cents").alias("item_sales"),
        from_cents(fanout * F.col("copied_cents") - F.col("item_cents")).alias(
            "overstated_sales"
        ),
    ).filter(F.col("fact_rows") > F.col("item_rows"))


def payment_balances(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's amount due (items plus freight), amount paid and balance ``verdict``."""
    due = items.select(
        "order_id", (cents("price") + cents("freight_value")).alias("due")
    )
    paid = payments.select("order_id", cents("payment_value").alias("paid"))
    totals = (
        union_all([due, paid])
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.sum("due").alias("due"), F.sum("paid").alias("paid"))
    )
    due_cents, paid_cents = (F.coalesce(name, F.lit(0)) for name in ("due", "paid"))
    verdict = (
        F.when(F.col("due").isNull(), "no_items")
        .when(F.col("paid").isNull(), "no_payment")
        .when(paid_cents > due_cents, "overpaid")
        .when(paid_cents < due_cents, "underpaid")
        .otherwise("balanced")
    )
    return totals.select(
        "order_id",
        due_cents.alias("due_cents"),
        paid_cents.alias("paid_cents"),
        (paid_cents - due_cents).alias("difference_cents"),
        verdict.alias("verdict"),
    )


def _row_counts(df: DataFrame, key: str, count_column: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(count_column))
