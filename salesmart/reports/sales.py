"""Sales reports by product, period, state and seller. Items are not filtered by order status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import day_of, month_key, month_start
from salesmart.functions.money import cents, from_cents
from salesmart.operators.joins import skew_join
from salesmart.operators.ordered import OrderedGroups, as_of_join
from salesmart.operators.rows import (
    latest_changes,
    merge_by_id,
    global_aggregate,
    union_all,
)
from salesmart.schemas import CATEGORY, MONTH, PURCHASED_AT, SHIPPED_AT
from salesmart.star.conformed import (
    scored_reviews,
    with_category,
    with_customer,
    with_purchase_time,
)
from salesmart.workspace import materialize

# 52 weeks, so that a day is compared with the same weekday.
YEAR_AGO_DAYS = 364
# Cumulative sales percentage threshold for each ABC class.
ABC_LIMITS = {"A": 80, "B": 95}


def sales_rollup(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up sales by year, quarter, customer state and category, up to a grand total.

    ``level`` is the number of grouping columns. Items are pre-aggregated by order and category, so
    a bulk order contributes few rows to the join. An order has one timestamp and one state, so it
    counts once per category and once in the subtotals, which avoids a distinct count.
    """
    group_cols = ["year", "quarter", "customer_state", CATEGORY]
    item_measures = {
        "items": F.lit(1),
        "price": cents("price"),
        "freight": cents("freight_value"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in item_measures]
    grouped_items = (
        with_category(items, products)
        .withColumns(item_measures)
        .groupBy("order_id", CATEGORY)
    )
    is_first = (
        F.row_number().over(Window.partitionBy("order_id").orderBy(CATEGORY)) == 1
    )
    order_sales = (
        grouped_items.agg(*sum_exprs)
        .join(merge_by_id(orders), "order_id")
        .withColumn("is_first", is_first)
    )
    base_aggregates = (
        with_customer(order_sales, customers, "customer_state")
        .withColumns({"year": F.year(PURCHASED_AT), "quarter": F.quarter(PURCHASED_AT)})
        .groupBy(group_cols)
        .agg(
            *sum_exprs,
            F.count("*").alias("in_category"),
            F.count_if("is_first").alias("once"),
        )
    )

    level = F.col("level")
    rollup_cols = [
        F.when(level > i, F.col(name)).alias(name) for i, name in enumerate(group_cols)
    ]
    order_count = F.when(level == len(group_cols), F.col("in_category")).otherwise(
        F.col("once")
    )
    totals = base_aggregates.withColumn(
        "level", F.explode(F.lit(list(range(len(group_cols) + 1))))
    )
    totals = totals.groupBy("level", *rollup_cols).agg(
        *sum_exprs, F.sum(order_count).alias("orders")
    )
    return totals.select(
        "level",
        *group_cols,
        "items",
        "orders",
        from_cents("price").alias("sales_amount"),
        from_cents("freight").alias("freight_value"),
    )


def daily_category_sales(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate ``units`` and ``cents`` by category and ``sales_date``, for days with sales."""
    enriched_items = with_category(with_purchase_time(items, orders), products)
    return enriched_items.groupBy(
        CATEGORY, day_of(PURCHASED_AT).alias("sales_date")
    ).agg(F.count("*").alias("units"), F.sum(cents("price")).alias("cents"))


def sales_trend(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Return daily category sales with 7-day moving average, month-to-date and prior-year values.

    Missing days are zero-filled. Window partitions hold one row per day, so the date range bounds
    their size.
    """
    daily_sales = materialize(daily_category_sales(orders, items, products))
    date_spine = global_aggregate(
        daily_sales, F.sequence(F.min("sales_date"), F.max("sales_date"))
    )
    zero_sales = (
        daily_sales.select(CATEGORY)
        .distinct()
        .withColumn("calendar", date_spine)
        .select(
            CATEGORY, F.explode("calendar").alias("sales_date"), F.lit(0).alias("cents")
        )
    )
    grouped_sales = union_all([daily_sales, zero_sales]).groupBy(CATEGORY, "sales_date")
    category_window = Window.partitionBy(CATEGORY).orderBy("sales_date")
    month_window = Window.partitionBy(CATEGORY, month_start("sales_date")).orderBy(
        "sales_date"
    )
    return grouped_sales.agg(F.sum("cents").alias("cents")).select(
        CATEGORY,
        "sales_date",
        from_cents("cents").alias("sales_amount"),
        from_cents(F.avg("cents").over(category_window.rowsBetween(-6, 0))).alias(
            "average_7_days"
        ),
        from_cents(F.sum("cents").over(month_window)).alias("month_to_date"),
        from_cents(F.lag("cents", YEAR_AGO_DAYS).over(category_window)).alias(
            "year_ago"
        ),
    )


def top_products(
    orders: DataFrame, items: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by sales per category and year, breaking ties by lowest id.

    Spark pushes the rank limit into each map task, so a large category is not shuffled in full.
    """
    sales = (
        with_purchase_time(items, orders)
        .groupBy(F.year(PURCHASED_AT).alias("year"), "product_id")
        .agg(F.count("*").alias("items"), F.sum(cents("price")).alias("cents"))
    )
    rank_window = Window.partitionBy("year", CATEGORY).orderBy(
        F.desc("cents"), "product_id"
    )
    ranked = with_category(sales, products, "inner").select(
        "year",
        CATEGORY,
        F.row_number().over(rank_window).alias("sales_rank"),
        "product_id",
        "items",
        from_cents("cents").alias("sales_amount"),
    )
    return ranked.filter(F.col("sales_rank") <= top_n)


def abc_classes(items: DataFrame) -> DataFrame:
    """Rank products with positive sales and assign each an ABC class.

    The class depends on the cumulative sales share of the higher-ranked products.
    """
    sales = (
        items.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(F.sum(cents("price")).alias("cents"))
        .filter(F.col("cents") > 0)
        .withColumn("best_first", -F.col("cents"))
    )
    ordered_sales = OrderedGroups.of(sales, [], ["best_first", "product_id"])
    ranked = ordered_sales.with_totals(products=F.lit(1), sales=F.col("cents")).rows
    preceding_sales, total_sales = (
        F.col(name).cast("decimal(19,0)") for name in ("sales.before", "sales.all")
    )
    class_exprs = [
        F.when(preceding_sales * 100 < total_sales * limit, name)
        for name, limit in ABC_LIMITS.items()
    ]
    return ranked.select(
        "product_id",
        from_cents("cents").alias("sales_amount"),
        (F.col("products.before") + 1).alias("sales_rank"),
        ((F.col("sales.before") + F.col("cents")) / F.col("sales.all")).alias(
            "cumulative_share"
        ),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def seller_scorecard(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each seller's sales, share of items shipped late, and mean review score.

    Reviews are averaged per order first, so orders have equal weight regardless of item count.
    """
    scores = (
        scored_reviews(reviews)
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("score"))
    )
    orders_with_scores = (
        merge_by_id(orders)
        .select("order_id", SHIPPED_AT)
        .join(scores, "order_id", "left")
    )
    is_late = F.col(SHIPPED_AT) > F.col("shipping_limit_date")
    seller_orders = (
        skew_join(items.dropna(subset="seller_id"), orders_with_scores, "order_id")
        .groupBy("seller_id", "order_id")
        .agg(
            F.count("*").alias("items"),
            F.sum(cents("price")).alias("cents"),
            F.count(is_late).alias("timed"),
            F.count_if(is_late).alias("late"),
            F.max("score").alias("score"),
        )
    )
    return seller_orders.groupBy("seller_id").agg(
        F.sum("items").alias("items"),
        F.count("*").alias("orders"),
        from_cents(F.sum("cents")).alias("sales_amount"),
        F.try_divide(F.sum("late"), F.sum("timed")).alias("late_handover_share"),
        F.avg("score").alias("mean_score"),
    )


def sales_by_seller_state(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by the seller's state as of the purchase time.

    The state comes from the seller's latest change up to that time, falling back to ``sellers``.
    ``changed_items`` counts the items whose state came from the change log.
    """
    sales = (
        with_purchase_time(items, orders)
        .groupBy("seller_id", PURCHASED_AT)
        .agg(F.count("*").alias("items"), F.sum(cents("price")).alias("cents"))
    )
    state_changes = latest_changes(changes, ["seller_id", "changed_at"]).select(
        "seller_id",
        F.col("changed_at").alias(PURCHASED_AT),
        F.struct("seller_state").alias("change"),
    )
    default_states = merge_by_id(sellers).select("seller_id", "seller_state")
    sales_with_state = skew_join(
        as_of_join(sales, state_changes, "seller_id", PURCHASED_AT, "change"),
        default_states,
        "seller_id",
        "left",
    )
    has_change = F.col("change").isNotNull()
    state = F.when(has_change, F.col("change.seller_state")).otherwise(
        F.col("seller_state")
    )
    return sales_with_state.groupBy(
        month_key(PURCHASED_AT).alias(MONTH), state.alias("seller_state")
    ).agg(
        F.sum("items").alias("items"),
        F.sum(F.when(has_change, F.col("items")).otherwise(0)).alias("changed_items"),
        from_cents(F.sum("cents")).alias("sales_amount"),
    )
