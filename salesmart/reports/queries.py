"""Reports run on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.reports import buyers, logistics, payments, reviews, sales
from salesmart.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDER_CHANGES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLER_CHANGES,
    SELLERS,
)
from salesmart.sources.tables import read_tables


def star_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by year, quarter, customer state and category, with subtotals."""
    return sales.sales_rollup(
        *read_tables(spark, folder, ORDERS, ITEMS, CUSTOMERS, PRODUCTS)
    )


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily sales per category with weekly mean, month-to-date and prior-year figures."""
    return sales.sales_trend(*read_tables(spark, folder, ORDERS, ITEMS, PRODUCTS))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by sales for each category and year."""
    return sales.top_products(*read_tables(spark, folder, ORDERS, ITEMS, PRODUCTS))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by sales and classify them as A, B or C."""
    return sales.abc_classes(*read_tables(spark, folder, ITEMS))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report each seller's sales, on-time performance and review score."""
    return sales.seller_scorecard(*read_tables(spark, folder, ORDERS, ITEMS, REVIEWS))


def sales_by_seller_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly sales by the seller's state as of the time of sale."""
    tables = read_tables(spark, folder, ORDERS, ITEMS, SELLERS, SELLER_CHANGES)
    return sales.sales_by_seller_state(*tables)


def buyer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    return buyers.rfm_scores(*read_tables(spark, folder, ORDERS, ITEMS, CUSTOMERS))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each monthly cohort of new buyers."""
    return buyers.cohort_retention(*read_tables(spark, folder, ORDERS, CUSTOMERS))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payments by month and type."""
    return payments.payment_mix(*read_tables(spark, folder, ORDERS, PAYMENTS))


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's payment to its sellers, exact to the cent."""
    return payments.allocate_payments(*read_tables(spark, folder, ITEMS, PAYMENTS))


def installment_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Build the schedule of installments due for each purchase month."""
    return payments.installment_schedule(*read_tables(spark, folder, ORDERS, PAYMENTS))


def delivery_by_lane(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise delivery times and late orders by seller state and customer state."""
    tables = read_tables(spark, folder, ORDERS, ITEMS, CUSTOMERS, SELLERS)
    return logistics.delivery_by_lane(*tables)


def freight_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean freight per 100 km band of distance between seller and customer."""
    tables = read_tables(spark, folder, ORDERS, ITEMS, CUSTOMERS, SELLERS, GEOLOCATION)
    return logistics.freight_by_distance(*tables)


def sellers_within_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sellers within 50 km of each zip prefix that has customers."""
    tables = read_tables(spark, folder, CUSTOMERS, SELLERS, GEOLOCATION)
    return logistics.sellers_within_reach(*tables)


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count the undelivered orders at the end of each day."""
    return logistics.open_order_backlog(*read_tables(spark, folder, ORDERS))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency and duration of each order status transition."""
    return logistics.status_transitions(*read_tables(spark, folder, ORDER_CHANGES))


def review_score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate review scores by how many days early or late the order was delivered."""
    return reviews.scores_by_delay(*read_tables(spark, folder, ORDERS, REVIEWS))


def review_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate review scores by the words used in the comments."""
    return reviews.scores_by_word(*read_tables(spark, folder, REVIEWS))
