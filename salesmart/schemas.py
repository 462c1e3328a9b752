"""Names, schemas and keys of the marketplace's source tables.

The source enforces no constraints: any value may be null, any row or id may be duplicated, and any
foreign key may be orphaned. Timestamps have no time zone. The misspelling ``lenght`` comes from the
source.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDERS = "shop_orders"
ITEMS = "order_items"
PAYMENTS = "order_payments"
REVIEWS = "order_reviews"
CUSTOMERS = "customers"
SELLERS = "sellers"
PRODUCTS = "products"
GEOLOCATION = "geolocation"
TRANSLATIONS = "category_translation"
ORDER_CHANGES = "order_changes"
SELLER_CHANGES = "seller_changes"
CSV_FILES = "csv_files"

# Order lifecycle timestamp columns.
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"

BUYER_ID = "customer_unique_id"
CATEGORY = "product_category_name"
COMMENT_COLUMNS = ("review_comment_title", "review_comment_message")
MONTH = "purchase_month"

_TEXT = StringType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_change_log_schema(table_schema: StructType) -> StructType:
    return StructType(
        [*_build_schema(change_id=LongType(), changed_at=_TIME), *table_schema]
    )


# The nine tables of the operational database, with their columns in file order.
SOURCE_SCHEMAS = {
    ORDERS: _build_schema(
        order_id=_TEXT,
        customer_id=_TEXT,
        order_status=_TEXT,
        order_purchase_timestamp=_TIME,
        order_approved_at=_TIME,
        order_delivered_carrier_date=_TIME,
        order_delivered_customer_date=_TIME,
        order_estimated_delivery_date=_TIME,
    ),
    ITEMS: _build_schema(
        order_id=_TEXT,
        order_item_id=_TEXT,
        product_id=_TEXT,
        seller_id=_TEXT,
        shipping_limit_date=_TIME,
        price=_DOUBLE,
        freight_value=_DOUBLE,
    ),
    PAYMENTS: _build_schema(
        order_id=_TEXT,
        payment_sequential=_DOUBLE,
        payment_type=_TEXT,
        payment_installments=_INT,
        payment_value=_DOUBLE,
    ),
    REVIEWS: _build_schema(
        review_id=_TEXT,
        order_id=_TEXT,
        review_score=_INT,
        review_comment_title=_TEXT,
        review_comment_message=_TEXT,
        review_creation_date=_TIME,
        review_answer_timestamp=_TIME,
    ),
    CUSTOMERS: _build_schema(
        customer_id=_TEXT,
        customer_unique_id=_TEXT,
        customer_zip_code_prefix=_TEXT,
        customer_city=_TEXT,
        customer_state=_TEXT,
    ),
    SELLERS: _build_schema(
        seller_id=_TEXT,
        seller_zip_code_prefix=_TEXT,
        seller_city=_TEXT,
        seller_state=_TEXT,
    ),
    PRODUCTS: _build_schema(
        product_id=_TEXT,
        product_category_name=_TEXT,
        product_name_lenght=_INT,
        product_description_lenght=_INT,
        product_photos_qty=_INT,
        product_weight_g=_INT,
        product_length_cm=_INT,
        product_height_cm=_INT,
        product_width_cm=_INT,
    ),
    GEOLOCATION: _build_schema(
        geolocation_zip_code_prefix=_TEXT,
        geolocation_lat=_DOUBLE,
        geolocation_lng=_DOUBLE,
        geolocation_city=_TEXT,
        geolocation_state=_TEXT,
    ),
    TRANSLATIONS: _build_schema(
        product_category_name=_TEXT,
        product_category_name_english=_TEXT,
    ),
}

SCHEMAS = {
    **SOURCE_SCHEMAS,
    ORDER_CHANGES: _build_change_log_schema(SOURCE_SCHEMAS[ORDERS]),
    SELLER_CHANGES: _build_change_log_schema(SOURCE_SCHEMAS[SELLERS]),
    CSV_FILES: _build_schema(file_name=_TEXT, table_name=_TEXT, content=_TEXT),
}

# The seven lake tables, each with its join key to orders or items. Loads also use this key to
# detect rows that have already been ingested.
LAKE_KEYS = {
    ORDERS: "order_id",
    ITEMS: "order_id",
    PAYMENTS: "order_id",
    REVIEWS: "order_id",
    CUSTOMERS: "customer_id",
    SELLERS: "seller_id",
    PRODUCTS: "product_id",
}
LAKE_TABLES = tuple(LAKE_KEYS)


def get_column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return SCHEMAS[table].fieldNames()
