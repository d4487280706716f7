"""Table names, schemas and keys for the source tables and the star schema."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_struct(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, TEXT) for name in names])


def extend(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType(schema.fields + struct_of(**columns).fields)


RAW_SCHEMAS = {
    "raw_orders": text_struct(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "raw_order_items": text_struct(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_deadline",
        "price",
        "freight_value",
    ),
    "raw_payments": text_struct(
        "order_id",
        "payment_number",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "raw_reviews": text_struct(
        "order_id", "review_score", "review_comment", "review_created_at"
    ),
    "raw_customers": text_struct(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "raw_sellers": text_struct(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    ),
    "raw_products": text_struct(
        "product_id",
        "product_category_name",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_photos_qty",
    ),
    "raw_category_translation": text_struct(
        "product_category_name", "product_category_name_english"
    ),
    "raw_geolocation": text_struct(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
}

# Extracts used to build the star schema. Geolocation is only used for distance analysis.
BUILD_SOURCES = tuple(name for name in RAW_SCHEMAS if name != "raw_geolocation")

# Primary keys of the extracts that should have one row per key.
RAW_KEYS = {
    "raw_orders": "order_id",
    "raw_customers": "customer_id",
    "raw_sellers": "seller_id",
    "raw_products": "product_id",
}

SOURCE_SCHEMAS = {
    **RAW_SCHEMAS,
    "order_updates": extend(
        RAW_SCHEMAS["raw_orders"],
        update_id=LONG,
        changed_at=TIMESTAMP,
        is_deleted=BOOLEAN,
    ),
    "customer_updates": extend(
        RAW_SCHEMAS["raw_customers"], update_id=LONG, changed_at=TIMESTAMP
    ),
    "staged_lines": struct_of(file_name=TEXT, line_no=LONG, line_text=TEXT),
}

CLEAN_ORDER_SCHEMA = struct_of(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    order_purchase_timestamp=TIMESTAMP,
    order_delivered_customer_date=TIMESTAMP,
    order_estimated_delivery_date=TIMESTAMP,
)

FACT = "fact_orders"
MONTH_COLUMNS = ("year", "month")
DELIVERED = "delivered"

DIMENSION_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_seller": "seller_id",
    "dim_date": "date_id",
}

STAR_SCHEMAS = {
    "dim_customer": RAW_SCHEMAS["raw_customers"],
    "dim_product": struct_of(
        product_id=TEXT,
        product_category_pt=TEXT,
        product_category_en=TEXT,
        product_weight_g=DOUBLE,
        product_length_cm=DOUBLE,
        product_height_cm=DOUBLE,
        product_width_cm=DOUBLE,
        product_photos_qty=INT,
    ),
    "dim_seller": RAW_SCHEMAS["raw_sellers"],
    "dim_date": struct_of(
        date_id=INT,
        full_date=DATE,
        year=INT,
        month=INT,
        day=INT,
        quarter=INT,
        weekday=INT,
        week_of_year=INT,
    ),
    FACT: struct_of(
        order_id=TEXT,
        order_item_id=INT,
        customer_id=TEXT,
        product_id=TEXT,
        seller_id=TEXT,
        date_id=INT,
        order_status=TEXT,
        order_purchase_timestamp=TIMESTAMP,
        order_delivered_customer_date=TIMESTAMP,
        order_estimated_delivery_date=TIMESTAMP,
        price=DOUBLE,
        freight_value=DOUBLE,
        total_value=DOUBLE,
        payment_type=TEXT,
        total_payment_value=DOUBLE,
        total_installments=INT,
        review_score=DOUBLE,
        delivery_days=INT,
        year=INT,
        month=INT,
    ),
}

STAR_TABLES = tuple(STAR_SCHEMAS)

# Maximum length, in characters, of each string column in a warehouse that uses VARCHAR(n).
STRING_LIMITS = {
    "order_id": 50,
    "customer_id": 50,
    "customer_unique_id": 50,
    "product_id": 50,
    "seller_id": 50,
    "payment_type": 50,
    "customer_city": 100,
    "seller_city": 100,
    "product_category_pt": 100,
    "product_category_en": 100,
    "order_status": 20,
    "customer_zip_code_prefix": 10,
    "seller_zip_code_prefix": 10,
    "customer_state": 10,
    "seller_state": 10,
}
