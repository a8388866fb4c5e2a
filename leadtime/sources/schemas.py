"""Explicit schemas for the marketplace input tables and the job output tables."""

from pyspark.sql.types import (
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
DATE, TIME = DateType(), TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw shop export. Column names keep the source spelling. Timestamps are strings because some cannot be parsed.
EXPORT_SCHEMAS = {
    "shop_orders": build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TEXT,
        order_approved_at=TEXT,
        order_delivered_carrier_date=TEXT,
        order_delivered_customer_date=TEXT,
        order_estimated_delivery_date=TEXT,
    ),
    "order_items": build_schema(
        order_id=TEXT,
        order_item_id=LONG,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TEXT,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
    "sellers": build_schema(
        seller_id=TEXT, seller_zip_code_prefix=LONG, seller_city=TEXT, seller_state=TEXT
    ),
    "shop_customers": build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=LONG,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "geolocation": build_schema(
        geolocation_row=LONG,
        geolocation_zip_code_prefix=LONG,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "products": build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=LONG,
        product_description_lenght=LONG,
        product_photos_qty=LONG,
        product_weight_g=DOUBLE,
        product_length_cm=DOUBLE,
        product_height_cm=DOUBLE,
        product_width_cm=DOUBLE,
    ),
    "order_payments": build_schema(
        order_id=TEXT,
        payment_sequential=LONG,
        payment_type=TEXT,
        payment_installments=LONG,
        payment_value=DOUBLE,
    ),
    "order_reviews": build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=LONG,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TEXT,
        review_answer_timestamp=TEXT,
    ),
    "category_translation": build_schema(
        product_category_name=TEXT, product_category_name_english=TEXT
    ),
}

ORDER_TIMESTAMP_COLUMNS = tuple(EXPORT_SCHEMAS["shop_orders"].names[3:])
GEOLOCATION_ROW_COLUMN = "geolocation_row"

FEATURES_SCHEMA = build_schema(
    seller_zip_code_prefix=LONG,
    customer_lat=DOUBLE,
    customer_lng=DOUBLE,
    delivery_time=LONG,
    purchase_dt=DATE,
)

SCORED_SCHEMA = StructType([*FEATURES_SCHEMA, StructField("prediction", DOUBLE)])

METRICS_SCHEMA = build_schema(
    timestamp=TIME,
    prediction_drift=DOUBLE,
    num_drifted_columns=INT,
    share_missing_values=DOUBLE,
    value_range_share_in_range=DOUBLE,
    prediction_corr_with_features=DOUBLE,
)

LOG_SCHEMAS = {
    "prediction_log": StructType(
        [*build_schema(log_id=LONG, logged_at=TIME), *SCORED_SCHEMA]
    ),
    "delivery_requests": build_schema(request_id=LONG, received_at=TIME, body=TEXT),
    "tuning_runs": build_schema(
        run_id=TEXT,
        experiment_name=TEXT,
        lifecycle_stage=TEXT,
        run_status=TEXT,
        started_at=TIME,
        iterations=TEXT,
        learning_rate=TEXT,
        depth=TEXT,
        l2_leaf_reg=TEXT,
        rmse=DOUBLE,
    ),
}

INPUT_SCHEMAS = EXPORT_SCHEMAS | LOG_SCHEMAS
# Tables with free-text columns that may contain embedded newlines.
MULTI_LINE_TABLES = ("order_reviews", "delivery_requests")
