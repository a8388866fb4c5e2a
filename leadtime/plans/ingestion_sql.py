"""DuckDB SQL equivalents of the ``ingestion`` queries, plus fragments shared by the other SQL modules."""

from leadtime.sources.schemas import EXPORT_SCHEMAS, ORDER_TIMESTAMP_COLUMNS, TEXT


def parse_timestamp_sql(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    is_valid_format = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return f"CASE WHEN {is_valid_format} THEN try_cast({text} AS TIMESTAMP) END"


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def nan_to_null_sql(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def union_all(selects) -> str:
    return "\nUNION ALL ".join(selects)


TYPED = f"""
typed AS (
    SELECT *, order_purchase_timestamp::DATE AS purchase_dt,
           floor((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400)::BIGINT
               AS delivery_time
    FROM (SELECT * REPLACE ({", ".join(f"{parse_timestamp_sql(name)} AS {name}" for name in ORDER_TIMESTAMP_COLUMNS)}) FROM shop_orders)
)"""

_UNREADABLE = " + ".join(
    f"(coalesce(r.{name}, '') <> '' AND t.{name} IS NULL)::INT"
    for name in ORDER_TIMESTAMP_COLUMNS
)

INGEST_ORDERS = f"""
WITH {TYPED}
SELECT nullif(t.order_id, '') AS order_id, nullif(t.customer_id, '') AS customer_id,
       nullif(t.order_status, '') AS order_status, {", ".join(f"t.{name}" for name in ORDER_TIMESTAMP_COLUMNS)},
       {_UNREADABLE} AS unreadable_times,
       purchase_dt, dayname(purchase_dt) AS purchase_weekday_name, delivery_time
FROM typed t JOIN shop_orders r ON r.order_id = t.order_id
"""


def _table_shape_sql(table: str) -> str:
    fields = EXPORT_SCHEMAS[table].fields
    text_counts = [
        f"count(nullif({field.name}, ''))" for field in fields if field.dataType == TEXT
    ]
    numeric_counts = [
        f"count({nan_to_null_sql(field.name)})"
        for field in fields
        if field.dataType != TEXT
    ]
    num_numeric_columns = " + ".join(
        ["0", *(f"({count} > 0)::INT" for count in numeric_counts)]
    )
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, {len(fields)} AS column_count,
           {num_numeric_columns} AS numeric_columns, {len(fields)} - ({num_numeric_columns}) AS text_columns,
           count(*) * {len(fields)} - {" - ".join(text_counts + numeric_counts)} AS missing_cells
    FROM {table}"""


CATALOG_SCAN = union_all(map(_table_shape_sql, EXPORT_SCHEMAS))

REVIEWS_CSV_ROUNDTRIP = """
SELECT nullif(review_id, '') AS review_id, nullif(order_id, '') AS order_id, review_score,
       nullif(review_comment_title, '') AS review_comment_title,
       nullif(review_comment_message, '') AS review_comment_message,
       nullif(review_creation_date, '') AS review_creation_date,
       nullif(review_answer_timestamp, '') AS review_answer_timestamp
FROM order_reviews
"""

RANGED_SCAN = f"""
SELECT log_id, seller_zip_code_prefix, {nan_to_null_sql("customer_lat")} AS customer_lat,
       {nan_to_null_sql("customer_lng")} AS customer_lng, delivery_time, purchase_dt, {nan_to_null_sql("prediction")} AS prediction
FROM prediction_log
WHERE purchase_dt IS NULL OR purchase_dt BETWEEN '2017-06-05' AND '2017-06-11'
"""
