"""DuckDB SQL equivalent of the negative review aggregation in ``reviews``."""

from leadtime.plans.ingestion_sql import parse_timestamp_sql

NEGATIVE_REVIEW_HOTSPOTS = f"""
WITH scored AS (
    SELECT order_id, customer_id, review_score, (review_score <= 2)::INT AS negative
    FROM shop_orders JOIN order_reviews USING (order_id)
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY {parse_timestamp_sql("review_answer_timestamp")} DESC NULLS LAST, review_score
    ) = 1
),
segments AS (
    SELECT order_id, 'customer_state' AS dimension, customer_state AS segment
    FROM scored LEFT JOIN shop_customers USING (customer_id)
    UNION SELECT order_id, 'seller', seller_id FROM order_items
    UNION SELECT order_id, 'category', coalesce(product_category_name_english, product_category_name)
    FROM order_items LEFT JOIN products USING (product_id) LEFT JOIN category_translation USING (product_category_name)
)
SELECT dimension, segment, count(*) AS order_count, sum(negative)::BIGINT AS negative_count,
       avg(review_score) AS mean_score, avg(negative) / (SELECT nullif(avg(negative), 0) FROM scored) AS lift
FROM segments JOIN scored USING (order_id)
GROUP BY 1, 2
"""
