"""DuckDB SQL equivalents of the reports in ``deliveries``."""

from leadtime.plans.deliveries import DELIVERY_STAGES
from leadtime.plans.geography_sql import ZIP_CENTROIDS, distance_km
from leadtime.plans.ingestion_sql import TYPED, finite, parse_timestamp_sql, union_all
from leadtime.plans.monitoring_sql import correlation
from leadtime.sources.schemas import EXPORT_SCHEMAS

_DELIVERED = f"""{TYPED},
delivered AS (
    SELECT *, order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS miss
    FROM typed WHERE order_status = 'delivered' AND delivery_time IS NOT NULL
)"""
_LATE_COUNT = "count(*) FILTER (miss > 0) AS late_count"
_MEAN_DAYS = "avg(delivery_time) AS mean_days"
_MEDIAN_DAYS = "quantile_cont(delivery_time, 0.5) AS median_days"

ESTIMATE_ACCURACY = f"""
WITH {_DELIVERED}
SELECT date_trunc('month', purchase_dt)::DATE AS month_start, count(*) AS order_count, {_LATE_COUNT}, {_MEAN_DAYS},
       avg(miss) AS mean_miss_days, sqrt(avg(miss * miss)) AS rmse_days
FROM delivered
WHERE miss IS NOT NULL
GROUP BY 1
"""

STAGE_DURATIONS = f"WITH {_DELIVERED} " + union_all(
    f"""SELECT '{stage}' AS stage, count(h) AS order_count, count(*) FILTER (h < 0) AS negative_count,
               avg(h) AS mean_hours, quantile_cont(h, 0.5) AS median_hours, quantile_cont(h, 0.95) AS p95_hours,
               {correlation("h", "delivery_time")} AS correlation
        FROM (SELECT delivery_time, (epoch({end}) - epoch({start})) / 3600 AS h FROM delivered)"""
    for stage, (start, end) in DELIVERY_STAGES.items()
)

DELIVERY_BY_WEEKDAY = f"""
WITH {_DELIVERED}
SELECT dayname(purchase_dt) AS purchase_weekday_name, count(*) AS order_count, {_LATE_COUNT}, {_MEAN_DAYS},
       {_MEDIAN_DAYS}, quantile_cont(delivery_time, 0.95) AS p95_days
FROM delivered
GROUP BY 1
"""

DELIVERY_BY_STATE = f"""
WITH {_DELIVERED}
SELECT seller_state, customer_state, count(*) AS order_count, {_LATE_COUNT}, {_MEAN_DAYS}, {_MEDIAN_DAYS},
       quantile_cont(delivery_time, 0.95) AS p95_days
FROM (
    SELECT DISTINCT order_id, seller_state, customer_state, miss, delivery_time
    FROM delivered
    JOIN order_items USING (order_id) JOIN sellers USING (seller_id) JOIN shop_customers USING (customer_id)
)
GROUP BY 1, 2
"""

DELIVERY_BY_DISTANCE = f"""
WITH {_DELIVERED}, points AS (SELECT * FROM ({ZIP_CENTROIDS}) WHERE lat IS NOT NULL AND lng IS NOT NULL)
SELECT (floor({distance_km("s.lat", "s.lng", "c.lat", "c.lng")} / 250) * 250)::INT AS band_start_km,
       count(*) AS item_count, {_MEAN_DAYS}, avg({finite("freight_value")}) AS mean_freight
FROM delivered
JOIN order_items USING (order_id) JOIN sellers USING (seller_id) JOIN shop_customers USING (customer_id)
JOIN points s ON s.zip_code_prefix = seller_zip_code_prefix
JOIN points c ON c.zip_code_prefix = customer_zip_code_prefix
GROUP BY 1
"""

DELIVERY_BY_CATEGORY = f"""
WITH {_DELIVERED}
SELECT coalesce(product_category_name_english, product_category_name) AS category, count(*) AS item_count,
       {_LATE_COUNT}, {_MEAN_DAYS}, avg({finite("product_weight_g")}) AS mean_weight_g
FROM delivered
JOIN order_items USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
GROUP BY 1
"""

DELIVERY_BY_PAYMENT = f"""
WITH {_DELIVERED}
SELECT payment_type, payment_installments, count(*) AS order_count, {_MEAN_DAYS},
       avg((epoch(order_approved_at) - epoch(order_purchase_timestamp)) / 3600) AS mean_approval_hours
FROM delivered
JOIN (
    SELECT * FROM order_payments QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential) = 1
) USING (order_id)
GROUP BY 1, 2
"""

DELIVERY_BY_REVIEW_SCORE = f"""
WITH {_DELIVERED}
SELECT review_score, count(*) AS order_count, {_LATE_COUNT}, {_MEAN_DAYS}, {_MEDIAN_DAYS}
FROM delivered
JOIN (
    SELECT * FROM order_reviews
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY {parse_timestamp_sql("review_answer_timestamp")} DESC NULLS LAST, review_score
    ) = 1
) USING (order_id)
GROUP BY 1
"""

DELIVERY_BY_REPEAT_CUSTOMER = f"""
WITH {_DELIVERED}
SELECT if(nth = 1, 'first', 'repeat') AS order_kind, count(*) AS order_count,
       count(DISTINCT customer_unique_id) AS person_count, {_MEAN_DAYS}, {_MEDIAN_DAYS}
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS nth
    FROM delivered JOIN shop_customers USING (customer_id)
)
GROUP BY 1
"""

SELLER_LATENESS = f"""
WITH {_DELIVERED}
SELECT seller_id, count(*) AS order_count, {_LATE_COUNT},
       count(*) FILTER (order_delivered_carrier_date > deadline) AS missed_limit_count,
       count(*) FILTER (order_delivered_carrier_date > deadline AND miss > 0) AS missed_and_late_count, {_MEAN_DAYS}
FROM delivered
JOIN (
    SELECT order_id, seller_id, min({parse_timestamp_sql("shipping_limit_date")}) AS deadline FROM order_items GROUP BY 1, 2
) USING (order_id)
GROUP BY 1
"""

TARGET_CORRELATIONS = f"""
WITH {_DELIVERED},
items AS (SELECT * FROM delivered JOIN order_items USING (order_id) LEFT JOIN products USING (product_id))
""" + union_all(
    f"""SELECT '{name}' AS feature, count({finite(name)}) AS pair_count,
               {correlation(name, "delivery_time")} AS correlation FROM items"""
    for name in ("price", "freight_value", *EXPORT_SCHEMAS["products"].names[2:])
)
