"""DuckDB SQL equivalents of the ``order_features`` queries."""

from leadtime.plans.geography_sql import ZIP_CENTROIDS, distance_km
from leadtime.plans.ingestion_sql import TYPED, finite
from leadtime.plans.order_features import PRODUCT_DIMENSION_COLUMNS

ORDER_BASKET_FEATURES = f"""
WITH {TYPED}, points AS (SELECT * FROM ({ZIP_CENTROIDS}) WHERE lat IS NOT NULL AND lng IS NOT NULL)
SELECT order_id, delivery_time, count(order_item_id) AS item_count, count(DISTINCT seller_id) AS seller_count,
       sum({finite("price")}) AS total_price, sum({finite("freight_value")}) AS total_freight,
       sum({finite("product_weight_g")}) AS total_weight_g, sum({" * ".join(map(finite, PRODUCT_DIMENSION_COLUMNS))}) AS total_volume_cm3,
       any_value(paid) AS total_paid,
       max({distance_km("s.lat", "s.lng", "c.lat", "c.lng")}) FILTER (s.lat + c.lat IS NOT NULL) AS max_distance_km
FROM typed
LEFT JOIN order_items USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN (SELECT order_id, sum({finite("payment_value")}) AS paid FROM order_payments GROUP BY 1) USING (order_id)
LEFT JOIN points s ON s.zip_code_prefix = seller_zip_code_prefix
LEFT JOIN points c ON c.zip_code_prefix = customer_zip_code_prefix
GROUP BY 1, 2
"""

SELLER_HISTORY_FEATURES = f"""
WITH {TYPED},
sales AS (
    SELECT DISTINCT order_id, seller_id, order_purchase_timestamp AS purchased_at, delivery_time,
           order_delivered_customer_date AS arrived_at, order_estimated_delivery_date AS promised_at
    FROM typed JOIN order_items USING (order_id)
    WHERE purchase_dt IS NOT NULL
),
pairs AS (
    SELECT sale.order_id, sale.seller_id, sale.purchased_at, earlier.order_id AS earlier_id, earlier.delivery_time,
           coalesce(earlier.arrived_at >= earlier.purchased_at AND earlier.arrived_at < sale.purchased_at, false)
               AS arrived,
           earlier.arrived_at::DATE > earlier.promised_at::DATE AS late
    FROM sales sale
    LEFT JOIN sales earlier ON earlier.seller_id = sale.seller_id AND earlier.purchased_at < sale.purchased_at
)
SELECT order_id, seller_id, purchased_at, count(*) FILTER (arrived) AS delivered_orders,
       count(earlier_id) FILTER (NOT arrived) AS pending_orders, count(*) FILTER (arrived AND late) AS late_orders,
       avg(delivery_time) FILTER (arrived) AS mean_days
FROM pairs
GROUP BY 1, 2, 3
"""
