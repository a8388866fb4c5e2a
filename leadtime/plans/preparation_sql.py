"""DuckDB SQL equivalents of the ``preparation`` queries."""

from leadtime.plans.geography_sql import ZIP_CENTROIDS
from leadtime.plans.ingestion_sql import TYPED

_KEPT = f"""{TYPED},
in_period AS (SELECT * FROM typed WHERE purchase_dt >= '2017-02-01' AND purchase_dt < '2017-07-30'),
kept AS (SELECT * FROM in_period WHERE delivery_time <= (SELECT quantile_cont(delivery_time, 0.95) FROM in_period))"""

FEATURES = f"""{_KEPT},
item_features AS (
    SELECT order_id, order_item_id, seller_zip_code_prefix, lat AS customer_lat, lng AS customer_lng,
           delivery_time, purchase_dt
    FROM kept
    JOIN order_items USING (order_id)
    JOIN sellers USING (seller_id)
    JOIN shop_customers USING (customer_id)
    JOIN ({ZIP_CENTROIDS}) ON zip_code_prefix = customer_zip_code_prefix
),
features AS (SELECT * EXCLUDE (order_id, order_item_id) FROM item_features),
splits AS (
    SELECT CASE WHEN purchase_dt < '2017-05-01' THEN 'train' ELSE 'valid' END AS split, *
    FROM features
    WHERE purchase_dt <= '2017-05-31'
)"""

FEATURE_TABLE = f"WITH {FEATURES} SELECT * FROM features"

TRAIN_VALID_SPLIT = f"WITH {FEATURES} SELECT * FROM splits"

TRAIN_VALID_SPLIT_OPEN = f"""
WITH {FEATURES}
SELECT 'train' AS split, * FROM features
UNION ALL SELECT 'valid', * FROM features WHERE purchase_dt >= '2017-05-01'
"""

FEATURE_ATTRITION = f"""
WITH {FEATURES},
judged AS (
    SELECT CASE
        WHEN purchase_dt IS NULL THEN 'no_purchase_time'
        WHEN order_id NOT IN (SELECT order_id FROM in_period) THEN 'out_of_range'
        WHEN delivery_time IS NULL THEN 'no_delivery_time'
        WHEN order_id NOT IN (SELECT order_id FROM kept) THEN 'too_slow'
        WHEN order_id NOT IN (SELECT order_id FROM order_items) THEN 'no_items'
        WHEN order_id NOT IN (SELECT order_id FROM order_items JOIN sellers USING (seller_id)) THEN 'no_seller'
        WHEN customer_id NOT IN (SELECT customer_id FROM shop_customers) THEN 'no_customer'
        WHEN order_id NOT IN (SELECT order_id FROM item_features) THEN 'no_location'
        ELSE 'kept' END AS verdict
    FROM typed
)
SELECT outcome, count(verdict) AS order_count,
       CASE WHEN outcome = 'kept' THEN (SELECT count(*) FROM features) ELSE 0 END AS feature_rows
FROM unnest(['no_purchase_time', 'out_of_range', 'no_delivery_time', 'too_slow', 'no_items', 'no_seller',
             'no_customer', 'no_location', 'kept']) AS outcomes(outcome)
LEFT JOIN judged ON verdict = outcome
GROUP BY outcome
"""

THRESHOLD_TRIM = (
    f"WITH {TYPED} SELECT order_id, delivery_time FROM typed WHERE delivery_time <= 2"
)

QUANTILE_TRIM = f"WITH {_KEPT} SELECT order_id, purchase_dt, delivery_time FROM kept"
