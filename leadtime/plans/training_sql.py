"""DuckDB SQL equivalents of the target encodings in ``training``."""

from leadtime.plans.preparation_sql import FEATURES

_PRIOR = "(SELECT avg(delivery_time) FROM splits WHERE split = 'train')"

ENCODE_CATEGORIES = f"""
WITH {FEATURES}
SELECT seller_zip_code_prefix, count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'valid') AS valid_rows,
       (coalesce(sum(delivery_time) FILTER (split = 'train'), 0) + {_PRIOR}) / (train_rows + 1) AS encoded
FROM splits
GROUP BY 1
"""

ORDERED_CATEGORY_ENCODING = f"""
WITH {FEATURES}
SELECT DISTINCT seller_zip_code_prefix, purchase_dt,
       count(*) OVER (PARTITION BY seller_zip_code_prefix, purchase_dt) AS row_count,
       count(*) OVER earlier AS earlier_rows,
       (coalesce(sum(delivery_time) OVER earlier, 0) + {_PRIOR}) / (count(*) OVER earlier + 1) AS encoded
FROM splits
WHERE split = 'train'
WINDOW earlier AS (
    PARTITION BY seller_zip_code_prefix ORDER BY purchase_dt
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
"""
