"""DuckDB SQL equivalents of the reports in ``exploration``."""

from leadtime.plans.geography_sql import ZIP_FIRST_LOCATION
from leadtime.plans.ingestion_sql import TYPED, union_all

_STEPS = f"""{TYPED},
step1 AS (SELECT * FROM typed),
step2 AS (SELECT * FROM step1 WHERE delivery_time IS NULL OR delivery_time <= 28.5),
step3 AS (SELECT * FROM step2 WHERE delivery_time IS NOT NULL),
step4 AS (SELECT * FROM step3 WHERE order_status = 'delivered'),
step5 AS (SELECT * FROM step4 JOIN order_items USING (order_id) WHERE order_item_id <= 1),
step6 AS (SELECT * FROM step5 JOIN sellers USING (seller_id)),
step7 AS (SELECT * FROM step6 JOIN shop_customers USING (customer_id)),
step8 AS (SELECT * FROM step7 JOIN ({ZIP_FIRST_LOCATION}) ON geolocation_zip_code_prefix = customer_zip_code_prefix)"""

EXPLORATION_TABLE = f"""
WITH {_STEPS}
SELECT order_id, customer_id, order_purchase_timestamp, delivery_time, seller_id, price, seller_zip_code_prefix,
       customer_zip_code_prefix, geolocation_lat AS customer_lat, geolocation_lng AS customer_lng,
       dayname(purchase_dt) AS purchase_weekday_name
FROM step8
"""

EXPLORATION_FUNNEL = f"WITH {_STEPS} " + union_all(
    f"""SELECT {step} AS step, count(*) AS row_count, count(*) - count(delivery_time) AS missing_target,
               avg(delivery_time) AS mean_days FROM step{step}"""
    for step in range(1, 9)
)


def _upper_fence_sql(value: str) -> str:
    return f"2.5 * quantile_cont({value}, 0.75) - 1.5 * quantile_cont({value}, 0.25)"


FENCE_TRIM = f"""
WITH {TYPED}
SELECT order_id, delivery_time, (SELECT {_upper_fence_sql("delivery_time")} FROM typed) AS upper_fence
FROM typed
WHERE delivery_time IS NULL OR delivery_time <= (SELECT {_upper_fence_sql("delivery_time")} FROM typed)
"""

ITERATED_FENCE_TRIM = f"""
WITH RECURSIVE {TYPED},
timed AS (
    SELECT customer_state, delivery_time AS days FROM typed JOIN shop_customers USING (customer_id)
    WHERE delivery_time IS NOT NULL
),
trims AS (
    SELECT customer_state, count(*) AS order_count, count(*) AS kept_count, 0 AS rounds,
           {_upper_fence_sql("days")} AS upper_fence, avg(days) AS mean_days, max(days) AS slowest
    FROM timed GROUP BY 1
    UNION ALL
    SELECT trims.customer_state, order_count, count(*), rounds + 1, {_upper_fence_sql("days")}, avg(days), max(days)
    FROM trims JOIN timed ON timed.customer_state IS NOT DISTINCT FROM trims.customer_state
    WHERE slowest > upper_fence AND days <= upper_fence
    GROUP BY trims.customer_state, order_count, rounds
)
SELECT * EXCLUDE (slowest) FROM trims WHERE slowest <= upper_fence
"""


def _box_plot_sql(query: str) -> str:
    """Build SQL for box plot statistics per ``name``. ``query`` must return ``name`` and ``value`` columns."""
    return f"""
    SELECT name, count(*) AS value_count, q1, median, q3, lower_fence, upper_fence,
           count(*) FILTER (value < lower_fence - 1e-9) AS below_count,
           count(*) FILTER (value > upper_fence + 1e-9) AS above_count,
           min(value) FILTER (value >= lower_fence - 1e-9) AS lower_whisker,
           max(value) FILTER (value <= upper_fence + 1e-9) AS upper_whisker
    FROM (
        SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM (
            SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.5) OVER box AS median,
                   quantile_cont(value, 0.75) OVER box AS q3
            FROM ({query}) WHERE isfinite(value)
            WINDOW box AS (PARTITION BY name)
        )
    )
    GROUP BY ALL"""


def _histogram_sql(query: str, bins: int, edges_window: str) -> str:
    """Build SQL for histogram bin counts per ``name``. ``query`` must return ``name`` and ``value`` columns."""
    return f"""
    WITH spans AS (
        SELECT *, min(value) OVER edges - margin AS lo, max(value) OVER edges + margin AS hi
        FROM (
            SELECT *, CASE WHEN min(value) OVER ({edges_window}) = max(value) OVER ({edges_window}) THEN 0.5 ELSE 0 END
                AS margin
            FROM ({query}) WHERE isfinite(value)
        )
        WINDOW edges AS ({edges_window})
    ),
    grid AS (SELECT name, lo, hi, unnest(range({bins}))::INT AS bin FROM (SELECT DISTINCT name, lo, hi FROM spans)),
    placed AS (
        SELECT name, least(floor({bins} * (value - lo) / (hi - lo) + 1e-9), {bins - 1})::INT AS bin, count(*) AS n
        FROM spans GROUP BY ALL
    )
    SELECT name, bin, round(lo + bin * (hi - lo) / {bins}, 6) AS bin_start,
           round(lo + (bin + 1) * (hi - lo) / {bins}, 6) AS bin_end, coalesce(n, 0) AS value_count
    FROM grid LEFT JOIN placed USING (name, bin)"""


_DAYS = "SELECT 'delivery_time' AS name, delivery_time::DOUBLE AS value FROM typed"
_FENCED = union_all(
    [
        _DAYS,
        *(
            f"SELECT '{name}', {name} FROM order_items"
            for name in ("price", "freight_value")
        ),
    ]
)
_PLOTTED = union_all(
    [
        _DAYS,
        "SELECT 'order_item_id', order_item_id FROM order_items",
        "SELECT 'price', price FROM step5",
    ]
)
_BY_STATUS = "SELECT order_status AS name, delivery_time::DOUBLE AS value FROM step3 WHERE order_status IS NOT NULL"
_BOX = """coalesce(value_count, 0) AS value_count, q1, median, q3, lower_whisker, upper_whisker,
          coalesce(below_count + above_count, 0) AS outlier_count"""

IQR_OUTLIERS = f"""
WITH {TYPED}
SELECT measure, coalesce(value_count, 0) AS value_count, q1, q3, lower_fence, upper_fence,
       coalesce(below_count, 0) AS below_count, coalesce(above_count, 0) AS above_count
FROM unnest(['delivery_time', 'price', 'freight_value']) AS measures(measure)
LEFT JOIN ({_box_plot_sql(_FENCED)}) ON name = measure
"""

BOX_STATS = f"""
WITH {_STEPS}
SELECT measure, {_BOX}
FROM unnest(['delivery_time', 'order_item_id', 'price']) AS measures(measure)
LEFT JOIN ({_box_plot_sql(_PLOTTED)}) ON name = measure
"""

GROUPED_BOX_STATS = f"WITH {_STEPS} SELECT name AS order_status, {_BOX} FROM ({_box_plot_sql(_BY_STATUS)})"

HISTOGRAM = f"WITH {_STEPS} SELECT * RENAME (name AS measure) FROM ({_histogram_sql(_PLOTTED, 80, 'PARTITION BY name')})"

GROUPED_HISTOGRAM = f"WITH {_STEPS} SELECT * RENAME (name AS order_status) FROM ({_histogram_sql(_BY_STATUS, 30, '')})"
