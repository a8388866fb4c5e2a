"""DuckDB SQL for the final output tables of the streaming jobs, after all input has been processed."""

from leadtime.plans.geography_sql import ZIP_CENTROIDS, ZIP_FIRST_LOCATION
from leadtime.plans.monitoring_sql import (
    DATED,
    MEAN_PREDICTION,
    SHARE_IN_RANGE,
    SHARE_MISSING,
    WEEKLY_MONITOR,
)
from leadtime.plans.preparation_sql import FEATURES
from leadtime.plans.scoring_sql import DECODED

_HEALTH = f"""week_start, count(*) AS num_rows, {MEAN_PREDICTION} AS mean_prediction,
    {SHARE_MISSING} AS share_missing_values, {SHARE_IN_RANGE} AS value_range_share_in_range"""

DAILY_REQUEST_COUNTS = f"""
WITH {DECODED}
SELECT received_at::DATE AS request_date, coalesce(error, 'accepted') AS outcome, count(*) AS request_count
FROM decoded
GROUP BY 1, 2
"""

WEEKLY_HEALTH = f"WITH {DATED} SELECT {_HEALTH} FROM dated GROUP BY 1"

WEEKLY_DRIFT = (
    f"SELECT * FROM ({WEEKLY_MONITOR}) WHERE share_missing_values IS NOT NULL"
)

ZIP_LOCATIONS = f"""
SELECT centroids.*, geolocation_row AS first_row
FROM ({ZIP_CENTROIDS}) centroids
JOIN ({ZIP_FIRST_LOCATION}) ON geolocation_zip_code_prefix = zip_code_prefix
"""

ITEM_FEATURES = f"WITH {FEATURES} SELECT * FROM item_features"

# Valid when the whole log is available at startup, or when files arrive in the order they were logged.
CLOSED_WEEKS = f"""
WITH {DATED}
SELECT {_HEALTH}, (week_start + 14)::TIMESTAMP AS closed_at,
       (SELECT count(*) FROM dated late WHERE late.week_start = dated.week_start AND logged_at >= week_start + 14)
           AS late_rows
FROM dated
WHERE logged_at < week_start + 14 AND week_start + 14 <= (
    SELECT max(logged_at) FROM dated WHERE logged_at::DATE <= least(purchase_dt + 60, current_date + 1)
)
GROUP BY week_start
"""
