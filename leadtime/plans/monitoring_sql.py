"""DuckDB SQL equivalents of the ``monitoring`` and ``weekly_loads`` queries that do not require a model."""

from leadtime.plans.drift_sql import IN_BASELINE, MONITORED_DRIFT, WEEKS
from leadtime.plans.ingestion_sql import finite, nan_to_null_sql, union_all
from leadtime.sources.schemas import METRICS_SCHEMA, SCORED_SCHEMA

DATED = """dated AS (
    SELECT *, date_trunc('week', purchase_dt)::DATE AS week_start FROM prediction_log WHERE purchase_dt IS NOT NULL
)"""
MEAN_PREDICTION = f"avg({finite('prediction')})"
SHARE_IN_RANGE = f"avg(({nan_to_null_sql('prediction')} BETWEEN 0 AND 28)::INT)"

_BY_WEEK = "FROM weeks LEFT JOIN dated USING (week_start) GROUP BY week_start"
_SQUARED_ERROR = f"pow({finite('prediction')} - delivery_time, 2)"


def _missing_count_sql(name: str) -> str:
    return f"(count(log_id) - count({finite(name)}))"


def correlation(x: str, y: str) -> str:
    finite_filter = f"FILTER (isfinite({x}) AND isfinite({y}))"
    return f"if(count(DISTINCT {x}) {finite_filter} > 1 AND count(DISTINCT {y}) {finite_filter} > 1, corr({x}, {y}) {finite_filter}, NULL)"


SHARE_MISSING = f"({' + '.join(map(_missing_count_sql, SCORED_SCHEMA.names))}) / nullif(6 * count(log_id), 0)"

WEEKLY_SUMMARY = f"""
WITH {WEEKS}, {DATED}
SELECT week_start, week_start + 6 AS week_end, count(log_id) AS num_rows, {MEAN_PREDICTION} AS mean_prediction
{_BY_WEEK}
"""

MISSING_SHARE = f"WITH {WEEKS}, {DATED} " + union_all(
    f"""SELECT week_start, '{name}' AS column_name, count(log_id) AS num_rows, {_missing_count_sql(name)} AS missing_count,
               {_missing_count_sql(name)} / nullif(count(log_id), 0) AS column_share, {SHARE_MISSING} AS share_missing_values
        {_BY_WEEK}"""
    for name in SCORED_SCHEMA.names
)

RANGE_SHARE = f"""
WITH {WEEKS}, {DATED}
SELECT week_start, count(*) FILTER (prediction < 0) AS below_count,
       count(*) FILTER (prediction BETWEEN 0 AND 28) AS in_range_count,
       count(*) FILTER ({nan_to_null_sql("prediction")} > 28) AS above_count, {SHARE_IN_RANGE} AS current_share,
       (SELECT {SHARE_IN_RANGE} FROM prediction_log WHERE {IN_BASELINE}) AS baseline_share
{_BY_WEEK}
"""

WEEKLY_PREDICTION_QUANTILES = f"""
WITH {WEEKS}, {DATED}
SELECT week_start, count(p) AS value_count, quantile_cont(p, 0.05) AS p05, quantile_cont(p, 0.25) AS q1,
       quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q3, quantile_cont(p, 0.95) AS p95
FROM weeks LEFT JOIN (SELECT week_start, {finite("prediction")} AS p FROM dated) USING (week_start)
GROUP BY week_start
"""

_CORRELATIONS = union_all(f"""SELECT week_start, '{name}' AS feature,
               count(*) FILTER (isfinite({name}) AND isfinite(prediction)) AS pair_count,
               {correlation(name, "prediction")} AS correlation
        {_BY_WEEK}""" for name in ("customer_lat", "customer_lng"))

FEATURE_CORRELATIONS = f"""
WITH {WEEKS}, {DATED}
SELECT *, coalesce(avg(abs(correlation)) OVER (PARTITION BY week_start), 0) AS mean_abs_correlation
FROM ({_CORRELATIONS})
"""

WEEKLY_RMSE = f"""
WITH {WEEKS}, {DATED}
SELECT week_start, count({_SQUARED_ERROR}) AS pair_count, sqrt(avg({_SQUARED_ERROR})) AS rmse,
       (SELECT sqrt(avg({_SQUARED_ERROR})) FROM prediction_log WHERE {IN_BASELINE}) AS baseline_rmse
{_BY_WEEK}
"""

SELLER_ZIP_ERRORS = f"""
SELECT seller_zip_code_prefix, count(*) AS pair_count, avg(prediction) AS mean_prediction,
       avg(delivery_time) AS mean_days, sqrt(avg({_SQUARED_ERROR})) AS rmse,
       sum({_SQUARED_ERROR}) / nullif(sum(sum({_SQUARED_ERROR})) OVER (), 0) AS error_share
FROM prediction_log
WHERE isfinite(prediction) AND delivery_time IS NOT NULL
GROUP BY 1
"""

PREDICTION_CALIBRATION = """
SELECT try_cast(round_even(prediction, 0) AS BIGINT) AS estimated_days, count(*) AS pair_count,
       avg(delivery_time) AS mean_days,
       avg((delivery_time <= try_cast(round_even(prediction, 0) AS BIGINT))::INT) AS in_time_share
FROM prediction_log
WHERE isfinite(prediction) AND delivery_time IS NOT NULL
GROUP BY 1
"""

LATE_ROWS_REPORT = f"""
WITH {DATED}
SELECT week_start, count(*) AS num_rows, count(*) FILTER (late > 0) AS late_rows,
       count(*) FILTER (late > 7) AS very_late_rows, max(late)::INT AS max_days_late
FROM (SELECT week_start, greatest(logged_at::DATE - (week_start + 6), 0) AS late FROM dated)
GROUP BY 1
"""

WEEKLY_MONITOR = f"""
WITH {WEEKS}, {DATED}, {MONITORED_DRIFT}
SELECT (week_start + 6)::TIMESTAMP AS timestamp, prediction_drift,
       if(num_rows > 0, coalesce(num_drifted_columns, 0), NULL) AS num_drifted_columns, share_missing_values,
       value_range_share_in_range, if(num_rows > 0, strength, NULL) AS prediction_corr_with_features
FROM (
    SELECT week_start, count(log_id) AS num_rows, {SHARE_MISSING} AS share_missing_values,
           {SHARE_IN_RANGE} AS value_range_share_in_range
    {_BY_WEEK}
)
JOIN (
    SELECT week_start, max(score) FILTER (column_name = 'prediction') AS prediction_drift,
           sum(drifted::INT)::INT AS num_drifted_columns
    FROM drift GROUP BY 1
) USING (week_start)
JOIN (
    SELECT week_start, coalesce(avg(abs(correlation)), 0) AS strength FROM ({_CORRELATIONS}) GROUP BY 1
) USING (week_start)
"""

METRICS_APPEND = f"FROM ({WEEKLY_MONITOR}) WHERE timestamp::DATE < (SELECT max(logged_at)::DATE FROM prediction_log)"

DASHBOARD_SERIES = f"WITH metrics AS MATERIALIZED ({WEEKLY_MONITOR}) " + union_all(
    f"""SELECT '{name}' AS metric, timestamp AS time, {name}::DOUBLE AS value,
               row_number() OVER (ORDER BY timestamp)::INT AS position
        FROM metrics WHERE timestamp BETWEEN '2017-06-01 04:42:46' AND '2017-08-01 02:36:41'"""
    for name in METRICS_SCHEMA.names[1:]
)

METRICS_UPSERT = f"""
WITH {DATED}
SELECT week_start, count(*) AS num_rows, {MEAN_PREDICTION} AS mean_prediction,
       if(min(logged_at) < '2017-07-10', 1, 2) AS first_load, if(max(logged_at) < '2017-07-10', 1, 2) AS last_load
FROM dated
GROUP BY 1
"""
