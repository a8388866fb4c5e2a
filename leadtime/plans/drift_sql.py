"""DuckDB SQL equivalents of the exact (non-approximate) reports in ``drift``."""

from leadtime.plans.ingestion_sql import TYPED, union_all
from leadtime.plans.preparation_sql import FEATURES
from leadtime.plans.scoring_sql import DECODED

WEEKS = "weeks AS (SELECT DATE '2017-06-05' + 7 * i::INT AS week_start FROM range(9) AS numbers(i))"
IN_BASELINE = "purchase_dt BETWEEN '2017-05-01' AND '2017-05-31'"
NUMERICAL = ("customer_lat", "customer_lng", "prediction")


def _upper_incomplete_gamma_sql(a: str, x: str) -> str:
    """Build SQL for the regularized upper incomplete gamma function, using the power series of the lower one."""
    term = f"exp(({a} + j) * ln({x}) - {x} - lgamma({a} + j + 1))"
    series = (
        f"list_sum(list_transform(range((2 * {x} + 200)::BIGINT), lambda j: {term}))"
    )
    return f"CASE WHEN {x} = 0 THEN 1 ELSE 1 - {series} END"


def _build_drift_sql(
    baseline: str,
    current: str,
    column_exprs: dict[str, str],
    method: str | None = None,
    segment: str = "0",
) -> str:
    """Build the CTEs for a ``drift`` table comparing ``current`` with ``baseline``.

    ``column_exprs`` maps column names to SQL expressions. ``current`` must have a ``day`` date column.
    """

    def unpivot_sql(table: str, join_condition: str, is_baseline: int) -> str:
        return union_all(
            f"""SELECT {segment} AS segment, week_start, '{name}' AS column_name, {expr} AS v, {is_baseline} AS base
                FROM {table} JOIN weeks ON {join_condition}"""
            for name, expr in column_exprs.items()
        )

    is_continuous = f"column_name IN {NUMERICAL} AND k > 5"
    default_method = f"""CASE WHEN n > 1000 THEN if({is_continuous}, 'wasserstein', 'jensen_shannon')
                        WHEN {is_continuous} THEN 'ks' WHEN k > 2 THEN 'chi_square' ELSE 'z' END"""
    return f"""
    cells AS ({unpivot_sql(baseline, "true", 1)} UNION ALL {unpivot_sql(current, "day BETWEEN week_start AND week_start + 6", 0)}),
    counted AS (
        SELECT segment, week_start, column_name, v, sum(base)::DOUBLE AS b, sum(1 - base)::DOUBLE AS c
        FROM cells WHERE v IS NOT NULL GROUP BY ALL
    ),
    shares AS (
        SELECT *, b / nullif(sum(b) OVER whole, 0) AS p, c / nullif(sum(c) OVER whole, 0) AS q,
               abs(sum(b) OVER ascending / sum(b) OVER whole - sum(c) OVER ascending / sum(c) OVER whole) AS gap,
               try_cast(v AS DOUBLE) AS x, lead(try_cast(v AS DOUBLE)) OVER ascending AS next_x,
               sum(try_cast(v AS DOUBLE) * b) OVER whole / sum(b) OVER whole AS mean
        FROM counted
        WINDOW whole AS (PARTITION BY segment, week_start, column_name), ascending AS (whole ORDER BY v)
    ),
    summed AS (
        SELECT segment, week_start, column_name, sum(b) AS n, sum(c) AS m, count(*) AS k,
               coalesce(sum(gap * (next_x - x)), 0) AS area, sqrt(sum(p * pow(x - mean, 2))) AS deviation,
               max(gap) AS largest_gap,
               sum(if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)) / 2 AS divergence,
               if(min(b) > 0, sum(c) * sum(pow(q - p, 2) / p), NULL) AS misfit,
               arg_min(b, v) AS b_hits, arg_min(c, v) AS c_hits
        FROM shares GROUP BY ALL
    ),
    chosen AS (
        SELECT *, (b_hits + c_hits) / (n + m) AS pooled,
               if(n > 0 AND m > 0, {f"'{method}'" if method else default_method}, NULL) AS method
        FROM summed
    ),
    tested AS (
        SELECT *, CASE method
            WHEN 'wasserstein' THEN area
            WHEN 'jensen_shannon' THEN sqrt(greatest(divergence, 0))
            WHEN 'ks' THEN largest_gap
            WHEN 'chi_square' THEN misfit
            WHEN 'z' THEN if(k = 1, 0, abs(b_hits / n - c_hits / m) / sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)))
            END AS statistic
        FROM chosen
    ),
    tails AS (
        SELECT *, CASE method
            WHEN 'ks' THEN if(statistic = 0, 1, 2 * list_sum(list_transform(
                range(1, 5000), lambda j: pow(-1, j - 1) * exp(-2 * j * j * statistic * statistic * n * m / (n + m)))))
            WHEN 'chi_square' THEN coalesce({_upper_incomplete_gamma_sql("(k - 1) / 2", "(statistic / 2)")}, 0)
            WHEN 'z' THEN {_upper_incomplete_gamma_sql("0.5", "(statistic * statistic / 2)")}
            END AS tail
        FROM tested
    ),
    drift AS (
        SELECT segment, week_start, column_name, coalesce(n, 0)::BIGINT AS baseline_count,
               coalesce(m, 0)::BIGINT AS current_count, coalesce(k, 0) AS distinct_count, method, statistic,
               CASE method WHEN 'wasserstein' THEN statistic / greatest(deviation, 0.001)
                           WHEN 'jensen_shannon' THEN statistic
                           ELSE if(tail < 1e-9, 0, tail) END AS score,
               CASE WHEN tail IS NULL THEN score >= 0.1 WHEN method = 'ks' THEN score <= 0.05 ELSE score < 0.05 END
                   AS drifted
        FROM (SELECT week_start, unnest({list(column_exprs)}) AS column_name FROM weeks)
        LEFT JOIN tails USING (week_start, column_name)
    )"""


def _baseline_and_current_sql(table: str) -> tuple[str, str]:
    return (
        f"(SELECT * FROM {table} WHERE {IN_BASELINE})",
        f"(SELECT *, purchase_dt AS day FROM {table})",
    )


def _finite_value_exprs(*names: str) -> dict[str, str]:
    return {name: f"if(isfinite({name}), {name}::DOUBLE, NULL)" for name in names}


_LOG = _baseline_and_current_sql("prediction_log")
_SCORES = "baseline_count, current_count, statistic, score, drifted"

MONITORED_DRIFT = _build_drift_sql(
    *_LOG, _finite_value_exprs("seller_zip_code_prefix", *NUMERICAL)
)

COLUMN_DRIFT = f"WITH {WEEKS}, {MONITORED_DRIFT} SELECT * EXCLUDE (segment) FROM drift"

DATASET_DRIFT = f"""
WITH {WEEKS}, {MONITORED_DRIFT}
SELECT week_start, count(drifted)::INT AS num_tested_columns, sum(drifted::INT)::INT AS num_drifted_columns,
       if(count(drifted) > 0, coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (drifted), ''), NULL)
           AS drifted_columns
FROM drift
GROUP BY 1
"""

DRIFT_WASSERSTEIN = f"""
WITH {WEEKS}, {_build_drift_sql(*_LOG, _finite_value_exprs(*NUMERICAL), "wasserstein")}
SELECT week_start, column_name, {_SCORES} FROM drift
"""

DRIFT_KS = f"""
WITH {WEEKS}, {_build_drift_sql(*_LOG, _finite_value_exprs(*NUMERICAL), "ks")}
SELECT week_start, column_name, {_SCORES} FROM drift
"""

DRIFT_JENSEN_SHANNON = f"""
WITH {WEEKS}, {_build_drift_sql(*_LOG, {"zip": "seller_zip_code_prefix"}, "jensen_shannon")}
SELECT week_start, {_SCORES} FROM drift
"""

DRIFT_CHI_SQUARE = f"""
WITH {TYPED}, {WEEKS}, {_build_drift_sql(*_baseline_and_current_sql("typed"), {"status": "order_status"}, "chi_square")}
SELECT week_start, {_SCORES} FROM drift
"""

DRIFT_Z = f"""
WITH {WEEKS}, {_build_drift_sql(*_LOG, {"hit": "if(isnan(prediction), NULL, prediction BETWEEN 0 AND 28)"}, "z")}
SELECT week_start, {_SCORES} FROM drift
"""

SEGMENT_DRIFT = f"""
WITH {WEEKS}, {_build_drift_sql(*_LOG, _finite_value_exprs("prediction"), "wasserstein", "seller_zip_code_prefix")}
SELECT segment AS seller_zip_code_prefix, week_start, {_SCORES}
FROM drift
WHERE segment IS NOT NULL AND method IS NOT NULL
"""

_VALID_ROWS = _baseline_and_current_sql("features")[0]
_REQUESTS = "(SELECT *, received_at::DATE AS day FROM decoded)"

REQUEST_DRIFT = f"""
WITH {FEATURES}, {DECODED}, {WEEKS},
{_build_drift_sql(_VALID_ROWS, _REQUESTS, _finite_value_exprs("customer_lat", "customer_lng"), "wasserstein")}
SELECT week_start, column_name, {_SCORES} FROM drift
"""
