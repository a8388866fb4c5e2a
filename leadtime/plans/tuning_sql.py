"""DuckDB SQL for the hyperparameter trial reports in ``tuning``."""

from leadtime.plans.ingestion_sql import finite

_PARAMETERS = ", ".join(
    finite(f"try_cast({name} AS DOUBLE)") + f" AS {name}"
    for name in ("iterations", "learning_rate", "depth", "l2_leaf_reg")
)

BEST_TRIALS = f"""
SELECT experiment_name, row_number() OVER (PARTITION BY experiment_name ORDER BY rmse, run_id)::INT AS position,
       run_id, rmse, {_PARAMETERS}
FROM tuning_runs
WHERE lifecycle_stage = 'active' AND isfinite(rmse)
QUALIFY position <= 5
"""

SEARCH_PROGRESS = f"""
SELECT run_id, experiment_name, row_number() OVER so_far AS trial_number, rmse, min(rmse) OVER so_far AS best_rmse,
       coalesce(rmse < min(rmse) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), rmse IS NOT NULL)
           AS improved
FROM (SELECT * REPLACE ({finite("rmse")} AS rmse) FROM tuning_runs WHERE lifecycle_stage = 'active')
WINDOW so_far AS (PARTITION BY experiment_name ORDER BY started_at, run_id)
"""
