"""Weekly distribution drift against a baseline, using the formulas in ``drift_methods``.

Both datasets are first aggregated to value counts. All weeks, columns and segments are then compared in one query
plan. CDFs are computed as running totals over slices of the values, so no single task has to hold a whole week of a
column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    percentile_approx,
    signum,
    sort_array,
    when,
)

from leadtime.functions.columns import alias_columns
from leadtime.functions.numbers import finite, is_floating
from leadtime.operators.drift_methods import (
    DRIFT_METHODS,
    ORDER_DEPENDENT_METHODS,
    select_drift_method,
)
from leadtime.operators.frames import explode_rows
from leadtime.operators.running import with_running_aggregates, with_group_totals

RESULT_COLUMNS = ("statistic", "score", "drifted")
WEEKS_PER_BLOCK = 10
SKETCH_POINTS = 500
SKETCH_ACCURACY = 2000


def unpivot_observations(
    df: DataFrame,
    numerical: Sequence[str] = (),
    categorical: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns to long format, with numbers in ``value`` and categories as strings in ``label``.

    Null and non-finite values are dropped. ``n`` is the number of observations a row represents.
    """

    def build_observation(name: str) -> dict[str, Column]:
        source_col = finite(name) if is_floating(df.schema[name]) else col(name)
        value, label = (
            (source_col, lit(None)) if name in numerical else (lit(None), source_col)
        )
        return {
            "column_name": lit(name),
            "value": value.cast("double"),
            "label": label.cast("string"),
        }

    long_df = df.select(
        *keys,
        explode_rows(*map(build_observation, [*numerical, *categorical])),
        lit(1).cast("long").alias("n"),
    )
    return long_df.filter("value IS NOT NULL OR label IS NOT NULL")


def compacted(observed: DataFrame) -> DataFrame:
    """Aggregate ``unpivot_observations`` output to value counts, for a baseline that is stored and reused."""
    return observed.groupBy(*observed.drop("n").columns).agg(F.sum("n").alias("n"))


def weekly_drift(
    baseline: DataFrame,
    current: DataFrame,
    weeks: Sequence[date],
    numerical: Sequence[str] = (),
    categorical: Sequence[str] = (),
    method: str | None = None,
    segments: Sequence[str] = (),
) -> DataFrame:
    """Compute the weekly drift of ``current``, which must have ``week_start``, from ``baseline``. See ``compare``."""
    return compare(
        unpivot_observations(baseline, numerical, categorical, segments),
        unpivot_observations(
            current, numerical, categorical, [*segments, "week_start"]
        ),
        weeks,
        [*numerical, *categorical],
        method,
        segments,
    )


def compare(
    baseline: DataFrame,
    current: DataFrame,
    weeks: Sequence[date],
    columns: Sequence[str],
    method: str | None = None,
    segments: Sequence[str] = (),
) -> DataFrame:
    """Compare each week with the baseline, per segment and column. Inputs come from ``unpivot_observations``.

    Returns one row per week for each segment and column that has any values, with both sample sizes, the distinct
    value count, ``method``, ``statistic``, ``score`` and ``drifted``. The last four are null if either sample is
    empty. If ``method`` is not given, it is selected per row.
    """
    if method not in (None, *DRIFT_METHODS):
        raise ValueError(
            f"unknown drift method {method!r}; choose from {', '.join(DRIFT_METHODS)}"
        )
    methods = {
        name: DRIFT_METHODS[name]() for name in ([method] if method else DRIFT_METHODS)
    }

    # Encode columns and weeks as indices into these arrays, since integers are cheaper to hash and sort than names.
    column_names = lit(list(columns))
    week_starts = lit(list(weeks)).cast("array<date>")
    current = current.withColumn(
        "week", array_position(week_starts, col("week_start")) - 1
    ).filter("week >= 0")
    combined_df = current.unionByName(baseline, allowMissingColumns=True)
    combined_df = combined_df.withColumn(
        "column", array_position(column_names, col("column_name")) - 1
    )
    counts_df = _align_value_counts(
        combined_df,
        len(weeks),
        [*segments, "column"],
        in_order=not ORDER_DEPENDENT_METHODS.isdisjoint(methods),
    )

    count_aggs = {
        "baseline_count": F.sum("baseline"),
        "current_count": F.sum("current"),
        "distinct_count": count_if(col("baseline") + col("current") > 0),
    }
    method_aggs = {
        name: expr
        for formulas in methods.values()
        for name, expr in formulas.aggregates.items()
    }
    is_testable = (col("baseline_count") > 0) & (col("current_count") > 0)
    drift_df = (
        counts_df.groupBy(*segments, "week", "column")
        .agg(
            *alias_columns(**count_aggs, **method_aggs, is_numerical=count("value") > 0)
        )
        .withColumn(
            "method",
            when(
                is_testable,
                lit(method) if method else select_drift_method(col("is_numerical")),
            ),
        )
    )
    for result_col in RESULT_COLUMNS:
        cases = (
            when(col("method") == name, getattr(formulas, result_col))
            for name, formulas in methods.items()
        )
        drift_df = drift_df.withColumn(result_col, coalesce(*cases))
    key_cols = alias_columns(
        week_start=week_starts[col("week")], column_name=column_names[col("column")]
    )
    return drift_df.select(*segments, *key_cols, *count_aggs, "method", *RESULT_COLUMNS)


def drifted_columns() -> list[Column]:
    """Return aggregates over ``compare`` output: tested and drifted column counts, and the drifted column names."""
    num_tested = count("drifted")
    drifted_names = sort_array(collect_list(when(col("drifted"), col("column_name"))))
    return alias_columns(
        num_tested_columns=num_tested.cast("int"),
        num_drifted_columns=when(num_tested > 0, count_if("drifted")).cast("int"),
        drifted_columns=when(num_tested > 0, array_join(drifted_names, ",")),
    )


def estimate_max_cdf_gaps(
    baseline: DataFrame,
    current: DataFrame,
    weeks: Sequence[date],
    numerical: Sequence[str],
) -> DataFrame:
    """Estimate the maximum gap between the baseline CDF and each week's CDF (the KS statistic), to within 0.005.

    Each sample is reduced to a quantile sketch and approximated by ``SKETCH_POINTS`` evenly spaced quantiles. Only
    the sketches are shuffled, regardless of cardinality.
    """
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / SKETCH_POINTS}D' for i in range(SKETCH_POINTS))})"
    )
    sketches_df = (
        unpivot_observations(current, numerical, keys=["week_start"])
        .unionByName(
            unpivot_observations(baseline, numerical), allowMissingColumns=True
        )
        .groupBy("week_start", "column_name")
        .agg(
            *alias_columns(
                baseline=count_if(isnull("week_start")), current=count("week_start")
            ),
            percentile_approx("value", probabilities, SKETCH_ACCURACY).alias("points"),
        )
    )
    target_weeks = when(
        isnull("week_start"), lit(list(weeks)).cast("array<date>")
    ).otherwise(array("week_start"))
    quantiles_df = sketches_df.withColumn(
        "week_start", explode(target_weeks)
    ).withColumn("value", explode("points"))
    cumulative_window = Window.partitionBy("week_start", "column_name").orderBy("value")
    rank_diff = F.sum(signum("baseline") - signum("current")).over(cumulative_window)
    baseline_count = F.max("baseline")
    current_count = F.max("current")
    max_gap = when(
        (baseline_count > 0) & (current_count > 0), F.max(F.abs("lead")) / SKETCH_POINTS
    )
    return (
        quantiles_df.withColumn("lead", rank_diff)
        .groupBy("week_start", "column_name")
        .agg(
            *alias_columns(
                baseline_count=baseline_count,
                current_count=current_count,
                gap_estimate=max_gap,
            )
        )
    )


def _align_value_counts(
    combined_df: DataFrame, num_weeks: int, keys: Sequence[str], in_order: bool
) -> DataFrame:
    """Return baseline and current counts and totals per week and value, plus preceding counts if ``in_order``.

    Weeks are batched into blocks. Until the final unpivot, each value has one row per block, with a count column for
    the baseline and one for each week. The baseline is thus shuffled and sorted once per block, not once per week.
    """
    num_blocks = math.ceil(num_weeks / WEEKS_PER_BLOCK) or 1
    block_size = math.ceil(num_weeks / num_blocks) or 1
    week_cols = [f"week{offset}" for offset in range(block_size)]
    keys = [*keys, "block"]
    order_cols = ["value", "label"]
    target_blocks = F.expr(
        f"if(week IS NULL, sequence(0, {num_blocks - 1}), array(week div {block_size}))"
    )
    counts_df = (
        combined_df.withColumn("block", explode(target_blocks))
        .groupBy(*keys, *order_cols)
        .agg(
            F.expr("sum(if(week IS NULL, n, 0)) AS baseline"),
            *(
                F.expr(f"sum(if(week % {block_size} = {offset}, n, 0)) AS {name}")
                for offset, name in enumerate(week_cols)
            ),
        )
    )
    if in_order:
        counts_df = counts_df.withColumn("mass", col("value") * col("baseline"))
        counts_df = with_running_aggregates(
            counts_df,
            keys,
            order_cols,
            sums=["baseline", "mass", *week_cols],
            highest=["value"],
        )
    else:
        counts_df = with_group_totals(counts_df, keys, ["baseline", *week_cols])

    def format_count_cols(prefix: str) -> str:
        return (
            f"{prefix}, {prefix}_total, {prefix}_before"
            if in_order
            else f"{prefix}, {prefix}_total"
        )

    stack_args = ", ".join(
        f"block * {block_size} + {offset}, {format_count_cols(name)}"
        for offset, name in enumerate(week_cols)
    )
    weekly_df = counts_df.selectExpr(
        "*",
        f"stack({block_size}, {stack_args}) AS (week, {format_count_cols('current')})",
    )
    return weekly_df.filter(col("week") < num_weeks)
