"""Outlier detection and trimming with Tukey's fences, 1.5 interquartile ranges beyond the quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    element_at,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from leadtime.functions.aggregates import total
from leadtime.functions.columns import ColumnOrName, column, alias_columns
from leadtime.functions.numbers import is_finite
from leadtime.operators.filters import filter_at_most_or_null
from leadtime.operators.joins import lookup_join
from leadtime.operators.quantiles import (
    QUARTILES,
    day_counts,
    day_quantiles,
    quantile,
    quantiles_by_key,
    with_cumulative_counts,
)
from leadtime.sources.scratch import materialize_if_large

IQR_MULTIPLIER = 1.5
# Values within this distance of a fence count as inliers, so floating-point error in the fence cannot create outliers.
TOLERANCE = 1e-9


def lower_fence(q1: ColumnOrName, q3: ColumnOrName) -> Column:
    return column(q1) - IQR_MULTIPLIER * (column(q3) - column(q1))


def upper_fence(q1: ColumnOrName, q3: ColumnOrName) -> Column:
    return column(q3) + IQR_MULTIPLIER * (column(q3) - column(q1))


def boxplot_summary(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute quartiles, fences, whiskers and outlier counts of the finite values, for each key that has any."""
    values = df.select(*keys, col(value_col).cast("double").alias("value")).filter(
        is_finite("value")
    )
    quartiles = materialize_if_large(quantiles_by_key(values, keys, "value", QUARTILES))
    return _aggregate_boxplot_stats(
        lookup_join(values, quartiles, keys, nulls_match=True).withColumn("n", lit(1)),
        keys,
    )


def day_boxplot_summary(df: DataFrame, keys: Sequence[str], days_col: str) -> DataFrame:
    """Compute ``boxplot_summary`` for an integer day column in a single pass, using its histogram."""
    histogram = with_cumulative_counts(
        day_counts(df, keys, days_col), keys, days_col
    ).withColumn("value", col(days_col).cast("double"))
    quartiles = histogram.groupBy(*keys).agg(
        *alias_columns(
            value_count=F.sum("n"), entries=collect_list(struct("value", "n"))
        ),
        *(
            quantile(days_col, probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
    )
    return _aggregate_boxplot_stats(quartiles.select("*", inline("entries")), keys)


def trim_above_fence(df: DataFrame, days_col: str) -> DataFrame:
    """Add the ``upper_fence`` of an integer day column and drop the rows above it. Rows with null days are kept."""
    fence = (
        day_quantiles(df, [], days_col, QUARTILES)
        .select(upper_fence("q1", "q3"))
        .scalar()
    )
    return filter_at_most_or_null(
        df.withColumn("upper_fence", fence), days_col, col("upper_fence")
    )


def compute_converged_fences(
    df: DataFrame, keys: Sequence[str], days_col: str
) -> DataFrame:
    """Iteratively trim values above each group's upper fence until the fence converges.

    Returns each group's ``row_count``, ``kept_count``, the number of iterations that removed rows (``trims``), and the
    ``upper_fence`` and ``mean_days`` of the remaining rows. The input is scanned once: trimming only truncates a
    group's histogram of integer days, and the bounded date range keeps that histogram small enough for one array.
    """
    bin_struct = struct(
        col(days_col).cast("double").alias("days"),
        "n",
        (col("below") + col("n")).alias("through"),
    )
    histograms = (
        with_cumulative_counts(day_counts(df, keys, days_col), keys, days_col)
        .groupBy(*keys)
        .agg(sort_array(collect_list(bin_struct)).alias("histogram"))
    )

    def build_state(bins: Column, trim_count: Column) -> Column:
        fence = upper_fence(
            _histogram_quantile(bins, 0.25), _histogram_quantile(bins, 0.75)
        )
        return struct(*alias_columns(kept=bins, trims=trim_count, fence=fence))

    def trim_once(state: Column, _: Column) -> Column:
        remaining_bins = F.filter(state.kept, lambda entry: entry.days <= state.fence)
        has_converged = element_at(state.kept, -1).days <= state.fence
        return when(has_converged, state).otherwise(
            build_state(remaining_bins, state.trims + 1)
        )

    # Each trim removes at least one bin, so one iteration per bin guarantees convergence.
    final_state = aggregate(
        "histogram", build_state(col("histogram"), lit(0)), trim_once
    )
    remaining_days_sum = aggregate(
        "final.kept", lit(0.0), lambda acc, entry: acc + entry.days * entry.n
    )
    return histograms.withColumn("final", final_state).select(
        *keys,
        *alias_columns(
            row_count=_histogram_total(col("histogram")),
            kept_count=_histogram_total(col("final.kept")),
            trims=col("final.trims"),
            upper_fence=col("final.fence"),
            mean_days=remaining_days_sum / _histogram_total(col("final.kept")),
        ),
    )


def _aggregate_boxplot_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate rows that each hold a ``value``, its count ``n``, and their key's quartiles and ``value_count``."""
    fences = {
        "lower_fence": lower_fence("q1", "q3"),
        "upper_fence": upper_fence("q1", "q3"),
    }
    is_below = col("value") < col("lower_fence") - TOLERANCE
    is_above = col("value") > col("upper_fence") + TOLERANCE
    inlier_value = when(~is_below & ~is_above, col("value"))
    below_count, above_count = (
        total(when(condition, col("n"))) for condition in (is_below, is_above)
    )
    return (
        values.withColumns(fences)
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in ("value_count", *QUARTILES, *fences)),
            *alias_columns(below_count=below_count, above_count=above_count),
            *alias_columns(
                lower_whisker=F.min(inlier_value),
                upper_whisker=F.max(inlier_value),
                outlier_count=below_count + above_count,
            ),
        )
    )


def _histogram_total(histogram: Column) -> Column:
    return element_at(histogram, -1).through


def _histogram_quantile(histogram: Column, probability: float) -> Column:
    def get_value_at_rank(rank: Column) -> Column:
        return F.filter(histogram, lambda entry: entry.through > rank)[0].days

    position = (_histogram_total(histogram) - 1) * probability
    lower = get_value_at_rank(floor(position))
    upper = get_value_at_rank(ceil(position))
    return lower + (upper - lower) * (position - floor(position))
