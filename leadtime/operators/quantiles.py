"""Exact, linearly interpolated quantiles computed without collecting a group's values into one task.

The quantile ``p`` of ``n`` sorted values is at zero-based position ``(n - 1) * p``. Positions use integer
arithmetic, so a quantile that falls on a value returns exactly that value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, log, signum, when, zeroifnull

from leadtime.functions.columns import ColumnOrName, column, alias_columns
from leadtime.functions.numbers import is_finite
from leadtime.operators.joins import lookup_join
from leadtime.sources.scratch import materialize_with_metrics

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SKETCH_ACCURACY = 10_000
LOG_BUCKET_GROWTH = 0.01
CELL_FAN_OUT = 65_536


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``below`` (the count of smaller values) and ``total`` (the group's count) to a histogram.

    The input has one row per key and value, with its count in ``n``. Each group's histogram is sorted in a single
    task, so the values must come from a bounded domain such as integer days.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "below": F.sum("n").over(running_window) - col("n"),
            "total": F.sum("n").over(full_window),
        }
    )


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate expression that computes one quantile from the output of ``with_cumulative_counts``."""
    lower_rank, upper_rank, weight = _quantile_position_sql(probability)
    lower, upper = (
        F.min(when(expr(f"below + n > {rank}"), col(value_col).cast("double")))
        for rank in (lower_rank, upper_rank)
    )
    return lower + (upper - lower) * F.max(expr(weight))


def day_counts(
    df: DataFrame, keys: Sequence[str], days_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build the histogram of an integer day column. Its size is bounded by the date range, regardless of row count."""
    return (
        df.filter(col(days_col).isNotNull())
        .groupBy(*keys, days_col)
        .agg(count("*").alias("n"), *extra_aggs)
    )


def day_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    days_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles of an integer day column per key in a single pass. With no keys, always returns one row."""
    histogram = with_cumulative_counts(day_counts(df, keys, days_col), keys, days_col)
    return histogram.groupBy(*keys).agg(
        *(
            quantile(days_col, probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def quantiles_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    probabilities: Mapping[str, float],
    fan_out: int = CELL_FAN_OUT,
) -> DataFrame:
    """Compute ``value_count`` and the named quantiles of the finite values, for each key that has any.

    Uses a selection algorithm instead of a sort. The first pass counts values in logarithmic buckets and keeps only
    the cells (value ranges) that contain a target rank. Each later pass splits those cells ``fan_out`` ways, until each
    holds one distinct value. This takes two to four scans, at most five for any doubles, and shuffles only counts.
    """
    values = df.select(*keys, column(value_col).cast("double").alias("value")).filter(
        is_finite("value")
    )
    values = values.withColumn("band", _log_bucket(col("value")))
    has_target_rank = _contains_target_rank(probabilities.values())
    cells = with_cumulative_counts(
        values.groupBy(*keys, "band").agg(*_cell_aggregates()), keys, "low"
    ).filter(has_target_rank)
    while True:
        cells, metrics = materialize_with_metrics(
            cells, fullest=expr("coalesce(max(if(low < high, n, 0)), 0)")
        )
        if metrics["fullest"]:
            cells = _split_cells(values, cells, keys, fan_out).filter(has_target_rank)
        if metrics["fullest"] <= fan_out:
            break
    quantile_aggs = (
        quantile("low", probability).alias(name)
        for name, probability in probabilities.items()
    )
    return cells.groupBy(*keys).agg(F.max("total").alias("value_count"), *quantile_aggs)


def _quantile_position_sql(probability: float) -> tuple[str, str, str]:
    """Return SQL expressions for a quantile's lower rank, upper rank and the upper rank's interpolation weight."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a quantile must lie from 0 to 1, not at {probability}")
    numerator, denominator = (
        Fraction(probability).limit_denominator(100_000).as_integer_ratio()
    )
    scaled = f"(total - 1) * {numerator}"
    return (
        f"({scaled}) div {denominator}",
        f"({scaled} + {denominator - 1}) div {denominator}",
        f"({scaled}) % {denominator} / {denominator}",
    )


def _contains_target_rank(probabilities: Iterable[float]) -> Column:
    ranks = [
        rank
        for probability in probabilities
        for rank in _quantile_position_sql(probability)[:2]
    ]
    return reduce(
        or_, (expr(f"below <= {rank} AND below + n > {rank}") for rank in ranks)
    )


def _log_bucket(value: Column) -> Column:
    """Return a bucket ID shared by values of the same sign and similar magnitude. Doubles span under 300,000 buckets."""
    shifted_log = log(F.abs(value)) + 745
    return zeroifnull((signum(value) * shifted_log / LOG_BUCKET_GROWTH).cast("int"))


def _cell_aggregates() -> list[Column]:
    return alias_columns(n=count("*"), low=F.min("value"), high=F.max("value"))


def _split_cells(
    values: DataFrame, cells: DataFrame, keys: Sequence[str], fan_out: int
) -> DataFrame:
    """Split each multi-value cell: by value if it has at most ``fan_out`` rows, otherwise into equal-width ranges."""
    candidates = lookup_join(
        values, cells.filter("low < high"), [*keys, "band"], nulls_match=True
    )
    subcell_key = expr(
        f"if(n <= {fan_out}, value, floor((value - low) / (high - low) * {fan_out}))"
    )
    subcells = (
        candidates.filter("value >= low AND value <= high")
        .groupBy(
            *keys,
            "band",
            *alias_columns(start=col("below"), size=col("total"), part=subcell_key),
        )
        .agg(*_cell_aggregates())
    )
    ranked_subcells = with_cumulative_counts(
        subcells, [*keys, "start"], "low"
    ).withColumns({"below": col("start") + col("below"), "total": col("size")})
    return cells.filter("low = high").unionByName(
        ranked_subcells.select(*cells.columns)
    )
