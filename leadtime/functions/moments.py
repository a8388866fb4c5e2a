"""Mergeable bivariate moments for computing correlations incrementally, without rescanning historical rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from leadtime.functions.columns import ColumnOrName, column, alias_columns
from leadtime.functions.numbers import finite, is_finite


def bivariate_moments(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate finite pairs into a struct of count, min, max, mean, variance and covariance; null if none exist."""
    both_finite = is_finite(x) & is_finite(y)
    x, y = (when(both_finite, column(col).cast("double")) for col in (x, y))
    stats = [
        _variable_stats(F.min(col), F.max(col), avg(col), var_pop(col))
        for col in (x, y)
    ]
    return when(F.count(x) > 0, _moments(F.count(x), *stats, covar_pop(x, y)))


def merged_moments(one: Column, other: Column) -> Column:
    """Merge two ``bivariate_moments`` structs without the catastrophic cancellation of raw sums (Chan et al., 1979)."""
    count = one["pairs"] + other["pairs"]
    weight = other["pairs"] / count
    delta = {name: other[name]["mean"] - one[name]["mean"] for name in "xy"}

    def merge_moment(left: Column, right: Column, delta_product: Column) -> Column:
        return (
            (1 - weight) * left + weight * right + weight * (1 - weight) * delta_product
        )

    def merge_stats(name: str) -> Column:
        a, b = one[name], other[name]
        mean = a["mean"] + weight * delta[name]
        variance = merge_moment(a["variance"], b["variance"], delta[name] * delta[name])
        return _variable_stats(
            least(a["low"], b["low"]), greatest(a["high"], b["high"]), mean, variance
        )

    merged = _moments(
        count,
        merge_stats("x"),
        merge_stats("y"),
        merge_moment(one["covariance"], other["covariance"], delta["x"] * delta["y"]),
    )
    return when(count.isNotNull(), merged).otherwise(coalesce(one, other))


def correlation_from_moments(moments: ColumnOrName) -> Column:
    """Compute the Pearson correlation from ``bivariate_moments``; null if either variable is constant (min == max)."""
    x, y, covariance = (column(moments)[name] for name in ("x", "y", "covariance"))
    coefficient = finite(
        try_divide(covariance, sqrt(x["variance"]) * sqrt(y["variance"]))
    )
    both_vary = (x["low"] < x["high"]) & (y["low"] < y["high"])
    return when(both_vary, coefficient / greatest(F.abs(coefficient), lit(1.0)))


def _variable_stats(
    min_value: Column, max_value: Column, mean: Column, variance: Column
) -> Column:
    return struct(
        *alias_columns(low=min_value, high=max_value, mean=mean, variance=variance)
    )


def _moments(count: Column, x: Column, y: Column, covariance: Column) -> Column:
    return struct(*alias_columns(pairs=count, x=x, y=y, covariance=covariance))
