"""Aggregate expressions with fixed-size buffers, so they support map-side aggregation and streaming state."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    count_if,
    covar_pop,
    greatest,
    lit,
    size,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import StructField

from leadtime.functions.columns import ColumnOrName, column
from leadtime.functions.numbers import finite, is_finite, nullify_invalid


def pair_count(x: ColumnOrName, y: ColumnOrName) -> Column:
    return count_if(is_finite(x) & is_finite(y))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation over finite pairs; null with fewer than two pairs or a constant column.

    The built-in ``corr`` raises on a constant column in ANSI mode. Constant columns are detected by comparing min and
    max, because floating-point error can leave a variance merged across partitions slightly off zero.
    """
    both_finite = is_finite(x) & is_finite(y)
    x, y = (when(both_finite, column(col).cast("double")) for col in (x, y))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = finite(try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
    return when(both_vary, coefficient / greatest(F.abs(coefficient), lit(1.0)))


def mean_absolute(cols: Sequence[ColumnOrName]) -> Column:
    """Compute the mean absolute value across columns, ignoring nulls; 0 if all are null."""
    non_null = array_compact(array(*cols).cast("array<double>"))
    abs_sum = aggregate(non_null, lit(0.0), lambda acc, x: acc + F.abs(x))
    return abs_sum / greatest(size(non_null), lit(1))


def squared_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    error = finite(predicted).cast("double") - finite(actual)
    return error * error


def rmse(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Compute the root mean squared error over finite pairs; null if there are none."""
    return sqrt(avg(squared_error(actual, predicted)))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    value = column(value).cast("double")
    weight = column(weight)
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def total(count: ColumnOrName) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(count), lit(0))


def missing_count(field: StructField) -> Column:
    """Count the null, NaN, infinite and empty-string values in a column."""
    return F.count("*") - F.count(nullify_invalid(field))


def missing_cells(fields: Sequence[StructField]) -> Column:
    return sum((missing_count(field) for field in fields), lit(0))
