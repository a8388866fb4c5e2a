"""Smoothed target encoding: each category is encoded as its mean target, shrunk towards the overall mean.

Encodings are joined as tables rather than held as in-memory maps, so cardinality is unlimited. Null is its own
category. The encoders take pre-aggregated rows with a ``weight`` (the example count) and a ``target_sum``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from leadtime.functions.columns import alias_columns

FOLD, FOLDS = "_fold", 5


def smoothed_target_mean(
    target_sum: Column, weight: Column, prior: Column | float
) -> Column:
    """Return the mean target, smoothed with one pseudo-observation equal to ``prior``."""
    return (zeroifnull(target_sum) + prior) / (zeroifnull(weight) + 1)


def aggregate_target_sums(
    examples: DataFrame, keys: list[Column | str], target: str, *extra_aggs: Column
) -> DataFrame:
    return examples.groupBy(*keys).agg(
        *alias_columns(weight=count(target), target_sum=F.sum(target)), *extra_aggs
    )


def full_encoding(sums: DataFrame, category: str, prior: Column | float) -> DataFrame:
    """Compute each category's ``encoded`` value from all its examples, for scoring new rows."""
    return sums.groupBy(category).agg(
        smoothed_target_mean(F.sum("target_sum"), F.sum("weight"), prior).alias(
            "encoded"
        )
    )


def out_of_fold_encoding(
    sums: DataFrame, category: str, prior: Column | float
) -> DataFrame:
    """Compute each category's ``encoded`` value per fold from the other folds, to prevent target leakage."""
    category_window = Window.partitionBy(category)
    target_sum, weight = (
        F.sum(F.sum(name)).over(category_window) - F.sum(name)
        for name in ("target_sum", "weight")
    )
    return sums.groupBy(category, FOLD).agg(
        smoothed_target_mean(target_sum, weight, prior).alias("encoded")
    )


def ordered_target_encoding(
    daily_sums: DataFrame, category: str, day: str, prior: Column | float
) -> DataFrame:
    """Compute each category's ``encoded`` value per day from the ``earlier_rows`` examples of strictly earlier days.

    ``daily_sums`` has one row per category and day, so the window partition is small even for the largest category.
    """
    preceding_days = (
        Window.partitionBy(category)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    target_sum, weight = (
        F.sum(name).over(preceding_days) for name in ("target_sum", "weight")
    )
    return daily_sums.select(
        category,
        day,
        *alias_columns(row_count=col("weight"), earlier_rows=zeroifnull(weight)),
        smoothed_target_mean(target_sum, weight, prior).alias("encoded"),
    )
