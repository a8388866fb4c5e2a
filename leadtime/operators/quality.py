"""Data quality metrics for scored rows (volume, completeness, range checks), combined with drift into weekly metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_if,
    isnan,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import StructField

from leadtime.config import FeatureSpec
from leadtime.functions.aggregates import mean_absolute, missing_cells
from leadtime.functions.columns import alias_columns
from leadtime.functions.moments import (
    correlation_from_moments,
    merged_moments,
    bivariate_moments,
)
from leadtime.functions.numbers import finite
from leadtime.functions.times import week_end
from leadtime.operators.drift import compare, unpivot_observations
from leadtime.operators.frames import fill_missing_keys
from leadtime.operators.weeks import build_week_calendar
from leadtime.sources.schemas import METRICS_SCHEMA

PREDICTION_COLUMN = "prediction"
# Expected range of delivery times in days, inclusive.
FEWEST_DAYS, MOST_DAYS = 0, 28


def in_range() -> Column:
    """Check whether the prediction is in the expected range: null for null or NaN, false for infinities."""
    return when(
        ~isnan(PREDICTION_COLUMN),
        col(PREDICTION_COLUMN).between(FEWEST_DAYS, MOST_DAYS),
    )


def in_range_fraction() -> Column:
    return avg(in_range().cast("int"))


def monitored_fields(scored: DataFrame, spec: FeatureSpec) -> list[StructField]:
    """Return the fields checked for missing values: features, target, purchase date and prediction."""
    return [
        scored.schema[name]
        for name in (*spec.columns, spec.target, "purchase_dt", PREDICTION_COLUMN)
    ]


def health_counters(
    scored: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> list[Column]:
    """Return the aggregates used by ``health_metrics``. All are additive across loads or batches."""
    fields = monitored_fields(scored, spec)
    return alias_columns(
        num_rows=count("*"),
        cells=count("*") * len(fields),
        missing_cells=missing_cells(fields),
        finite_predictions=count(finite(PREDICTION_COLUMN)),
        prediction_sum=F.sum(finite(PREDICTION_COLUMN)),
        comparable_predictions=count(in_range()),
        predictions_in_range=count_if(in_range()),
    )


def health_metrics() -> list[Column]:
    """Derive the row count, mean prediction, and missing and in-range fractions from the ``health_counters`` columns."""
    return alias_columns(
        num_rows=col("num_rows"),
        mean_prediction=try_divide("prediction_sum", "finite_predictions"),
        share_missing_values=try_divide("missing_cells", "cells"),
        value_range_share_in_range=try_divide(
            "predictions_in_range", "comparable_predictions"
        ),
    )


def monitored_values(
    scored: DataFrame, spec: FeatureSpec, keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns monitored for drift: the features and the prediction, but not the target."""
    return unpivot_observations(
        scored, [*spec.numerical, PREDICTION_COLUMN], spec.categorical, keys
    )


def compute_weekly_sums(current: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Aggregate ``health_counters`` and each numerical feature's moments with the prediction, by ``week_start``."""
    moments = {
        f"{name}_moments": bivariate_moments(name, PREDICTION_COLUMN)
        for name in spec.numerical
    }
    return current.groupBy("week_start").agg(
        *health_counters(current, spec), *alias_columns(**moments)
    )


def merged_weekly_sums(sums: DataFrame) -> DataFrame:
    """Merge a small number of partial aggregates from ``compute_weekly_sums`` into one row per week."""

    def merge_column(name: str) -> Column:
        if not name.endswith("_moments"):
            return F.sum(name)
        return aggregate(
            collect_list(name),
            lit(None).cast(sums.schema[name].dataType),
            merged_moments,
        )

    return sums.groupBy("week_start").agg(
        *(merge_column(name).alias(name) for name in sums.drop("week_start").columns)
    )


def compute_weekly_metrics(
    baseline_values: DataFrame,
    current: DataFrame,
    weeks: Sequence[date],
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Compute one metrics table row per week, plus ``num_rows`` and ``mean_prediction``.

    ``baseline_values`` is the baseline's ``monitored_values``, and ``current`` must have a ``week_start`` column.
    Each row's timestamp is the Sunday that ends its week. Weeks with no rows have null metrics.
    """
    current_values = monitored_values(current, spec, ["week_start"])
    return compute_metrics_from_summaries(
        baseline_values, current_values, compute_weekly_sums(current, spec), weeks, spec
    )


def compute_metrics_from_summaries(
    baseline_values: DataFrame,
    current_values: DataFrame,
    sums: DataFrame,
    weeks: Sequence[date],
    spec: FeatureSpec,
) -> DataFrame:
    """Compute the weekly metrics from precomputed ``monitored_values`` and ``compute_weekly_sums`` results."""
    prediction_drift = F.max(
        when(col("column_name") == PREDICTION_COLUMN, col("score"))
    )
    drift = (
        compare(
            baseline_values, current_values, weeks, [*spec.columns, PREDICTION_COLUMN]
        )
        .groupBy("week_start")
        .agg(
            *alias_columns(
                prediction_drift=prediction_drift,
                num_drifted_columns=count_if("drifted").cast("int"),
            )
        )
    )
    mean_abs_corr = mean_absolute(
        [correlation_from_moments(f"{name}_moments") for name in spec.numerical]
    )
    quality = sums.select(
        "week_start",
        *health_metrics(),
        mean_abs_corr.alias("prediction_corr_with_features"),
    )
    calendar = build_week_calendar(sums.sparkSession, weeks)
    return (
        fill_missing_keys(
            calendar,
            fill_missing_keys(quality, drift, ["num_drifted_columns"]),
            ["num_rows"],
        )
        .withColumn("timestamp", week_end("week_start").cast("timestamp_ntz"))
        .select(*METRICS_SCHEMA.names, "num_rows", "mean_prediction")
    )
