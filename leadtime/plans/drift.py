"""Drift reports comparing each monitored week with the validation month. Empty weeks are kept with null scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from leadtime.config import Config, ConfigSource
from leadtime.operators.drift import (
    drifted_columns,
    estimate_max_cdf_gaps,
    weekly_drift,
)
from leadtime.operators.frames import fill_missing_keys
from leadtime.operators.orders import PURCHASED, parse_timestamp_columns
from leadtime.operators.quality import PREDICTION_COLUMN, in_range
from leadtime.operators.requests import LAT, LNG, accepted, decode
from leadtime.operators.weeks import (
    filter_to_period,
    filter_weeks_in_period,
    build_week_calendar,
)
from leadtime.plans.preparation import SELLER_ZIP, feature_rows


def column_drift(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute drift for each feature and the prediction, choosing the method from the column and the baseline size."""
    config = Config.of(source)
    return _compute_weekly_drift(
        config,
        *_load_baseline_and_current(spark, config),
        _numerical_columns(config),
        config.features.categorical,
    )


def dataset_drift(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Count and list the drifted columns for each week."""
    return column_drift(spark, source).groupBy("week_start").agg(*drifted_columns())


def drift_wasserstein(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Measure numerical column drift with the exact Wasserstein distance, in baseline standard deviations."""
    config = Config.of(source)
    return _compute_weekly_drift(
        config,
        *_load_baseline_and_current(spark, config),
        _numerical_columns(config),
        method="wasserstein",
    )


def drift_ks(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Detect numerical column drift with the two-sample Kolmogorov-Smirnov test."""
    config = Config.of(source)
    return _compute_weekly_drift(
        config,
        *_load_baseline_and_current(spark, config),
        _numerical_columns(config),
        method="ks",
    )


def drift_jensen_shannon(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Measure drift in the seller ZIP distribution with the Jensen-Shannon distance."""
    config = Config.of(source)
    return _compute_categorical_drift(
        config, *_load_baseline_and_current(spark, config), SELLER_ZIP, "jensen_shannon"
    )


def drift_chi_square(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Detect drift in the order status distribution with the chi-square test."""
    config = Config.of(source)
    orders = parse_timestamp_columns(
        config.data(spark).table("shop_orders"), [PURCHASED]
    )
    baseline_and_current = filter_to_period(
        orders, config.valid, PURCHASED
    ), filter_weeks_in_period(orders, config.backfill, PURCHASED)
    return _compute_categorical_drift(
        config, *baseline_and_current, "order_status", "chi_square"
    )


def drift_z(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Detect drift in the proportion of predictions within the expected range with the two-proportion z-test."""
    config = Config.of(source)
    baseline_and_current = (
        df.withColumn("in_range", in_range())
        for df in _load_baseline_and_current(spark, config)
    )
    return _compute_categorical_drift(config, *baseline_and_current, "in_range", "z")


def segment_drift(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute prediction drift for each seller ZIP against its own baseline, for weeks where both samples have rows."""
    config = Config.of(source)
    baseline_and_current = (
        df.dropna(subset=[SELLER_ZIP])
        for df in _load_baseline_and_current(spark, config)
    )
    drift = weekly_drift(
        *baseline_and_current,
        config.backfill.mondays(),
        [PREDICTION_COLUMN],
        method="wasserstein",
        segments=[SELLER_ZIP],
    )
    return drift.dropna(subset=["method"]).drop(
        "column_name", "distinct_count", "method"
    )


def request_drift(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute weekly drift in the coordinates of accepted requests against the validation set."""
    config = Config.of(source)
    baseline = filter_to_period(feature_rows(spark, config), config.valid)
    requests = decode(
        filter_weeks_in_period(
            config.data(spark).table("delivery_requests"),
            config.backfill,
            "received_at",
        )
    )
    current = (
        accepted(requests)
        .select("request_id", "week_start", LAT, LNG)
        .dropDuplicates(["request_id"])
    )
    return _compute_weekly_drift(
        config, baseline, current, [LAT, LNG], method="wasserstein"
    )


def approx_weekly_drift(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic of each numerical column from bounded-size summaries."""
    config = Config.of(source)
    ks_statistics = estimate_max_cdf_gaps(
        *_load_baseline_and_current(spark, config),
        config.backfill.mondays(),
        _numerical_columns(config),
    )
    return _fill_missing_weeks(config, ks_statistics, _numerical_columns(config))


def _numerical_columns(config: Config) -> list[str]:
    return [*config.features.numerical, PREDICTION_COLUMN]


def _load_baseline_and_current(
    spark: SparkSession, config: Config
) -> tuple[DataFrame, DataFrame]:
    """Return the prediction log rows for the baseline period and for the monitored weeks."""
    prediction_log = config.data(spark).table("prediction_log")
    return filter_to_period(prediction_log, config.valid), filter_weeks_in_period(
        prediction_log, config.backfill
    )


def _compute_weekly_drift(
    config: Config,
    baseline: DataFrame,
    current: DataFrame,
    numerical: Sequence[str] = (),
    categorical: Sequence[str] = (),
    method: str | None = None,
) -> DataFrame:
    drift = weekly_drift(
        baseline, current, config.backfill.mondays(), numerical, categorical, method
    )
    report = drift.drop("distinct_count", "method") if method else drift
    return _fill_missing_weeks(config, report, [*numerical, *categorical])


def _compute_categorical_drift(
    config: Config, baseline: DataFrame, current: DataFrame, column: str, method: str
) -> DataFrame:
    return _compute_weekly_drift(
        config, baseline, current, categorical=[column], method=method
    ).drop("column_name")


def _fill_missing_weeks(
    config: Config, report: DataFrame, columns: Sequence[str]
) -> DataFrame:
    weeks = build_week_calendar(report.sparkSession, config.backfill.mondays())
    expected_keys = weeks.withColumn("column_name", explode(lit(list(columns))))
    return fill_missing_keys(
        expected_keys,
        report,
        [name for name in report.columns if name.endswith("_count")],
    )
