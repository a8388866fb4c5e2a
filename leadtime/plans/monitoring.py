"""Weekly data quality and prediction accuracy metrics, and the metrics table that backs the dashboard."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnan,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
)

from leadtime.config import Config, DateRange, ConfigSource, get_data_folder
from leadtime.functions.aggregates import (
    correlation,
    mean_absolute,
    missing_cells,
    missing_count,
    pair_count,
    rmse,
    squared_error,
)
from leadtime.functions.columns import alias_columns
from leadtime.functions.numbers import finite, is_finite, round_days
from leadtime.functions.times import (
    calendar_days_between,
    to_date,
    timestamp_literal,
    week_end,
    week_start,
)
from leadtime.model.regressor import DeliveryModel
from leadtime.operators.frames import fill_missing_keys, create_local_df, explode_rows
from leadtime.operators.orders import DELIVERY_DAYS_COLUMN
from leadtime.operators.quality import (
    FEWEST_DAYS,
    MOST_DAYS,
    PREDICTION_COLUMN,
    in_range,
    monitored_fields,
    monitored_values,
    in_range_fraction,
    compute_weekly_metrics,
)
from leadtime.operators.quantiles import QUARTILES, quantiles_by_key
from leadtime.operators.weeks import (
    filter_to_period,
    filter_weeks_in_period,
    is_in_period,
    build_week_calendar,
    add_week_start,
)
from leadtime.plans.preparation import SELLER_ZIP, prepare, read_features
from leadtime.plans.training import fit_and_save
from leadtime.plans.tuning import production_model
from leadtime.sources.metrics import MetricsTable
from leadtime.sources.schemas import DATE, LONG, METRICS_SCHEMA, build_schema
from leadtime.sources.scratch import materialize, materialize_if_large
from leadtime.sources.stored import read_or_empty, write_table

log = logging.getLogger(__name__)

MEASURED_WEEKS_SCHEMA = build_schema(week_start=DATE, num_rows=LONG, baseline_rows=LONG)
DASHBOARD_START = datetime(2017, 6, 1, 4, 42, 46)
DASHBOARD_END = datetime(2017, 8, 1, 2, 36, 41)


def get_metrics_table(spark: SparkSession, config: Config) -> MetricsTable:
    return MetricsTable(spark, config.path("model_metrics"), config.metrics_jdbc)


def monitor(
    spark: SparkSession,
    config: Config,
    baseline_range_share: bool = False,
    append: bool = False,
) -> DataFrame:
    """Rebuild the metrics table from the prediction log, using the validation period as the baseline.

    With ``baseline_range_share``, each week stores the baseline's in-range fraction instead of its own. With
    ``append``, the table is updated incrementally instead; see ``upsert_completed_weeks``.
    """
    if append:
        return upsert_completed_weeks(spark, config, baseline_range_share)
    current = filter_weeks_in_period(
        _load_prediction_log(spark, config), config.backfill
    )
    metrics = _compute_weekly_metrics(
        _load_baseline(spark, config), current, config, baseline_range_share
    )
    return get_metrics_table(spark, config).replace(metrics)


def upsert_completed_weeks(
    spark: SparkSession, config: Config, baseline_range_share: bool = False
) -> DataFrame:
    """Insert weeks that ended before the latest log entry, and update stored weeks affected by late-arriving rows.

    The ``measured_weeks`` table checkpoints the row counts of each week and the baseline, so a single scan of the
    log's two date columns identifies the weeks to compute. It is written last, so an interrupted run is safe to retry.
    """
    table = get_metrics_table(spark, config)
    predictions = _load_prediction_log(spark, config)
    checkpoint_path = config.path("measured_weeks")
    week_starts = config.backfill.mondays()
    week_col = week_start("purchase_dt")
    counts = predictions.groupBy(
        when(week_col.isin(week_starts), week_col).alias("week_start")
    ).agg(
        *alias_columns(
            rows=count("*"),
            baseline_rows=count_if(is_in_period(config.valid)),
            today=F.max(to_date("logged_at")),
        )
    )
    counts = counts.collect()
    counts_by_week = {row.week_start: row.rows for row in counts}
    baseline_count = sum(row.baseline_rows for row in counts)
    latest_log_date = max(filter(None, (row.today for row in counts)), default=date.min)
    new_checkpoint = {
        (monday, counts_by_week.get(monday, 0), baseline_count)
        for monday in week_starts
        if (latest_log_date - monday).days >= 7
    }

    stored_weeks = table.mondays()
    old_checkpoint = set(
        map(
            tuple,
            read_or_empty(spark, checkpoint_path, MEASURED_WEEKS_SCHEMA).collect(),
        )
    )
    pending_weeks = sorted(
        entry[0]
        for entry in new_checkpoint
        if entry[0] not in stored_weeks or entry not in old_checkpoint
    )
    if pending_weeks:
        pending_config = replace(
            config, backfill=DateRange(pending_weeks[0], pending_weeks[-1])
        )
        current = filter_weeks_in_period(predictions, pending_config.backfill).filter(
            col("week_start").isin(pending_weeks)
        )
        metrics = _compute_weekly_metrics(
            filter_to_period(predictions, config.valid),
            current,
            pending_config,
            baseline_range_share,
        )
        write_metrics = (
            table.append if stored_weeks.isdisjoint(pending_weeks) else table.correct
        )
        write_metrics(metrics.filter(week_start("timestamp").isin(pending_weeks)))
        write_table(
            create_local_df(spark, new_checkpoint, MEASURED_WEEKS_SCHEMA),
            checkpoint_path,
        )
    return table.read()


def backfill(
    spark: SparkSession,
    config: Config,
    baseline_range_share: bool = False,
    model: DeliveryModel | None = None,
) -> DataFrame:
    """Rebuild the metrics table by scoring historical features, using the scored validation table as the baseline.

    Returns the stored weekly metrics along with ``num_rows`` and ``mean_prediction``.
    """
    model = model or production_model(spark, config)
    baseline = model.predict(read_features(spark, config, "valid"))
    current = materialize(
        model.predict(
            filter_weeks_in_period(
                read_features(spark, config, "merged"), config.backfill
            )
        )
    )
    metrics = materialize(
        _compute_weekly_metrics(baseline, current, config, baseline_range_share)
    )
    get_metrics_table(spark, config).replace(metrics)
    for week in sorted(metrics.collect(), key=lambda row: row.timestamp):
        sunday = week.timestamp.date()
        monday = sunday - timedelta(days=6)
        log.info(
            "%s to %s: %d rows, mean prediction %s",
            monday,
            sunday,
            week.num_rows,
            week.mean_prediction,
        )
    return metrics


def to_metric_series(metrics: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Unpivot the metrics in the time range into ``time`` and ``value`` series, with a 1-based ``position``."""
    metric_rows = (
        {"metric": lit(name), "value": col(name).cast("double")}
        for name in METRICS_SCHEMA.names[1:]
    )
    position = row_number().over(Window.partitionBy("metric").orderBy("time"))
    return (
        metrics.filter(
            col("timestamp").between(timestamp_literal(start), timestamp_literal(end))
        )
        .select(col("timestamp").alias("time"), explode_rows(*metric_rows))
        .select("metric", "time", "value", position.alias("position"))
    )


def weekly_monitor(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the five drift and quality metrics for each monitored week of served predictions."""
    return monitor(spark, Config.one_off(spark, source))


def metrics_append(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Load completed weeks in two increments (the first half of the period, then the rest) and return the metrics."""
    config = Config.one_off(spark, source)
    start = config.backfill.start
    end = config.backfill.end
    monitor(
        spark,
        replace(config, backfill=DateRange(start, start + (end - start) / 2)),
        append=True,
    )
    return monitor(spark, config, append=True)


def backfill_monitor(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Prepare features, train a model, and backfill its metrics for each monitored week."""
    config = Config.one_off(spark, source)
    fit_and_save(spark, config, prepare(spark, config)["train"])
    return backfill(spark, config)


def dashboard_series(
    spark: SparkSession,
    source: ConfigSource,
    start: datetime = DASHBOARD_START,
    end: datetime = DASHBOARD_END,
) -> DataFrame:
    """Write the weekly metrics, then read back the dashboard's five time series for the given range."""
    return to_metric_series(weekly_monitor(spark, source), start, end)


def weekly_summary(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return the start and end dates, row count and mean prediction for each monitored week."""
    weekly_stats = _aggregate_by_week(
        spark,
        source,
        {"num_rows": count("*")},
        mean_prediction=avg(finite(PREDICTION_COLUMN)),
    )
    return weekly_stats.select(
        "week_start",
        week_end("week_start").alias("week_end"),
        "num_rows",
        "mean_prediction",
    )


def missing_share(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the weekly fraction of null, NaN and infinite values, per monitored column and overall."""
    fields = monitored_fields(
        _load_prediction_log(spark, source), Config.of(source).features
    )
    counts = {"num_rows": count("*")} | {
        field.name: missing_count(field) for field in fields
    }
    weekly_stats = _aggregate_by_week(
        spark,
        source,
        counts,
        share_missing_values=missing_cells(fields) / (count("*") * len(fields)),
    )
    column_rows = (
        {"column_name": lit(field.name), "missing_count": col(field.name)}
        for field in fields
    )
    return weekly_stats.select(
        "week_start", "num_rows", "share_missing_values", explode_rows(*column_rows)
    ).select(
        "week_start",
        "column_name",
        "num_rows",
        "missing_count",
        try_divide("missing_count", "num_rows").alias("column_share"),
        "share_missing_values",
    )


def range_share(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Count weekly predictions below, within and above the expected range, and compare with the baseline."""
    prediction = col(PREDICTION_COLUMN)
    counts = {
        "below_count": count_if(prediction < FEWEST_DAYS),
        "in_range_count": count_if(in_range()),
        "above_count": count_if((prediction > MOST_DAYS) & ~isnan(prediction)),
    }
    weekly_stats = _aggregate_by_week(
        spark, source, counts, current_share=in_range_fraction()
    )
    return weekly_stats.withColumn(
        "baseline_share",
        _load_baseline(spark, source).agg(in_range_fraction()).scalar(),
    )


def weekly_prediction_quantiles(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute exact weekly quantiles of finite predictions, to show the direction of any detected drift."""
    period = Config.of(source).backfill
    probabilities = {"p05": 0.05, **QUARTILES, "p95": 0.95}
    quantiles = quantiles_by_key(
        filter_weeks_in_period(_load_prediction_log(spark, source), period),
        ["week_start"],
        PREDICTION_COLUMN,
        probabilities,
    )
    return fill_missing_keys(
        build_week_calendar(spark, period.mondays()), quantiles, ["value_count"]
    )


def feature_correlations(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the weekly correlation of predictions with each numerical feature, and the mean absolute correlation."""
    features = Config.of(source).features.numerical
    counts = {f"{name}_pairs": pair_count(name, PREDICTION_COLUMN) for name in features}
    weekly_stats = _aggregate_by_week(
        spark,
        source,
        counts,
        **{name: correlation(name, PREDICTION_COLUMN) for name in features},
    )
    rows = (
        dict(feature=lit(name), pair_count=col(f"{name}_pairs"), correlation=col(name))
        for name in features
    )
    return weekly_stats.select(
        "week_start",
        explode_rows(*rows),
        mean_absolute(features).alias("mean_abs_correlation"),
    )


def weekly_rmse(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the weekly RMSE of served predictions against actual delivery days, along with the baseline RMSE."""
    rmse_expr = rmse(DELIVERY_DAYS_COLUMN, PREDICTION_COLUMN)
    weekly_stats = _aggregate_by_week(
        spark,
        source,
        {"pair_count": pair_count(DELIVERY_DAYS_COLUMN, PREDICTION_COLUMN)},
        rmse=rmse_expr,
    )
    return weekly_stats.withColumn(
        "baseline_rmse", _load_baseline(spark, source).agg(rmse_expr).scalar()
    )


def seller_zip_errors(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the RMSE of served predictions per seller ZIP, and each ZIP's share of the total squared error."""
    predictions = _load_labelled_predictions(spark, source)
    error_sum = F.sum(squared_error(DELIVERY_DAYS_COLUMN, PREDICTION_COLUMN))
    zip_errors = predictions.groupBy(SELLER_ZIP).agg(
        *alias_columns(
            pair_count=count("*"),
            mean_prediction=avg(PREDICTION_COLUMN),
            mean_days=avg(DELIVERY_DAYS_COLUMN),
        ),
        *alias_columns(
            rmse=rmse(DELIVERY_DAYS_COLUMN, PREDICTION_COLUMN), error_sum=error_sum
        ),
    )
    zip_errors = materialize_if_large(zip_errors)
    error_share = try_divide("error_sum", zip_errors.agg(F.sum("error_sum")).scalar())
    return zip_errors.withColumn("error_share", error_share).drop("error_sum")


def prediction_calibration(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute mean delivery days and the on-time rate for each whole-day estimate shown to customers."""
    predictions = _load_labelled_predictions(spark, source).withColumn(
        "estimated_days", round_days(PREDICTION_COLUMN)
    )
    is_on_time = (col(DELIVERY_DAYS_COLUMN) <= col("estimated_days")).cast("int")
    aggregates = alias_columns(
        pair_count=count("*"),
        mean_days=avg(DELIVERY_DAYS_COLUMN),
        in_time_share=avg(is_on_time),
    )
    return predictions.groupBy("estimated_days").agg(*aggregates)


def late_rows_report(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Count predictions logged after their week ended, to help decide when weekly metrics can be considered final."""
    lateness = greatest(
        calendar_days_between(week_end("week_start"), "logged_at"), lit(0)
    )
    counts = alias_columns(
        num_rows=count("*"),
        late_rows=count_if(lateness > 0),
        very_late_rows=count_if(lateness > 7),
    )
    by_week = add_week_start(_load_prediction_log(spark, source)).groupBy("week_start")
    return by_week.agg(*counts, F.max(lateness).alias("max_days_late"))


def _load_prediction_log(spark: SparkSession, source: ConfigSource) -> DataFrame:
    return get_data_folder(spark, source).table("prediction_log")


def _load_labelled_predictions(spark: SparkSession, source: ConfigSource) -> DataFrame:
    return _load_prediction_log(spark, source).filter(
        is_finite(PREDICTION_COLUMN) & isnotnull(DELIVERY_DAYS_COLUMN)
    )


def _load_baseline(spark: SparkSession, source: ConfigSource) -> DataFrame:
    return filter_to_period(
        _load_prediction_log(spark, source), Config.of(source).valid
    )


def _aggregate_by_week(
    spark: SparkSession,
    source: ConfigSource,
    counts: dict[str, Column],
    **aggregates: Column,
) -> DataFrame:
    """Aggregate the prediction log by monitored week. Empty weeks get 0 for counts and null for other aggregates."""
    period = Config.of(source).backfill
    weekly_stats = (
        filter_weeks_in_period(_load_prediction_log(spark, source), period)
        .groupBy("week_start")
        .agg(*alias_columns(**counts, **aggregates))
    )
    return fill_missing_keys(
        build_week_calendar(spark, period.mondays()), weekly_stats, list(counts)
    )


def _compute_weekly_metrics(
    baseline: DataFrame, current: DataFrame, config: Config, baseline_range_share: bool
) -> DataFrame:
    baseline_values = monitored_values(baseline, config.features)
    metrics = compute_weekly_metrics(
        baseline_values, current, config.backfill.mondays(), config.features
    )
    if not baseline_range_share:
        return metrics
    baseline_share = when(
        col("num_rows") > 0, baseline.agg(in_range_fraction()).scalar()
    )
    return metrics.withColumn("value_range_share_in_range", baseline_share)
