"""Compute weekly metrics from a stream of scored rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from leadtime.config import (
    BACKFILL_PERIOD,
    Config,
    DateRange,
    FeatureSpec,
    ConfigSource,
    get_data_folder,
)
from leadtime.functions.times import week_start
from leadtime.operators.drift import compacted
from leadtime.operators.quality import (
    health_metrics,
    health_counters,
    merged_weekly_sums,
    compute_metrics_from_summaries,
    monitored_fields,
    monitored_values,
    compute_weekly_sums,
)
from leadtime.operators.weeks import (
    filter_to_period,
    filter_weeks_in_period,
    add_week_start,
)
from leadtime.sources.files import join_path
from leadtime.sources.schemas import DATE, DOUBLE, LONG, METRICS_SCHEMA, build_schema
from leadtime.sources.scratch import new_scratch_path
from leadtime.sources.stored import (
    merge_batch,
    read_or_empty,
    overwrite_partitions,
    write_if_incomplete,
)
from leadtime.streaming.runner import SMALL_STATE_CONF, start

WEEKLY_HEALTH = build_schema(
    week_start=DATE,
    num_rows=LONG,
    mean_prediction=DOUBLE,
    share_missing_values=DOUBLE,
    value_range_share_in_range=DOUBLE,
)


def start_weekly_health(
    scored: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains row count, mean prediction, missing share and in-range share in ``weekly_health``.

    Late rows update their week no matter how late they arrive. No watermark is needed, as state is one row per week.
    """
    weekly_metrics = (
        add_week_start(scored)
        .groupBy("week_start")
        .agg(*health_counters(scored))
        .select("week_start", *health_metrics())
    )

    def process_batch(updated_weeks: DataFrame, _: int) -> None:
        overwrite_partitions(
            updated_weeks, join_path(folder, "weekly_health"), "week_start"
        )

    return start(weekly_metrics, process_batch, folder, every, SMALL_STATE_CONF)


def stored_weekly_health(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, join_path(folder, "weekly_health"), WEEKLY_HEALTH)


def start_weekly_drift(
    scored: DataFrame,
    baseline: DataFrame,
    folder: str,
    period: DateRange = BACKFILL_PERIOD,
    spec: FeatureSpec = FeatureSpec(),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the full ``model_metrics`` for each week in ``period``.

    Raw rows are not stored. Each batch is merged into weekly value counts and sums, from which exact metrics are
    recomputed for the affected weeks only. Baseline value counts are computed on the first start and then stay fixed.
    """
    spark = scored.sparkSession
    values_path = join_path(folder, "value_counts")
    sums_path = join_path(folder, "sums")
    baseline_values = write_if_incomplete(
        compacted(monitored_values(baseline, spec)),
        join_path(folder, "baseline_values"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        weeks = sorted(
            row.week_start for row in batch_df.select("week_start").distinct().collect()
        )
        if not weeks:
            return

        def merge_and_read(
            updates: DataFrame, path: str, combine: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            merge_batch(updates, path, "week_start", batch_id, combine)
            return read_or_empty(spark, path, updates.schema).filter(
                col("week_start").isin(weeks)
            )

        value_counts = merge_and_read(
            compacted(monitored_values(batch_df, spec, ["week_start"])),
            values_path,
            compacted,
        )
        sums = merge_and_read(
            compute_weekly_sums(batch_df, spec), sums_path, merged_weekly_sums
        )
        metrics = compute_metrics_from_summaries(
            baseline_values, value_counts, sums, weeks, spec
        )
        overwrite_partitions(
            metrics.withColumn("week", week_start("timestamp")),
            join_path(folder, "model_metrics"),
            "week",
        )

    monitored = scored.select(*(field.name for field in monitored_fields(scored, spec)))
    return start(
        filter_weeks_in_period(monitored, period), process_batch, folder, every
    )


def read_weekly_drift(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, join_path(folder, "model_metrics"), METRICS_SCHEMA)


def stream_weekly_monitor(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute weekly row count, mean prediction, missing share and in-range share by streaming the prediction log."""
    folder = new_scratch_path(spark, "weekly-health")
    start_weekly_health(
        get_data_folder(spark, source).stream("prediction_log"), folder
    ).awaitTermination()
    return stored_weekly_health(spark, folder)


def stream_weekly_drift(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the five drift and quality metrics for each non-empty monitored week from a stream."""
    config = Config.of(source)
    data = get_data_folder(spark, source)
    folder = new_scratch_path(spark, "weekly-drift")
    scored = data.stream("prediction_log")
    baseline = filter_to_period(data.table("prediction_log"), config.valid)
    start_weekly_drift(
        scored, baseline, folder, config.backfill, config.features
    ).awaitTermination()
    return read_weekly_drift(spark, folder)
