"""Append-only weekly metrics that are final once published.

A week's deadline is its end plus the allowed lateness. The stream's event-time clock is the latest plausible
``logged_at`` seen so far, and a week is published by the micro-batch that advances the clock to its deadline. A row is
late if it was logged at or after the deadline, or arrives after its week has closed. Spark's watermarks would silently
drop such rows; here every dated row ends up in exactly one of the published weeks, the open weeks or the late rows.

Files are processed in sweeps. A sweep covers all files pending when it started and may span several micro-batches.
The clock advances only when a sweep ends, so results do not depend on how a backlog is split into files and batches.

The state consists of the sweep's progress and one row of counters per open week. Batches alternate between two state
directories, so a replayed batch can still read its original input state.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_date,
    date_add,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from leadtime.config import ConfigSource, get_data_folder
from leadtime.functions.times import calendar_days_between, timestamp_literal
from leadtime.operators.frames import fill_missing_keys
from leadtime.operators.quality import health_metrics, health_counters
from leadtime.operators.weeks import add_week_start
from leadtime.sources.files import join_path, exists, read_text, write_text
from leadtime.sources.schemas import DATE, LOG_SCHEMAS, TEXT, TIME, build_schema
from leadtime.sources.scratch import new_scratch_path
from leadtime.sources.stored import (
    read_or_empty,
    read_table,
    write_partition,
    write_table,
)
from leadtime.sources.tables import FILES_PER_BATCH, DataFolder
from leadtime.streaming.monitoring import WEEKLY_HEALTH
from leadtime.streaming.runner import start

ALLOWED_LATENESS_DAYS = 7
# Log timestamps more than this many days after purchase, or in the future, are invalid and do not advance the clock.
MAX_PLAUSIBLE_DELAY_DAYS = 60
CLOSED_WEEKS_SCHEMA = StructType([*WEEKLY_HEALTH, StructField("closed_at", TIME)])
LATE_ROWS_SCHEMA = StructType(
    [*LOG_SCHEMAS["prediction_log"], StructField("week_start", DATE)]
)


@dataclass(frozen=True)
class StreamProgress:
    """Stream progress after a micro-batch. Files are tracked by modification time, in microseconds.

    Spark reads older files first, so files older than ``frontier`` are already processed. ``horizon`` is the
    modification time of the sweep's newest file, ``latest`` is the event time that ``clock`` advances to when the
    sweep ends, and ``sweeping`` is true while the sweep is in progress.
    """

    batch_id: int = -1
    clock: datetime = datetime.min
    latest: datetime = datetime.min
    frontier: int = 0
    horizon: int = 0
    sweeping: bool = False

    @classmethod
    def load(cls, spark: SparkSession, state_dir: str) -> StreamProgress:
        text = (
            read_text(spark, join_path(state_dir, "progress"))
            if exists(spark, join_path(state_dir, "progress"))
            else ""
        )
        if not text.endswith("}"):
            return cls()
        fields = json.loads(text)
        return cls(
            **fields
            | {
                name: datetime.fromisoformat(fields[name])
                for name in ("clock", "latest")
            }
        )

    def save(self, spark: SparkSession, state_dir: str) -> None:
        write_text(
            spark,
            join_path(state_dir, "progress"),
            json.dumps(asdict(self), default=datetime.isoformat),
        )


def start_closed_weeks(
    data_folder: DataFolder,
    output_dir: str,
    allowed_days: int = ALLOWED_LATENESS_DAYS,
    trigger_interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start a query that appends each week to ``closed_weeks`` at its deadline and late data to ``late_rows``."""
    spark = data_folder.spark
    deadline = date_add("week_start", 7 + allowed_days).cast("timestamp_ntz")

    def is_open(clock: datetime) -> Column:
        return deadline > timestamp_literal(clock)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_state_dir, state_dir = (
            join_path(output_dir, f"state-{version % 2}")
            for version in (batch_id - 1, batch_id)
        )
        prev_clock = StreamProgress.load(spark, prev_state_dir).clock
        clock = _update_progress(
            data_folder, batch_df, batch_id, prev_state_dir, state_dir
        ).clock

        dated_df = add_week_start(batch_df)
        is_on_time = is_open(prev_clock) & (col("logged_at") < deadline)
        weekly_df = (
            dated_df.filter(is_on_time)
            .groupBy("week_start")
            .agg(*health_counters(batch_df))
        )
        if batch_id:
            open_weeks_df = read_table(
                spark, join_path(prev_state_dir, "weeks"), weekly_df.schema
            ).filter(is_open(prev_clock))
            sum_exprs = (F.sum(name).alias(name) for name in weekly_df.columns[1:])
            weekly_df = (
                weekly_df.unionByName(open_weeks_df)
                .groupBy("week_start")
                .agg(*sum_exprs)
            )
        weekly_df = write_table(weekly_df, join_path(state_dir, "weeks"))

        closed_weeks_df = weekly_df.filter(~is_open(clock)).select(
            "week_start", *health_metrics(), deadline.alias("closed_at")
        )
        write_partition(
            closed_weeks_df, join_path(output_dir, "closed_weeks"), batch=batch_id
        )
        write_partition(
            dated_df.filter(~is_on_time).select(*LATE_ROWS_SCHEMA.names),
            join_path(output_dir, "late_rows"),
            batch=batch_id,
        )

    return start(
        _add_file_metadata(data_folder.stream("prediction_log", files_per_batch)),
        process_batch,
        output_dir,
        trigger_interval,
    )


def read_closed_weeks(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_or_empty(
        spark, join_path(output_dir, "closed_weeks"), CLOSED_WEEKS_SCHEMA
    )


def read_late_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_or_empty(spark, join_path(output_dir, "late_rows"), LATE_ROWS_SCHEMA)


def stream_closed_weeks(
    spark: SparkSession, source: ConfigSource, allowed_days: int = ALLOWED_LATENESS_DAYS
) -> DataFrame:
    """Return the final metrics and ``late_rows`` count for each closed week."""
    output_dir = new_scratch_path(spark, "closed-weeks")
    start_closed_weeks(
        get_data_folder(spark, source), output_dir, allowed_days
    ).awaitTermination()
    late_counts_df = (
        read_late_rows(spark, output_dir)
        .groupBy("week_start")
        .agg(count("*").alias("late_rows"))
    )
    return fill_missing_keys(
        read_closed_weeks(spark, output_dir), late_counts_df, ["late_rows"]
    )


def _add_file_metadata(df: DataFrame) -> DataFrame:
    written_at = unix_micros("_metadata.file_modification_time")
    return df.select(
        "*", col("_metadata.file_path").alias("file"), written_at.alias("written_at")
    )


def _update_progress(
    data_folder: DataFolder,
    batch_df: DataFrame,
    batch_id: int,
    prev_state_dir: str,
    state_dir: str,
) -> StreamProgress:
    """Compute and save the progress after a micro-batch. A replayed batch reuses its previously saved progress."""
    spark = data_folder.spark
    previous = StreamProgress.load(spark, prev_state_dir)
    saved = StreamProgress.load(spark, state_dir)
    if saved.batch_id == batch_id:
        return saved

    delay_days = calendar_days_between("purchase_dt", "logged_at")
    age_days = calendar_days_between("logged_at", current_date())
    valid_event_time = when(
        (delay_days <= MAX_PLAUSIBLE_DELAY_DAYS) & (age_days >= -1), col("logged_at")
    )
    max_event_time, frontier = batch_df.agg(
        F.max(valid_event_time), F.max("written_at")
    ).first()
    max_event_time = max(max_event_time or previous.latest, previous.latest)
    frontier = frontier or previous.frontier
    max_mtime = zeroifnull(F.max(unix_micros("modificationTime")))
    horizon = (
        previous.horizon
        if previous.sweeping
        else data_folder.listing("prediction_log").agg(max_mtime).first()[0]
    )

    # Files with the same modification time may span batches, so track those at the frontier by path.
    processed_files_df = batch_df.filter(col("written_at") == frontier).select("file")
    if frontier == previous.frontier:
        processed_files_df = processed_files_df.union(
            read_or_empty(
                spark, join_path(prev_state_dir, "files"), build_schema(file=TEXT)
            )
        )
    processed_files_df = write_table(
        processed_files_df.distinct(), join_path(state_dir, "files")
    )
    candidates_df = _add_file_metadata(data_folder.table("prediction_log")).filter(
        col("written_at").between(frontier, horizon)
    )
    has_pending_files = (
        not candidates_df.select("file")
        .distinct()
        .join(processed_files_df, "file", "anti")
        .isEmpty()
    )

    progress = StreamProgress(
        batch_id,
        previous.clock if has_pending_files else max_event_time,
        max_event_time,
        frontier,
        horizon,
        has_pending_files,
    )
    progress.save(spark, state_dir)
    return progress
