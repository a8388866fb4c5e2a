"""Streaming jobs that validate, count and score incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from leadtime.config import ConfigSource, get_data_folder
from leadtime.functions.columns import alias_columns
from leadtime.functions.times import to_date
from leadtime.model.regressor import DeliveryModel
from leadtime.operators.requests import decode, rejected
from leadtime.plans.scoring import add_responses, prepare_model_config
from leadtime.plans.tuning import production_model
from leadtime.sources.files import join_path
from leadtime.sources.schemas import DATE, DOUBLE, LONG, TEXT, TIME, build_schema
from leadtime.sources.scratch import materialize, new_scratch_path
from leadtime.sources.stored import merge_batch, read_or_empty, write_partition
from leadtime.streaming.runner import start_deduplicated

ANSWERS_SCHEMA = build_schema(
    request_id=LONG,
    received_at=TIME,
    seller_zip_code_prefix=LONG,
    customer_lat=DOUBLE,
    customer_lng=DOUBLE,
    error=TEXT,
    prediction=DOUBLE,
    delivery_time=LONG,
)
DAILY_COUNTS_SCHEMA = build_schema(request_date=DATE, outcome=TEXT, request_count=LONG)


def start_scoring(
    requests: DataFrame, model: DeliveryModel, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append one row per request to ``answers``, and copy rejected requests, with their bodies, to ``rejected``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests = materialize(batch_df)
        write_partition(
            add_responses(model, new_requests).select(*ANSWERS_SCHEMA.names),
            join_path(folder, "answers"),
            batch=batch_id,
        )
        write_partition(
            rejected(new_requests), join_path(folder, "rejected"), batch=batch_id
        )

    return start_deduplicated(
        decode(requests), "request_id", process_batch, folder, every
    )


def read_answers(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, join_path(folder, "answers"), ANSWERS_SCHEMA)


def start_request_counts(
    requests: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``daily_counts`` of deduplicated requests by outcome (accepted or error type)."""
    outcomes = decode(requests).select(
        "request_id",
        *alias_columns(
            request_date=to_date("received_at"),
            outcome=coalesce("error", lit("accepted")),
        ),
    )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("month", "request_date", "outcome").agg(
            F.sum("request_count").alias("request_count")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.withColumns(
            {"month": trunc("request_date", "month"), "request_count": lit(1)}
        )
        merge_batch(
            sum_counts(counts),
            join_path(folder, "daily_counts"),
            "month",
            batch_id,
            sum_counts,
        )

    return start_deduplicated(outcomes, "request_id", process_batch, folder, every)


def stored_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, join_path(folder, "daily_counts"), DAILY_COUNTS_SCHEMA)


def stream_scoring(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Train and save the model, then stream the request log and return one response per distinct request."""
    config = prepare_model_config(spark, source)
    requests = config.data(spark).stream("delivery_requests")
    folder = config.path("streams", "scoring")
    start_scoring(requests, production_model(spark, config), folder).awaitTermination()
    return read_answers(spark, folder)


def stream_request_counts(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Count requests by day and outcome from a stream."""
    folder = new_scratch_path(spark, "request-counts")
    start_request_counts(
        get_data_folder(spark, source).stream("delivery_requests"), folder
    ).awaitTermination()
    return stored_request_counts(spark, folder)
