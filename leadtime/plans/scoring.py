"""Batch scoring of feature files and logged requests with the production model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, to_json, when
from pyspark.sql.types import StructType

from leadtime.config import Config, ConfigSource
from leadtime.functions.numbers import round_days
from leadtime.model.regressor import DeliveryModel
from leadtime.operators.requests import FIELDS, accepted, decode_deduplicated, rejected
from leadtime.plans.preparation import (
    feature_rows,
    split_by_date,
    read_features,
    write_merged,
)
from leadtime.plans.training import fit_and_save
from leadtime.plans.tuning import production_model
from leadtime.session import run_concurrently
from leadtime.sources.csv_files import read_csv_by_header
from leadtime.sources.schemas import FEATURES_SCHEMA
from leadtime.sources.scratch import materialize
from leadtime.sources.stored import write_table


def score_file(
    spark: SparkSession,
    config: Config,
    input_path: str,
    output_path: str,
    multi_line: bool = False,
) -> DataFrame:
    """Score a CSV file of feature rows with the production model. See ``write_predictions``.

    The header must include the model's features, in any order. Extra columns are allowed, but require
    ``multi_line`` if they contain line breaks.
    """
    model = production_model(spark, config)
    fields = {field.name: field for field in (*FEATURES_SCHEMA, *model.encoder.schema)}
    features_df = read_csv_by_header(
        spark, input_path, StructType(list(fields.values())), multi_line
    )
    return write_predictions(model, features_df, output_path)


def write_predictions(
    model: DeliveryModel, features_df: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite the CSV output with the features and unrounded prediction, and return the scored rows with all columns."""
    scored_df = materialize(model.predict(features_df))
    write_table(scored_df.select(*model.spec.columns, "prediction"), output_path, "csv")
    return scored_df


def add_responses(model: DeliveryModel, decoded_df: DataFrame) -> DataFrame:
    """Add ``prediction``, ``delivery_time`` in whole days and the JSON ``response``. Rejected requests get nulls."""
    is_accepted = isnull("error")
    return (
        model.predict(decoded_df)
        .withColumn("prediction", when(is_accepted, col("prediction")))
        .withColumn("delivery_time", round_days("prediction"))
        .withColumn(
            "response", when(is_accepted, to_json(struct(*FIELDS, "delivery_time")))
        )
    )


def validate_requests(spark: SparkSession, config: Config) -> DataFrame:
    """Overwrite ``accepted_requests`` and the ``rejected_requests`` quarantine table, and return all requests."""
    decoded_df = decode_deduplicated(config.data(spark).table("delivery_requests"))
    return _write_accepted_and_rejected(decoded_df, config, "accepted_requests")


def answer_requests(spark: SparkSession, config: Config) -> DataFrame:
    """Overwrite ``responses`` and the ``rejected_requests`` quarantine table, and return all requests."""
    decoded_df = decode_deduplicated(config.data(spark).table("delivery_requests"))
    return _write_accepted_and_rejected(
        add_responses(production_model(spark, config), decoded_df), config, "responses"
    )


def prepare_model_config(spark: SparkSession, source: ConfigSource) -> Config:
    """Return a one-off config whose work directory contains a model freshly fitted on the training months."""
    config = Config.one_off(spark, source)
    fit_and_save(
        spark, config, split_by_date(feature_rows(spark, config), config)["train"]
    )
    return config


def score_batch(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Prepare the feature table as CSV, train and save the model, and score the whole file with the saved model."""
    config = Config.one_off(spark, source, table_format="csv")
    write_merged(spark, config)
    fit_and_save(
        spark,
        config,
        split_by_date(read_features(spark, config, "merged"), config)["train"],
    )
    return score_file(spark, config, config.path("merged"), config.path("predictions"))


def decode_requests(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return the deduplicated requests, each with its three typed fields or a rejection reason."""
    return validate_requests(spark, Config.one_off(spark, source))


def score_requests(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return the deduplicated requests, each with its predicted delivery time in whole days or a rejection reason."""
    return answer_requests(spark, prepare_model_config(spark, source))


def _write_accepted_and_rejected(
    requests_df: DataFrame, config: Config, accepted_table: str
) -> DataFrame:
    requests_df = materialize(requests_df)
    outputs = {
        accepted_table: accepted(requests_df),
        "rejected_requests": rejected(requests_df),
    }
    run_concurrently(
        requests_df.sparkSession,
        lambda name: write_table(outputs[name], config.path(name)),
        outputs,
    )
    return requests_df.drop("received_at", "body")
