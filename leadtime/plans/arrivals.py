"""Predict order-level arrival dates with the production model and compare them with the promised dates."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnotnull,
    isnull,
    lit,
    sqrt,
    struct,
    trunc,
)

from leadtime.config import Config, ConfigSource
from leadtime.functions.columns import alias_columns
from leadtime.functions.numbers import round_days
from leadtime.functions.times import to_date
from leadtime.model.regressor import DeliveryModel
from leadtime.operators.frames import fill_missing_keys
from leadtime.operators.locations import centroids
from leadtime.operators.orders import (
    DELIVERED,
    PROMISED,
    delivered_orders,
    with_delivery_days,
)
from leadtime.plans.preparation import build_item_features
from leadtime.plans.scoring import prepare_model_config
from leadtime.plans.tuning import production_model
from leadtime.sources.scratch import materialize_if_large
from leadtime.sources.stored import write_and_count, write_table
from leadtime.sources.tables import DataFolder

log = logging.getLogger(__name__)

OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")


def estimate_open_orders(spark: SparkSession, config: Config) -> DataFrame:
    """Overwrite ``open_order_estimates``, flagging open orders that are likely to miss their promised date.

    Orders with no scorable item (one with a known seller, customer and location) are kept with null estimates and
    also written to ``unscored_orders``.
    """
    model = production_model(spark, config)
    data = config.data(spark)
    orders = with_delivery_days(
        data.table("shop_orders").filter(col("order_status").isin(*OPEN_STATUSES)),
        PROMISED,
    )
    scored_orders = _join_slowest_item_prediction(
        orders.filter(isnotnull("purchase_dt") & isnull(DELIVERED)), model, data
    )
    expected_date = _arrival_date(col("prediction"))
    date_cols = alias_columns(
        expected_date=expected_date,
        promised_date=to_date(PROMISED),
        at_risk=expected_date > to_date(PROMISED),
    )
    estimates = scored_orders.select(
        "order_id", "scored_items", *model.spec.columns, "prediction", *date_cols
    )
    estimates = write_table(estimates, config.path("open_order_estimates"))
    unscored_count = write_and_count(
        estimates.filter("scored_items = 0").select("order_id"),
        config.path("unscored_orders"),
    )
    log.log(
        logging.WARNING if unscored_count else logging.INFO,
        "%d open orders could not be scored",
        unscored_count,
    )
    return estimates


def compare_with_promises(spark: SparkSession, config: Config) -> DataFrame:
    """Overwrite ``arrival_dates`` for delivered orders purchased after the training period, and return monthly metrics.

    The slowest deliveries are not trimmed. Errors are in calendar days, and positive if the order arrived late.
    """
    model = production_model(spark, config)
    data = config.data(spark)
    orders = delivered_orders(data.table("shop_orders"), PROMISED).dropna(
        subset=[PROMISED]
    )
    scored_orders = _join_slowest_item_prediction(
        orders.filter(col("purchase_dt") > config.train.end), model, data
    )
    forecasts = {
        "promised_date": to_date(PROMISED),
        "model_date": _arrival_date(col("prediction")),
        "baseline_date": _arrival_date(lit(model.encoder.prior)),
    }
    arrivals = scored_orders.filter("scored_items > 0")
    arrivals = arrivals.select(
        "order_id",
        "purchase_dt",
        *alias_columns(**forecasts, actual_date=to_date(DELIVERED)),
    )
    arrivals = write_table(arrivals, config.path("arrival_dates"))

    promise_error, model_error, baseline_error = (
        datediff("actual_date", name).cast("double") for name in forecasts
    )
    errors = {
        "promise": promise_error,
        "model": model_error,
        "baseline": baseline_error,
    }
    return arrivals.groupBy(trunc("purchase_dt", "month").alias("month_start")).agg(
        count("*").alias("order_count"),
        *alias_columns(
            promise_late_count=count_if(promise_error > 0),
            model_late_count=count_if(model_error > 0),
        ),
        *(
            sqrt(avg(error * error)).alias(f"{name}_rmse")
            for name, error in errors.items()
        ),
        count_if(F.abs(model_error) < F.abs(promise_error)).alias("model_closer_count"),
    )


def score_open_orders(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Train and save the model, then estimate the arrival date of every open order."""
    return estimate_open_orders(spark, prepare_model_config(spark, source))


def model_vs_promise(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Train and save the model, then compare the accuracy of its predicted dates and the promised dates by month."""
    return compare_with_promises(spark, prepare_model_config(spark, source))


def _join_slowest_item_prediction(
    orders: DataFrame, model: DeliveryModel, data: DataFolder
) -> DataFrame:
    """Add ``scored_items``, and the features and prediction of the item with the longest predicted delivery time."""
    orders = materialize_if_large(
        orders.select("order_id", "customer_id", "purchase_dt", PROMISED, DELIVERED)
    )
    items = data.columns("order_items", "order_id", "seller_id")
    features = build_item_features(
        orders, items, data, centroids(data.table("geolocation"))
    )
    item_predictions = model.predict(
        materialize_if_large(features.select("order_id", *model.spec.columns))
    )
    slowest_item = F.max(struct("prediction", *model.spec.columns))
    order_predictions = item_predictions.groupBy("order_id").agg(
        *alias_columns(scored_items=count("*"), slowest=slowest_item)
    )
    return fill_missing_keys(
        orders,
        order_predictions.select("order_id", "scored_items", "slowest.*"),
        ["scored_items"],
    )


def _arrival_date(days: Column) -> Column:
    return date_add("purchase_dt", round_days(days).cast("int"))
