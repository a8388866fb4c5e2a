"""Tests for order-level arrival dates, using a stub model that predicts the seller's ZIP prefix divided by 10."""

import math
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from leadtime.config import Config, FeatureSpec
from leadtime.operators.orders import DELIVERED, PROMISED, PURCHASED
from leadtime.plans import arrivals
from tests.support import assert_rows_equal, write_data_folder

# Order ID -> (status, purchase date, delivery date, promised date, seller ZIP prefix of each item).
ORDERS = {
    "risky": ("shipped", "06-01", None, "06-04", [25, 35]),
    "just in time": ("invoiced", "06-01", "02-30", "06-03", [25, 99]),
    "unpromised": ("created", "06-01", None, None, [25]),
    "unknown seller": ("approved", "06-01", None, "06-04", [99]),
    "canceled": ("canceled", "06-01", None, "06-04", [25]),
    "trained on": ("delivered", "04-30", "05-03", "05-04", [25]),
    "model closer": ("delivered", "05-01", "05-06", "05-09", [25, 35]),
    "equally close": ("delivered", "05-01", "05-21", "05-03", [25]),
}


@pytest.fixture
def config(tmp_path, monkeypatch):
    def predict(df):
        return df.withColumn("prediction", col("seller_zip_code_prefix") / 10)

    model = SimpleNamespace(
        spec=FeatureSpec(), predict=predict, encoder=SimpleNamespace(prior=6.5)
    )
    monkeypatch.setattr(arrivals, "production_model", lambda spark, config: model)
    data_dir = write_data_folder(
        tmp_path / "shop",
        shop_orders=[
            {"order_id": order_id, "customer_id": "c", "order_status": status}
            | {
                column: day and f"2017-{day} 12:00:00"
                for column, day in zip((PURCHASED, DELIVERED, PROMISED), days)
            }
            for order_id, (status, *days, _) in ORDERS.items()
        ],
        order_items=[
            {"order_id": order_id, "seller_id": str(zip_prefix)}
            for order_id in ORDERS
            for zip_prefix in ORDERS[order_id][-1]
        ],
        sellers=[
            {"seller_id": str(zip_prefix), "seller_zip_code_prefix": zip_prefix}
            for zip_prefix in (25, 35)
        ],
        shop_customers=[{"customer_id": "c", "customer_zip_code_prefix": 7}],
        geolocation=[{"geolocation_zip_code_prefix": 7, "geolocation_lat": 1.0}],
    )
    return Config(data_dir, str(tmp_path / "work"))


def test_open_order_estimate_uses_latest_item_arrival(spark, config):
    expected = [
        ("risky", 2, 35, 1.0, None, 3.5, date(2017, 6, 5), date(2017, 6, 4), True),
        (
            "just in time",
            1,
            25,
            1.0,
            None,
            2.5,
            date(2017, 6, 3),
            date(2017, 6, 3),
            False,
        ),
        ("unpromised", 1, 25, 1.0, None, 2.5, date(2017, 6, 3), None, None),
        ("unknown seller", 0, None, None, None, None, None, date(2017, 6, 4), None),
    ]
    for _ in range(2):
        assert_rows_equal(arrivals.estimate_open_orders(spark, config), expected)
    assert_rows_equal(
        spark.read.parquet(config.path("unscored_orders")), [("unknown seller",)]
    )


def test_compares_predicted_and_promised_dates_after_training_period(spark, config):
    rmse_values = (
        math.sqrt((first_error**2 + second_error**2) / 2)
        for first_error, second_error in ((-3, 18), (1, 18), (-1, 14))
    )
    assert_rows_equal(
        arrivals.compare_with_promises(spark, config),
        [(date(2017, 5, 1), 2, 1, 2, *rmse_values, 1)],
    )
