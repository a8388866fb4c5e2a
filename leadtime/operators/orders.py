"""Parse raw orders and derive their delivery time in days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from leadtime.config import TRIM_QUANTILE, DateRange
from leadtime.functions.times import (
    calendar_days_between,
    to_date,
    elapsed_days,
    is_malformed_timestamp,
    parse_timestamp,
)
from leadtime.operators.filters import filter_at_most
from leadtime.operators.frames import with_columns_evaluated_once
from leadtime.operators.quantiles import day_quantiles
from leadtime.sources.schemas import ORDER_TIMESTAMP_COLUMNS

PURCHASED, APPROVED, HANDED_OVER, DELIVERED, PROMISED = ORDER_TIMESTAMP_COLUMNS
DELIVERY_DAYS_COLUMN = "delivery_time"


def parse_timestamp_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the given string columns as timestamps. Malformed values become null."""
    return with_columns_evaluated_once(
        df, {name: parse_timestamp(name) for name in columns}
    )


def unreadable_times() -> Column:
    """Count the malformed timestamp fields in a raw order."""
    return sum(
        (is_malformed_timestamp(name).cast("int") for name in ORDER_TIMESTAMP_COLUMNS),
        lit(0),
    )


def with_delivery_days(orders: DataFrame, *extra_timestamp_cols: str) -> DataFrame:
    """Parse the purchase, delivery and any extra timestamps, and add ``purchase_dt`` and ``delivery_time``."""
    parsed = parse_timestamp_columns(
        orders, [PURCHASED, DELIVERED, *extra_timestamp_cols]
    )
    return parsed.withColumns(
        {
            "purchase_dt": to_date(PURCHASED),
            DELIVERY_DAYS_COLUMN: elapsed_days(PURCHASED, DELIVERED),
        }
    )


def filter_by_purchase_period(orders: DataFrame, period: DateRange) -> DataFrame:
    """Return orders with a known delivery time that were purchased within the period, excluding its end date."""
    # Valid timestamp strings sort chronologically, so filtering on the raw column allows predicate pushdown.
    raw_timestamp = col(PURCHASED)
    in_period = orders.filter(
        (raw_timestamp >= period.start.isoformat())
        & (raw_timestamp < period.end.isoformat())
    )
    return with_delivery_days(in_period).dropna(subset=[DELIVERY_DAYS_COLUMN])


def delivered_orders(orders: DataFrame, *extra_timestamp_cols: str) -> DataFrame:
    """Return orders with status ``delivered`` and a known delivery time."""
    delivered = orders.filter(col("order_status") == "delivered")
    return with_delivery_days(delivered, *extra_timestamp_cols).dropna(
        subset=[DELIVERY_DAYS_COLUMN]
    )


def trim_slowest_deliveries(
    orders: DataFrame,
    trim_quantile: float = TRIM_QUANTILE,
    threshold: float | None = None,
) -> DataFrame:
    """Keep orders delivered within ``threshold`` days, which defaults to the ``trim_quantile`` of their delivery times."""
    if threshold is None:
        return filter_at_most(
            orders,
            DELIVERY_DAYS_COLUMN,
            day_quantiles(
                orders, [], DELIVERY_DAYS_COLUMN, {"threshold": trim_quantile}
            ).scalar(),
        )
    return filter_at_most(orders, DELIVERY_DAYS_COLUMN, threshold)


def days_late() -> Column:
    """Return calendar days from promised to actual delivery: negative if early, null if there is no promised date."""
    return calendar_days_between(PROMISED, DELIVERED)
