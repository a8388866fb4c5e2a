"""The exploration table, and the distributions and outlier rules behind its cleaning steps."""

from __future__ import annotations

from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from leadtime.config import ConfigSource, get_data_folder
from leadtime.functions.aggregates import total, weighted_mean
from leadtime.functions.times import weekday_name
from leadtime.operators.filters import filter_at_most, filter_at_most_or_null
from leadtime.operators.frames import explode_rows, union_all
from leadtime.operators.histograms import compute_histogram
from leadtime.operators.joins import lookup_join
from leadtime.operators.locations import first_point_per_zip
from leadtime.operators.orders import (
    DELIVERY_DAYS_COLUMN,
    PURCHASED,
    delivered_orders,
    with_delivery_days,
)
from leadtime.operators.outliers import (
    boxplot_summary,
    day_boxplot_summary,
    compute_converged_fences,
    trim_above_fence,
)
from leadtime.operators.profiles import fill_missing_measures, stack_measures
from leadtime.operators.quantiles import day_counts
from leadtime.plans.preparation import (
    CUSTOMER_ZIP,
    SELLER_ZIP,
    build_item_features,
    add_match_flags,
)
from leadtime.sources.scratch import materialize, materialize_if_large
from leadtime.sources.tables import DataFolder

# Deliveries above this threshold are treated as outliers throughout the exploration.
MAX_DELIVERY_DAYS = 28.5
FENCE_COLUMNS = (
    "value_count",
    "q1",
    "q3",
    "lower_fence",
    "upper_fence",
    "below_count",
    "above_count",
)
BOX_PLOT_COLUMNS = (
    "value_count",
    "q1",
    "median",
    "q3",
    "lower_whisker",
    "upper_whisker",
    "outlier_count",
)


def exploration_table(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return the first item of each order delivered within 28 days, with price, both ZIPs, coordinates and weekday.

    The coordinates are the first ones exported for the customer's ZIP, whereas the feature table uses the ZIP centroid.
    """
    data = get_data_folder(spark, source)
    orders = _load_trimmed_orders(data).select(
        "order_id", "customer_id", PURCHASED, DELIVERY_DAYS_COLUMN
    )
    items = _load_first_items(data).select("order_id", "seller_id", "price")
    return build_item_features(
        orders, items, data, first_point_per_zip(data.table("geolocation"))
    ).select(
        *orders.columns,
        "seller_id",
        "price",
        SELLER_ZIP,
        CUSTOMER_ZIP,
        "customer_lat",
        "customer_lng",
        weekday_name(PURCHASED).alias("purchase_weekday_name"),
    )


def exploration_funnel(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Report the row count and mean delivery days after each of the eight steps that build the exploration table.

    The steps are: all orders, no slow outliers, non-null delivery days, delivered, first items, matched seller, matched
    customer and matched location. Each order is weighted by its row count at each step, so all steps are aggregated in
    a single pass.
    """
    data = get_data_folder(spark, source)
    orders = add_match_flags(data.table("shop_orders"), _load_first_items(data), data)
    days = col(DELIVERY_DAYS_COLUMN)
    conditions = [
        lit(True),
        days.isNull() | (days <= MAX_DELIVERY_DAYS),
        days.isNotNull(),
    ]
    conditions += [
        col("order_status") == "delivered",
        col("items") > 0,
        col("sold_items") > 0,
    ]
    conditions += [col("has_customer"), col("has_location")]
    row_counts = [lit(1)] * 4 + [col("items")] + [col("sold_items")] * 3

    def build_step_metrics(step: int, weight: Column) -> dict[str, Column]:
        return {
            "step": lit(step),
            "row_count": total(weight),
            "missing_target": total(when(days.isNull(), weight)),
            "mean_days": weighted_mean(days, weight),
        }

    weights = (
        when(passes_filters, count)
        for passes_filters, count in zip(
            accumulate(conditions, and_), row_counts, strict=True
        )
    )
    return orders.select(
        explode_rows(
            *(
                build_step_metrics(step, weight)
                for step, weight in enumerate(weights, 1)
            )
        )
    )


def fence_trim(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Filter out orders whose delivery days exceed the global upper IQR fence. Undelivered orders are kept."""
    return trim_above_fence(
        _load_orders_with_delivery_days(get_data_folder(spark, source)).select(
            "order_id", DELIVERY_DAYS_COLUMN
        ),
        DELIVERY_DAYS_COLUMN,
    )


def iterated_fence_trim(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the upper IQR fence of delivery days per customer state, repeating the trim until no outliers remain."""
    data = get_data_folder(spark, source)
    customers = data.table("shop_customers").select("customer_id", "customer_state")
    orders = (
        _load_orders_with_delivery_days(data)
        .select("customer_id", DELIVERY_DAYS_COLUMN)
        .dropna(subset=[DELIVERY_DAYS_COLUMN])
    )
    orders = lookup_join(
        orders, customers, "customer_id", keys_from=data.table("shop_orders")
    )
    fences = compute_converged_fences(orders, ["customer_state"], DELIVERY_DAYS_COLUMN)
    return fences.withColumnsRenamed({"row_count": "order_count", "trims": "rounds"})


def iqr_outliers(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the IQR fences of delivery days, price and freight, and count the outliers beyond each fence."""
    data = get_data_folder(spark, source)
    items = data.table("order_items")
    measures = {
        DELIVERY_DAYS_COLUMN: materialize_if_large(
            _load_orders_with_delivery_days(data).select(DELIVERY_DAYS_COLUMN)
        ),
        "price": items,
        "freight_value": items,
    }
    stats = fill_missing_measures(
        measures, boxplot_summary(stack_measures(measures), ["measure"], "value")
    )
    return stats.select("measure", *FENCE_COLUMNS)


def histogram(spark: SparkSession, source: ConfigSource, bins: int = 80) -> DataFrame:
    """Compute histograms of all delivery days, all item positions, and the first-item prices of non-outlier orders."""
    return union_all(
        compute_histogram(df, name, bins).select(lit(name).alias("measure"), "*")
        for name, df in _load_plot_measures(get_data_folder(spark, source)).items()
    )


def box_stats(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute box plot statistics for the three measures used by ``histogram``."""
    measures = _load_plot_measures(get_data_folder(spark, source))
    stats = boxplot_summary(stack_measures(measures), ["measure"], "value")
    return fill_missing_measures(measures, stats).select("measure", *BOX_PLOT_COLUMNS)


def grouped_histogram(
    spark: SparkSession, source: ConfigSource, bins: int = 30
) -> DataFrame:
    """Compute a histogram of delivery days per order status with shared bin edges, excluding slow outliers."""
    counts = materialize(
        day_counts(
            _load_trimmed_orders_with_status(get_data_folder(spark, source)),
            ["order_status"],
            DELIVERY_DAYS_COLUMN,
        )
    )
    return compute_histogram(
        counts, DELIVERY_DAYS_COLUMN, bins, ["order_status"], weight="n"
    )


def grouped_box_stats(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute box plot statistics of delivery days per order status, excluding slow outliers."""
    stats = day_boxplot_summary(
        _load_trimmed_orders_with_status(get_data_folder(spark, source)),
        ["order_status"],
        DELIVERY_DAYS_COLUMN,
    )
    return stats.select("order_status", *BOX_PLOT_COLUMNS)


def _load_orders_with_delivery_days(data: DataFolder) -> DataFrame:
    return with_delivery_days(data.table("shop_orders"))


def _load_trimmed_orders(data: DataFolder) -> DataFrame:
    return filter_at_most(
        delivered_orders(data.table("shop_orders")),
        DELIVERY_DAYS_COLUMN,
        MAX_DELIVERY_DAYS,
    )


def _load_first_items(data: DataFolder) -> DataFrame:
    return filter_at_most_or_null(data.table("order_items"), "order_item_id", 1)


def _load_trimmed_orders_with_status(data: DataFolder) -> DataFrame:
    return filter_at_most(
        _load_orders_with_delivery_days(data), DELIVERY_DAYS_COLUMN, MAX_DELIVERY_DAYS
    ).dropna(subset=["order_status"])


def _load_plot_measures(data: DataFolder) -> dict[str, DataFrame]:
    """Return the source DataFrame of each plotted measure, keyed by column name.

    Each is scanned more than once, so the two that require parsing or a join are projected to a single column and
    materialized if large.
    """
    trimmed_order_ids = _load_trimmed_orders(data).select("order_id")
    prices = lookup_join(
        _load_first_items(data).select("order_id", "price"),
        trimmed_order_ids,
        "order_id",
        "semi",
    )
    return {
        DELIVERY_DAYS_COLUMN: materialize_if_large(
            _load_orders_with_delivery_days(data).select(DELIVERY_DAYS_COLUMN)
        ),
        "order_item_id": data.table("order_items"),
        "price": materialize_if_large(prices.select("price")),
    }
