"""Reports on the factors behind slow or late deliveries.

Every report starts from the orders that are marked as delivered and have non-null delivery days, outliers included. An
order is late if it arrived on a later calendar date than the estimated delivery date given to the customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    row_number,
    sqrt,
    struct,
    trunc,
    try_divide,
)
from pyspark.sql.types import NumericType

from leadtime.config import ConfigSource, get_data_folder
from leadtime.functions.aggregates import correlation, pair_count, weighted_mean
from leadtime.functions.columns import alias_columns
from leadtime.functions.geo import haversine_km
from leadtime.functions.numbers import finite
from leadtime.functions.times import elapsed_hours, parse_timestamp, weekday_name
from leadtime.operators.frames import (
    fill_missing_keys,
    first_per_key,
    labels,
    select_by_type,
    explode_rows,
)
from leadtime.operators.joins import HotKeys, lookup_join
from leadtime.operators.locations import centroids, rename_locations_for_role
from leadtime.operators.orders import (
    APPROVED,
    DELIVERY_DAYS_COLUMN,
    DELIVERED,
    HANDED_OVER,
    PROMISED,
    PURCHASED,
    days_late,
    delivered_orders,
)
from leadtime.operators.quantiles import (
    day_counts,
    quantile,
    quantiles_by_key,
    with_cumulative_counts,
)
from leadtime.operators.reviews import get_latest_review_scores
from leadtime.plans.preparation import SELLER_ZIP, build_item_features
from leadtime.sources.scratch import materialize_if_large
from leadtime.sources.tables import DataFolder

DELIVERY_STAGES = {
    "approval": (PURCHASED, APPROVED),
    "handover": (APPROVED, HANDED_OVER),
    "transit": (HANDED_OVER, DELIVERED),
}


def estimate_accuracy(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Measure the error of estimated delivery dates by purchase month. A positive error means a late delivery."""
    orders = _load_delivered_orders(get_data_folder(spark, source), PROMISED).dropna(
        subset=[PROMISED]
    )
    error_days = days_late().cast("double")
    return orders.groupBy(trunc("purchase_dt", "month").alias("month_start")).agg(
        *alias_columns(
            order_count=count("*"),
            late_count=count_if(error_days > 0),
            mean_days=avg(DELIVERY_DAYS_COLUMN),
        ),
        *alias_columns(
            mean_miss_days=avg(error_days), rmse_days=sqrt(avg(error_days * error_days))
        ),
    )


def stage_durations(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Summarize the hours spent on payment approval, handover and transit, and correlate each with delivery days."""
    stages = (
        {"stage": lit(name), "hours": elapsed_hours(*bounds)}
        for name, bounds in DELIVERY_STAGES.items()
    )
    orders = _load_delivered_orders(
        get_data_folder(spark, source), APPROVED, HANDED_OVER
    )
    durations = materialize_if_large(
        orders.select(DELIVERY_DAYS_COLUMN, explode_rows(*stages)).dropna(
            subset=["hours"]
        )
    )
    stats = durations.groupBy("stage").agg(
        *alias_columns(
            order_count=count("*"), negative_count=count_if(col("hours") < 0)
        ),
        *alias_columns(
            mean_hours=avg("hours"),
            correlation=correlation("hours", DELIVERY_DAYS_COLUMN),
        ),
    )
    quantiles = quantiles_by_key(
        durations, ["stage"], "hours", {"median_hours": 0.5, "p95_hours": 0.95}
    )
    count_columns = ["order_count", "negative_count"]
    report = fill_missing_keys(
        labels(spark, "stage", DELIVERY_STAGES),
        stats.join(quantiles, "stage"),
        count_columns,
    )
    return report.select(
        "stage",
        *count_columns,
        "mean_hours",
        "median_hours",
        "p95_hours",
        "correlation",
    )


def delivery_by_state(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Aggregate delivery days and late orders by seller state and customer state, counting an order once per route."""
    data = get_data_folder(spark, source)
    sellers = data.table("sellers").select("seller_id", "seller_state")
    customers = data.table("shop_customers").select("customer_id", "customer_state")
    items = data.table("order_items").select("order_id", "seller_id")
    origins = (
        lookup_join(items, sellers, "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    orders = _load_orders_with_late_flag(data, "customer_id")
    orders = lookup_join(
        orders, customers, "customer_id", keys_from=data.table("shop_orders")
    )
    routes = origins.join(orders, "order_id")
    return _aggregate_delivery_stats(
        routes, ["seller_state", "customer_state"], median_days=0.5, p95_days=0.95
    )


def delivery_by_weekday(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Aggregate delivery days and late orders by purchase weekday, since orders may wait over a weekend."""
    weekday_column = "purchase_weekday_name"
    orders = _load_orders_with_late_flag(
        get_data_folder(spark, source), "purchase_dt"
    ).withColumn(weekday_column, weekday_name("purchase_dt"))
    return _aggregate_delivery_stats(
        orders, [weekday_column], median_days=0.5, p95_days=0.95
    )


def delivery_by_distance(
    spark: SparkSession, source: ConfigSource, band_km: int = 250
) -> DataFrame:
    """Aggregate item counts, delivery days and freight by distance band between the seller and customer ZIPs."""
    data = get_data_folder(spark, source)
    locations = materialize_if_large(
        centroids(data.table("geolocation")).drop("point_count").dropna()
    )
    orders = _load_delivered_orders(data).select(
        "order_id", "customer_id", DELIVERY_DAYS_COLUMN
    )
    items = data.table("order_items").select("order_id", "seller_id", "freight_value")
    routes = lookup_join(
        build_item_features(orders, items, data, locations),
        rename_locations_for_role(locations, "seller"),
        SELLER_ZIP,
    )
    distance = haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    return routes.groupBy(
        (floor(distance / band_km) * band_km).cast("int").alias("band_start_km")
    ).agg(
        *alias_columns(
            item_count=count("*"),
            mean_days=avg(DELIVERY_DAYS_COLUMN),
            mean_freight=avg(finite("freight_value")),
        )
    )


def delivery_by_category(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Aggregate items, late items, delivery days and weight by product category, using its English name if any."""
    data = get_data_folder(spark, source)
    category_column = "product_category_name"
    weight = finite("product_weight_g")
    category_totals = (
        _join_items_and_products(
            data,
            _load_orders_with_late_flag(data),
            [category_column, "product_weight_g"],
        )
        .groupBy(category_column)
        .agg(
            *alias_columns(
                items=count("*"),
                late=count_if("is_late"),
                days=F.sum(DELIVERY_DAYS_COLUMN),
            ),
            *alias_columns(weighed=count(weight), grams=F.sum(weight)),
        )
    )
    translated = category_totals.join(
        data.table("category_translation"), category_column, "left"
    )
    return translated.groupBy(
        coalesce("product_category_name_english", category_column).alias("category")
    ).agg(
        *alias_columns(
            item_count=F.sum("items"),
            late_count=F.sum("late"),
            mean_days=F.sum("days") / F.sum("items"),
        ),
        try_divide(F.sum("grams"), F.sum("weighed")).alias("mean_weight_g"),
    )


def delivery_by_payment(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Aggregate delivery days and approval hours by the type and installment count of each order's first payment."""
    data = get_data_folder(spark, source)
    payments = first_per_key(
        data.table("order_payments").drop("payment_value"),
        ["order_id"],
        "payment_sequential",
    )
    orders = _load_delivered_orders(data, APPROVED).select(
        "order_id",
        DELIVERY_DAYS_COLUMN,
        elapsed_hours(PURCHASED, APPROVED).alias("approval"),
    )
    return (
        orders.join(payments, "order_id")
        .groupBy("payment_type", "payment_installments")
        .agg(
            *alias_columns(
                order_count=count("*"),
                mean_days=avg(DELIVERY_DAYS_COLUMN),
                mean_approval_hours=avg("approval"),
            )
        )
    )


def delivery_by_review_score(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Aggregate delivery days and late orders by the score of each order's most recently answered review."""
    data = get_data_folder(spark, source)
    scores = get_latest_review_scores(data.table("order_reviews"))
    return _aggregate_delivery_stats(
        _load_orders_with_late_flag(data).join(scores, "order_id"),
        ["review_score"],
        median_days=0.5,
    )


def delivery_by_repeat_customer(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compare the delivery days of customers' first orders with those of their repeat orders.

    Each customer's orders are pre-aggregated into a histogram of whole days, so the window partition used to find the
    first order stays small even for a skewed account with a large share of all orders.
    """
    data = get_data_folder(spark, source)
    customer_key = "customer_unique_id"
    customers = data.table("shop_customers").select("customer_id", customer_key)
    orders = _load_delivered_orders(data).select(
        "customer_id", "order_id", PURCHASED, DELIVERY_DAYS_COLUMN
    )
    orders = lookup_join(
        orders, customers, "customer_id", keys_from=data.table("shop_orders")
    )
    customer_histograms = day_counts(
        orders,
        [customer_key],
        DELIVERY_DAYS_COLUMN,
        F.min(struct(PURCHASED, "order_id")).alias("earliest"),
    )

    customer_window = Window.partitionBy(customer_key).orderBy("earliest")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_first_order = col("first")
    is_repeat_customer = col("returned")
    flags = {
        "first": row_number().over(customer_window) == 1,
        "returned": F.sum("n").over(unbounded_window) > 1,
    }
    counts_by_kind = customer_histograms.withColumns(
        {name: flag.cast("long") for name, flag in flags.items()}
    ).select(
        DELIVERY_DAYS_COLUMN,
        explode_rows(
            {
                "order_kind": lit("first"),
                "orders": has_first_order,
                "persons": has_first_order,
            },
            {
                "order_kind": lit("repeat"),
                "orders": col("n") - has_first_order,
                "persons": has_first_order * is_repeat_customer,
            },
        ),
    )
    histogram = counts_by_kind.groupBy("order_kind", DELIVERY_DAYS_COLUMN).agg(
        *alias_columns(n=F.sum("orders"), persons=F.sum("persons"))
    )
    report = (
        with_cumulative_counts(histogram, ["order_kind"], DELIVERY_DAYS_COLUMN)
        .groupBy("order_kind")
        .agg(
            *alias_columns(order_count=F.sum("n"), person_count=F.sum("persons")),
            *alias_columns(
                mean_days=weighted_mean(DELIVERY_DAYS_COLUMN, "n"),
                median_days=quantile(DELIVERY_DAYS_COLUMN, 0.5),
            ),
        )
    )
    return report.filter(col("order_count") > 0)


def seller_lateness(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Count each seller's late orders and missed shipping deadlines.

    A deadline is missed if the order reached the carrier after the earliest shipping limit of the seller's items in it.
    """
    data = get_data_folder(spark, source)
    items = data.table("order_items")
    deadlines = items.groupBy("order_id", "seller_id").agg(
        F.min(parse_timestamp("shipping_limit_date")).alias("deadline")
    )
    orders = _load_delivered_orders(data, PROMISED, HANDED_OVER).select(
        "order_id", DELIVERY_DAYS_COLUMN, HANDED_OVER, _is_late()
    )
    missed_deadline = col(HANDED_OVER) > col("deadline")
    is_late = col("is_late")
    return (
        lookup_join(deadlines, orders, "order_id", keys_from=items)
        .groupBy("seller_id")
        .agg(
            *alias_columns(
                order_count=count("*"),
                late_count=count_if(is_late),
                missed_limit_count=count_if(missed_deadline),
            ),
            *alias_columns(
                missed_and_late_count=count_if(missed_deadline & is_late),
                mean_days=avg(DELIVERY_DAYS_COLUMN),
            ),
        )
    )


def target_correlations(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the item-level correlation of price, freight and each numeric product column with delivery days."""
    data = get_data_folder(spark, source)
    numeric_columns = select_by_type(data.table("products"), NumericType).columns
    items = _join_items_and_products(
        data,
        _load_delivered_orders(data).select("order_id", DELIVERY_DAYS_COLUMN),
        numeric_columns,
    )
    features = ["price", "freight_value", *numeric_columns]
    correlations = (
        items.unpivot(DELIVERY_DAYS_COLUMN, features, "feature", "value")
        .groupBy("feature")
        .agg(
            *alias_columns(
                pair_count=pair_count("value", DELIVERY_DAYS_COLUMN),
                correlation=correlation("value", DELIVERY_DAYS_COLUMN),
            )
        )
    )
    return fill_missing_keys(
        labels(spark, "feature", features), correlations, ["pair_count"]
    )


def _load_delivered_orders(
    data: DataFolder, *extra_timestamp_columns: str
) -> DataFrame:
    return delivered_orders(data.table("shop_orders"), *extra_timestamp_columns)


def _is_late() -> Column:
    return (days_late() > 0).alias("is_late")


def _load_orders_with_late_flag(data: DataFolder, *columns: str) -> DataFrame:
    return _load_delivered_orders(data, PROMISED).select(
        "order_id", *columns, DELIVERY_DAYS_COLUMN, _is_late()
    )


def _join_items_and_products(
    data: DataFolder, orders: DataFrame, product_columns: Sequence[str]
) -> DataFrame:
    """Join the orders to their items and add ``product_columns``, which are null for unmatched products."""
    items = data.table("order_items")
    products = data.table("products").select("product_id", *product_columns)
    hot_keys = HotKeys(items, "order_id", "product_id")
    order_items = lookup_join(items, orders, "order_id", keys_from=hot_keys)
    return lookup_join(order_items, products, "product_id", "left", keys_from=hot_keys)


def _aggregate_delivery_stats(
    orders: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Compute each group's order count, late count, and mean and quantiles of delivery days from its histogram."""
    histogram = with_cumulative_counts(
        day_counts(
            orders, keys, DELIVERY_DAYS_COLUMN, count_if("is_late").alias("late")
        ),
        keys,
        DELIVERY_DAYS_COLUMN,
    )
    return histogram.groupBy(*keys).agg(
        *alias_columns(
            order_count=F.sum("n"),
            late_count=F.sum("late"),
            mean_days=weighted_mean(DELIVERY_DAYS_COLUMN, "n"),
        ),
        *(
            quantile(DELIVERY_DAYS_COLUMN, probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )
