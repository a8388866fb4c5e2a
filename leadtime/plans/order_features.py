"""Candidate features for a richer model: order contents and historical seller performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from leadtime.config import Config, ConfigSource, get_data_folder
from leadtime.functions.aggregates import total
from leadtime.functions.columns import alias_columns
from leadtime.functions.geo import haversine_km
from leadtime.functions.numbers import finite
from leadtime.operators.frames import fill_missing_keys, explode_rows
from leadtime.operators.joins import lookup_join
from leadtime.operators.locations import centroids, rename_locations_for_role
from leadtime.operators.orders import (
    DELIVERY_DAYS_COLUMN,
    DELIVERED,
    PROMISED,
    PURCHASED,
    days_late,
    with_delivery_days,
)
from leadtime.operators.running import with_running_aggregates
from leadtime.sources.scratch import materialize_if_large
from leadtime.sources.stored import write_table

PRODUCT_DIMENSION_COLUMNS = (
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def write_order_baskets(spark: SparkSession, config: Config) -> DataFrame:
    """Overwrite ``order_baskets`` with each order's item and seller counts, totals and maximum seller distance.

    Totals ignore non-finite values and are null if there are no finite values.
    """
    data = config.data(spark)
    locations = materialize_if_large(
        centroids(data.table("geolocation")).drop("point_count").dropna()
    )

    def load_with_coordinates(table: str, role: str) -> DataFrame:
        id_col = f"{role}_id"
        zip_col = f"{role}_zip_code_prefix"
        return lookup_join(
            data.columns(table, id_col, zip_col),
            rename_locations_for_role(locations, role),
            zip_col,
        ).drop(zip_col)

    length, height, width = map(finite, PRODUCT_DIMENSION_COLUMNS)
    amounts = {
        "total_price": finite("price"),
        "total_freight": finite("freight_value"),
        "total_weight_g": finite("product_weight_g"),
        "total_volume_cm3": length * height * width,
    }
    items = data.table("order_items")
    raw_orders = data.table("shop_orders")
    products = data.columns(
        "products", "product_id", "product_weight_g", *PRODUCT_DIMENSION_COLUMNS
    )
    order_sellers = lookup_join(items, products, "product_id", "left").groupBy(
        "order_id", "seller_id"
    )
    order_sellers = order_sellers.agg(
        count("*").alias("items"),
        *(F.sum(value).alias(name) for name, value in amounts.items()),
    )
    order_sellers = lookup_join(
        order_sellers,
        load_with_coordinates("sellers", "seller"),
        "seller_id",
        "left",
        keys_from=items,
    )

    orders = with_delivery_days(raw_orders).select(
        "order_id", "customer_id", DELIVERY_DAYS_COLUMN
    )
    orders = lookup_join(
        orders,
        load_with_coordinates("shop_customers", "customer"),
        "customer_id",
        "left",
        keys_from=raw_orders,
    )
    orders = materialize_if_large(orders.drop("customer_id"))
    distance = haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    baskets = (
        lookup_join(order_sellers, orders, "order_id", keys_from=items)
        .groupBy("order_id")
        .agg(
            *alias_columns(
                item_count=F.sum("items"),
                seller_count=count("*"),
                max_distance_km=F.max(distance),
            ),
            *(F.sum(name).alias(name) for name in amounts),
        )
    )
    payment_totals = (
        data.table("order_payments")
        .groupBy("order_id")
        .agg(F.sum(finite("payment_value")).alias("total_paid"))
    )
    count_cols = ["item_count", "seller_count"]
    features = fill_missing_keys(
        fill_missing_keys(orders, baskets, count_cols), payment_totals
    )
    features = features.select(
        "order_id",
        DELIVERY_DAYS_COLUMN,
        *count_cols,
        *amounts,
        "total_paid",
        "max_distance_km",
    )
    return write_table(features, config.path("order_baskets"))


def order_basket_features(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute each order's total price, freight, weight, volume and payment, and its maximum seller distance."""
    return write_order_baskets(spark, Config.one_off(spark, source))


def seller_history_features(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute point-in-time seller backlog and delivery performance for each order and seller.

    Only events strictly before the purchase are used, to prevent data leakage. Running totals over each seller's
    purchase and delivery events avoid a self-join of every order with all earlier ones. An order whose delivery
    timestamp precedes its purchase never counts as delivered.
    """
    data = get_data_folder(spark, source)
    orders = with_delivery_days(data.table("shop_orders"), PROMISED).dropna(
        subset=[PURCHASED]
    )
    timestamp_cols = alias_columns(
        purchased_at=col(PURCHASED),
        arrived_at=when(col(DELIVERY_DAYS_COLUMN) >= 0, col(DELIVERED)),
    )
    orders = orders.select(
        "order_id",
        *timestamp_cols,
        DELIVERY_DAYS_COLUMN,
        (days_late() > 0).alias("is_late"),
    )
    items = data.table("order_items").select("order_id", "seller_id")
    sales = materialize_if_large(
        lookup_join(items.distinct(), orders, "order_id", keys_from=items)
    )

    purchase_event = {"time": col("purchased_at"), "is_arrival": lit(False)}
    delivery_event = {"time": col("arrived_at"), "is_arrival": lit(True)}
    events = sales.select(
        "seller_id",
        DELIVERY_DAYS_COLUMN,
        "is_late",
        explode_rows(purchase_event, delivery_event),
    ).dropna(subset=["time"])
    is_delivery = col("is_arrival")
    aggregates = {
        "bought": count_if(~is_delivery),
        "delivered": count_if(is_delivery),
        "late": count_if(is_delivery & col("is_late")),
        "days": total(when(is_delivery, col(DELIVERY_DAYS_COLUMN))),
    }
    event_totals = events.groupBy("seller_id", "time").agg(*alias_columns(**aggregates))
    history = (
        with_running_aggregates(
            event_totals, ["seller_id"], ["time"], sums=list(aggregates)
        )
        .filter("bought > 0")
        .selectExpr(
            "seller_id",
            "time AS purchased_at",
            "delivered_before AS delivered_orders",
            "bought_before - delivered_before AS pending_orders",
            "late_before AS late_orders",
            "try_divide(days_before, delivered_before) AS mean_days",
        )
    )
    return lookup_join(sales, history, ["seller_id", "purchased_at"]).select(
        "order_id", *history.columns
    )
