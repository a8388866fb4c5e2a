"""Build the model's feature table and split it into training and validation sets.

The table has one row per order item: the seller's ZIP, the centroid of the customer's ZIP, the delivery time in days
and the purchase date. Items with the same order and seller produce identical rows, which are not deduplicated.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, percentile_approx, when

from leadtime.config import Config, ConfigSource, get_data_folder
from leadtime.functions.columns import alias_columns
from leadtime.operators.frames import fill_missing_keys, labels, union_all
from leadtime.operators.joins import HotKeys, lookup_join
from leadtime.operators.locations import ZIP, centroids, rename_locations_for_role
from leadtime.operators.orders import (
    DELIVERY_DAYS_COLUMN,
    DELIVERED,
    PURCHASED,
    filter_by_purchase_period,
    trim_slowest_deliveries,
    with_delivery_days,
)
from leadtime.operators.quantiles import SKETCH_ACCURACY, day_quantiles
from leadtime.operators.weeks import filter_to_period
from leadtime.plans.ingestion import quarantine_unreadable
from leadtime.session import run_concurrently
from leadtime.sources.files import is_complete, is_up_to_date
from leadtime.sources.schemas import FEATURES_SCHEMA
from leadtime.sources.scratch import materialize, materialize_if_large
from leadtime.sources.stored import read_table, write_table
from leadtime.sources.tables import DataFolder

log = logging.getLogger(__name__)

SOURCE_TABLES = (
    "shop_orders",
    "order_items",
    "sellers",
    "shop_customers",
    "geolocation",
)
SPLITS = ("train", "valid")
CUSTOMER_ZIP = "customer_zip_code_prefix"
SELLER_ZIP = "seller_zip_code_prefix"
OUTCOMES = (
    "no_purchase_time",
    "out_of_range",
    "no_delivery_time",
    "too_slow",
    "no_items",
    "no_seller",
    "no_customer",
    "no_location",
    "kept",
)


def build_item_features(
    orders: DataFrame, items: DataFrame, data: DataFolder, locations: DataFrame
) -> DataFrame:
    """Return one row per item of the given orders that has a matching seller, customer and customer ZIP location.

    Orders are joined to customers before the one-to-many join with items, and each join key is dropped after use.
    """
    customers = data.columns("shop_customers", "customer_id", CUSTOMER_ZIP)
    sellers = data.columns("sellers", "seller_id", SELLER_ZIP)
    locations = materialize_if_large(rename_locations_for_role(locations, "customer"))
    geocoded_orders = lookup_join(
        lookup_join(orders, customers, "customer_id"), locations, CUSTOMER_ZIP
    )
    hot_keys = HotKeys(items, "order_id", "seller_id")
    return lookup_join(
        lookup_join(items, geocoded_orders, "order_id", keys_from=hot_keys),
        sellers,
        "seller_id",
        keys_from=hot_keys,
    )


def add_match_flags(
    raw_orders: DataFrame, items: DataFrame, data: DataFolder
) -> DataFrame:
    """Return every order with its delivery days and match indicators for the joins in ``build_item_features``.

    ``items`` counts the order's items and ``sold_items`` counts those with a matching seller. These columns,
    ``has_customer`` and ``has_location`` are null when the corresponding join has no match.
    """
    match_flag = lit(True)
    sellers = data.table("sellers").select("seller_id", match_flag.alias("has_seller"))
    items = lookup_join(
        items.select("order_id", "seller_id"), sellers, "seller_id", "left"
    )
    item_counts = items.groupBy("order_id").agg(
        *alias_columns(items=count("*"), sold_items=count("has_seller"))
    )
    known_zips = (
        data.table("geolocation")
        .select(col(ZIP).alias(CUSTOMER_ZIP), match_flag.alias("has_location"))
        .distinct()
    )
    customers = data.columns("shop_customers", "customer_id", CUSTOMER_ZIP).withColumn(
        "has_customer", match_flag
    )
    customers = lookup_join(
        customers, materialize_if_large(known_zips), CUSTOMER_ZIP, "left"
    )
    orders = lookup_join(
        with_delivery_days(raw_orders),
        customers,
        "customer_id",
        "left",
        keys_from=raw_orders,
    )
    return orders.join(item_counts, "order_id", "left")


def feature_rows(
    spark: SparkSession, config: Config, orders: DataFrame | None = None
) -> DataFrame:
    """Build the feature rows without writing the table.

    The slowest orders are trimmed before any join, so each order counts once towards the threshold. Pass the raw
    ``orders`` if they are already loaded.
    """
    data = config.data(spark)
    if orders is None:
        orders = data.columns(
            "shop_orders", "order_id", "customer_id", PURCHASED, DELIVERED
        )
    trimmed_orders = trim_slowest_deliveries(
        materialize_if_large(_select_orders_in_period(orders, config)),
        config.kept_share,
    )
    items = data.columns("order_items", "order_id", "seller_id")
    return build_item_features(
        trimmed_orders, items, data, centroids(data.table("geolocation"))
    ).select(*FEATURES_SCHEMA.names)


def split_by_date(
    features: DataFrame, config: Config, open_ended: bool = False
) -> dict[str, DataFrame]:
    """Return the ``train`` and ``valid`` splits. An open-ended split trains on all dated rows, so the two overlap."""
    purchase_date = col("purchase_dt")
    if open_ended:
        return {
            "train": features.filter(purchase_date.isNotNull()),
            "valid": features.filter(purchase_date >= config.valid.start),
        }
    return {
        "train": filter_to_period(features, config.train),
        "valid": filter_to_period(features, config.valid),
    }


def union_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union all splits into one DataFrame, with the split name in a ``split`` column."""
    return union_all(
        df.select(lit(name).alias("split"), "*") for name, df in splits.items()
    )


def read_features(spark: SparkSession, config: Config, name: str) -> DataFrame:
    """Read a prepared table: ``merged``, ``train`` or ``valid``."""
    if not is_complete(spark, config.path(name)):
        raise FileNotFoundError(
            f"{config.path(name)} is missing or half-written; run the preparation first"
        )
    return read_table(spark, config.path(name), FEATURES_SCHEMA, config.table_format)


def read_splits(spark: SparkSession, config: Config) -> dict[str, DataFrame]:
    return {name: read_features(spark, config, name) for name in SPLITS}


def write_merged(spark: SparkSession, config: Config, reuse: bool = False) -> bool:
    """Overwrite the ``merged`` feature table unless ``reuse`` is set and it is complete. Return True if written."""
    if reuse and is_complete(spark, config.path("merged")):
        log.info("reusing %s", config.path("merged"))
        return False
    orders = config.data(spark).columns("shop_orders", "*")
    write_tasks = (
        lambda: quarantine_unreadable(orders, config.path("unreadable_orders")),
        lambda: write_table(
            feature_rows(spark, config, orders),
            config.path("merged"),
            config.table_format,
        ),
    )
    run_concurrently(spark, lambda task: task(), write_tasks)
    return True


def write_splits(spark: SparkSession, config: Config, open_ended: bool = False) -> None:
    """Split the stored ``merged`` table and overwrite the ``train`` and ``valid`` tables."""
    splits = split_by_date(read_features(spark, config, "merged"), config, open_ended)
    run_concurrently(
        spark,
        lambda name: write_table(splits[name], config.path(name), config.table_format),
        splits,
    )


def prepare(
    spark: SparkSession, config: Config, reuse: bool = False, open_ended: bool = False
) -> dict[str, DataFrame]:
    """Write the ``merged``, ``train`` and ``valid`` tables, and return the last two.

    By default all three are overwritten, which suits scheduled runs. With ``reuse`` the run resumes instead: a
    complete merged table is reused, and the splits are reused only if both are complete and up to date with it.
    """
    rebuilt = write_merged(spark, config, reuse)
    if rebuilt or not all(
        is_up_to_date(spark, config.path(name), config.path("merged"))
        for name in SPLITS
    ):
        write_splits(spark, config, open_ended)
    return read_splits(spark, config)


def classify_order_outcomes(spark: SparkSession, config: Config) -> DataFrame:
    """Return each order's ``outcome`` (the first rule that excludes it, or ``kept``) and ``feature_rows`` count."""
    data = config.data(spark)
    raw_orders = data.columns(
        "shop_orders", "order_id", "customer_id", PURCHASED, DELIVERED
    )
    threshold = day_quantiles(
        _select_orders_in_period(raw_orders, config),
        [],
        DELIVERY_DAYS_COLUMN,
        {"threshold": config.kept_share},
    ).scalar()
    orders = add_match_flags(
        raw_orders, data.columns("order_items", "order_id", "seller_id"), data
    )
    purchase_date = col("purchase_dt")
    outcome = (
        when(purchase_date.isNull(), "no_purchase_time")
        .when(
            (purchase_date < config.purchases.start)
            | (purchase_date >= config.purchases.end),
            "out_of_range",
        )
        .when(isnull(DELIVERY_DAYS_COLUMN), "no_delivery_time")
        .when(col(DELIVERY_DAYS_COLUMN) > threshold, "too_slow")
        .when(isnull("sold_items"), "no_items")
        .when(col("sold_items") == 0, "no_seller")
        .when(isnull("has_customer"), "no_customer")
        .when(isnull("has_location"), "no_location")
        .otherwise("kept")
    )
    feature_row_count = when(col("outcome") == "kept", col("sold_items")).otherwise(0)
    return orders.withColumn("outcome", outcome).select(
        "order_id", "outcome", feature_row_count.alias("feature_rows")
    )


def feature_table(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Write and return each item's destination and delivery days, excluding the slowest 5% of orders."""
    config = Config.one_off(spark, source)
    write_merged(spark, config)
    return read_features(spark, config, "merged")


def train_valid_split(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Run a full rebuild and return the stored training and validation splits."""
    return union_splits(prepare(spark, Config.one_off(spark, source)))


def train_valid_split_open(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return the stored open-ended splits of a resumable run: training uses all rows and validation has no end date."""
    return union_splits(
        prepare(spark, Config.one_off(spark, source), reuse=True, open_ended=True)
    )


def account_for_orders(spark: SparkSession, config: Config) -> DataFrame:
    """Write the orders dropped during preparation to ``excluded_orders``, and return order counts by outcome."""
    outcomes = materialize(classify_order_outcomes(spark, config))
    write_table(
        outcomes.filter(col("outcome") != "kept").drop("feature_rows"),
        config.path("excluded_orders"),
    )
    counts = outcomes.groupBy("outcome").agg(
        *alias_columns(order_count=count("*"), feature_rows=F.sum("feature_rows"))
    )
    return fill_missing_keys(
        labels(spark, "outcome", OUTCOMES), counts, ["order_count", "feature_rows"]
    )


def feature_attrition(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Count the orders removed by each preparation rule, since the inner joins drop them silently."""
    return account_for_orders(spark, Config.one_off(spark, source))


def threshold_trim(
    spark: SparkSession, source: ConfigSource, threshold: float = 2
) -> DataFrame:
    """Return the orders delivered within ``threshold`` days, regardless of date or status."""
    orders = with_delivery_days(get_data_folder(spark, source).table("shop_orders"))
    return trim_slowest_deliveries(orders, threshold=threshold).select(
        "order_id", DELIVERY_DAYS_COLUMN
    )


def quantile_trim(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return the feature table's input: the period's orders at or below the exact 95th percentile of delivery days."""
    config = Config.of(source)
    orders = _select_orders_in_period(config.data(spark).table("shop_orders"), config)
    return trim_slowest_deliveries(orders, config.kept_share).select(
        "order_id", "purchase_dt", DELIVERY_DAYS_COLUMN
    )


def approx_quantile_trim(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Flag the slowest 5% of the period's orders using an approximate percentile threshold."""
    config = Config.of(source)
    orders = _select_orders_in_period(
        config.data(spark).table("shop_orders"), config
    ).select("order_id", DELIVERY_DAYS_COLUMN)
    threshold = orders.agg(
        percentile_approx(DELIVERY_DAYS_COLUMN, config.kept_share, SKETCH_ACCURACY)
    ).scalar()
    return orders.withColumn("threshold", threshold).withColumn(
        "kept", col(DELIVERY_DAYS_COLUMN) <= col("threshold")
    )


def _select_orders_in_period(raw_orders: DataFrame, config: Config) -> DataFrame:
    return filter_by_purchase_period(raw_orders, config.purchases).select(
        "order_id", "customer_id", DELIVERY_DAYS_COLUMN, "purchase_dt"
    )
