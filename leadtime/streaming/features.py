"""Incrementally maintain the feature table from a stream of orders instead of rebuilding it.

The slow-order threshold is a quantile of all orders so far, so it changes as orders arrive. Three tables keep updates
cheap: ``day_counts`` is the histogram used to compute the threshold, ``candidates`` holds the feature rows of all
orders, sorted by delivery days, and ``features`` holds those within the threshold, partitioned by delivery days. A
threshold change rewrites only the partitions between the old and new values.

ZIP centroids also change, so rows are stored with the customer's ZIP and joined to ``zip_locations`` at read time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadtime.config import Config, ConfigSource
from leadtime.operators.joins import lookup_join, prefilter_for_join
from leadtime.operators.locations import centroids, rename_locations_for_role
from leadtime.operators.orders import DELIVERY_DAYS_COLUMN, filter_by_purchase_period
from leadtime.operators.quantiles import day_counts, quantile, with_cumulative_counts
from leadtime.plans.preparation import CUSTOMER_ZIP, SELLER_ZIP
from leadtime.sources.files import join_path, exists, write_text
from leadtime.sources.schemas import (
    DATE,
    DOUBLE,
    FEATURES_SCHEMA,
    INT,
    LONG,
    TEXT,
    build_schema,
)
from leadtime.sources.scratch import materialize
from leadtime.sources.stored import (
    create_empty_df,
    read_or_empty,
    read_table,
    overwrite_partitions,
    write_and_count,
    write_partition,
    write_partitioned,
    write_table,
)
from leadtime.sources.tables import DataFolder
from leadtime.streaming.runner import start_deduplicated

log = logging.getLogger(__name__)

ITEM = build_schema(
    order_id=TEXT, order_item_id=LONG, delivery_time=LONG, purchase_dt=DATE
)
WAITING = StructType([*ITEM, *build_schema(customer_id=TEXT, seller_id=TEXT)])
MATCHED = StructType(
    [*ITEM, *build_schema(seller_zip_code_prefix=LONG, customer_zip_code_prefix=LONG)]
)
CANDIDATES = StructType([*MATCHED, *build_schema(customer_id=TEXT, batch=INT)])
DAY_COUNTS = build_schema(delivery_time=LONG, n=LONG, batch=INT)
LOCATIONS = build_schema(
    customer_zip_code_prefix=LONG, customer_lat=DOUBLE, customer_lng=DOUBLE
)


def start_feature_refresh(
    orders: DataFrame, config: Config, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the table behind ``read_item_features``, with one row per order item seen so far.

    Each batch re-reads the other four source tables. Orders without items, and items with an unknown seller or
    customer, stay pending and are retried in every later batch. Items added to an earlier order are picked up by the
    next batch. Duplicate orders are ignored, as are items repeated in a new export.
    """
    spark = orders.sparkSession
    data = config.data(spark)
    counts_path, candidates_path, features_path = (
        join_path(folder, name) for name in ("day_counts", "candidates", "features")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_orders = materialize(batch_df)
        write_partition(
            day_counts(new_orders, [], DELIVERY_DAYS_COLUMN),
            counts_path,
            batch=batch_id,
        )
        previous_days, current_days, seen_days = _get_days_within_threshold(
            read_table(spark, counts_path, DAY_COUNTS), batch_id, config
        )
        _refresh_locations(data, join_path(folder, "zip_locations"))

        previous_pending_path, pending_path = _get_state_paths(
            folder, "waiting", batch_id
        )
        pending = read_or_empty(spark, previous_pending_path, WAITING)
        if (new_items := _read_new_items(data, folder, batch_id)) is not None:
            known_items = _read_prior_candidates(
                spark, candidates_path, batch_id
            ).unionByName(pending, allowMissingColumns=True)
            pending = pending.unionByName(
                _find_late_items(
                    new_items, known_items.filter("order_item_id IS NOT NULL")
                )
            )
        items = _join_items_and_zips(
            pending.unionByName(new_orders, allowMissingColumns=True), data
        )
        if pending_count := write_and_count(
            items.filter("NOT matched").select(*WAITING.names), pending_path
        ):
            log.warning(
                "%d orders or items wait for their items, seller or customer; see %s",
                pending_count,
                pending_path,
            )

        candidates = items.filter("matched").select(*MATCHED.names, "customer_id")
        candidates = write_partition(
            candidates.sortWithinPartitions(DELIVERY_DAYS_COLUMN),
            candidates_path,
            batch=batch_id,
        )
        new_features = candidates.filter(
            col(DELIVERY_DAYS_COLUMN).isin(current_days)
        ).withColumn("batch", lit(batch_id))
        if backfill_days := (current_days - previous_days) & seen_days:
            prior_candidates = _read_prior_candidates(spark, candidates_path, batch_id)
            new_features = new_features.unionByName(
                prior_candidates.filter(col(DELIVERY_DAYS_COLUMN).isin(backfill_days))
            )
        overwrite_partitions(
            new_features.drop("customer_id"),
            features_path,
            DELIVERY_DAYS_COLUMN,
            "batch",
        )
        for day in previous_days - current_days:
            write_partitioned(
                create_empty_df(spark, CANDIDATES),
                join_path(features_path, f"{DELIVERY_DAYS_COLUMN}={day}"),
                "batch",
            )

    period_orders = filter_by_purchase_period(orders, config.purchases).select(
        "order_id", "customer_id", DELIVERY_DAYS_COLUMN, "purchase_dt"
    )
    return start_deduplicated(period_orders, "order_id", process_batch, folder, every)


def read_item_features(spark: SparkSession, folder: str) -> DataFrame:
    items = read_or_empty(spark, join_path(folder, "features"), MATCHED)
    items_with_locations = lookup_join(
        items,
        read_or_empty(spark, join_path(folder, "zip_locations"), LOCATIONS),
        CUSTOMER_ZIP,
    )
    return items_with_locations.select(
        "order_id", "order_item_id", *FEATURES_SCHEMA.names
    )


def stream_feature_refresh(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Build the feature table from a stream of orders and return it with order and item IDs."""
    config = Config.one_off(spark, source)
    folder = config.path("streams", "features")
    start_feature_refresh(
        config.data(spark).stream("shop_orders"), config, folder
    ).awaitTermination()
    return read_item_features(spark, folder)


def _get_state_paths(folder: str, name: str, batch_id: int) -> list[str]:
    """Return a batch's input and output state paths. They alternate, so a replayed batch reads the same state."""
    return [
        join_path(folder, f"{name}-{state_batch_id % 2}")
        for state_batch_id in (batch_id - 1, batch_id)
    ]


def _read_prior_candidates(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    return read_table(spark, path, CANDIDATES).filter(col("batch") < batch_id)


def _read_new_items(data: DataFolder, folder: str, batch_id: int) -> DataFrame | None:
    """Read the item files that the previous batch did not list, plus any newer files.

    Return None for the first batch, or if there are no such files.
    """
    previous_listing_path, listing_path = _get_state_paths(
        folder, "item-files", batch_id
    )
    files = write_table(data.listing("order_items"), listing_path)
    new_files = files.exceptAll(
        read_or_empty(data.spark, previous_listing_path, files.schema)
    )
    if (
        not batch_id
        or (
            min_mtime := new_files.agg(F.min(unix_micros("modificationTime"))).first()[
                0
            ]
        )
        is None
    ):
        return None
    recent_items = data.table("order_items").filter(
        unix_micros("_metadata.file_modification_time") >= min_mtime
    )
    return materialize(recent_items.select("order_id", "order_item_id", "seller_id"))


def _find_late_items(new_items: DataFrame, known_items: DataFrame) -> DataFrame:
    """Return the ``new_items`` that are missing from ``known_items`` but whose order already appears there."""
    same_order_items = prefilter_for_join(
        new_items, known_items.select(*ITEM.names, "customer_id"), "order_id"
    )
    unseen_items = new_items.join(
        same_order_items, ["order_id", "order_item_id"], "anti"
    )
    return lookup_join(
        unseen_items,
        same_order_items.drop("order_item_id").distinct(),
        "order_id",
        keys_from=new_items,
    )


def _join_items_and_zips(pending: DataFrame, data: DataFolder) -> DataFrame:
    """Expand ``pending`` orders into items and join seller and customer ZIPs. ``matched`` flags fully joined rows."""

    def join_dimension(df: DataFrame, table: str, key: str, *columns: str) -> DataFrame:
        dimension_df = prefilter_for_join(
            df, data.table(table).select(key, *columns), key
        )
        return lookup_join(
            df, dimension_df.withColumn(f"in_{table}", lit(True)), key, "left"
        )

    orders = pending.filter("order_item_id IS NULL").drop("order_item_id", "seller_id")
    order_items = prefilter_for_join(
        orders,
        data.table("order_items").select("order_id", "order_item_id", "seller_id"),
        "order_id",
    )
    orders_without_items = orders.join(
        order_items.select("order_id").distinct(), "order_id", "anti"
    )
    items = lookup_join(order_items, orders, "order_id").unionByName(
        pending.filter("order_item_id IS NOT NULL")
    )
    items = materialize(
        items.unionByName(orders_without_items, allowMissingColumns=True)
    )
    items = materialize(join_dimension(items, "sellers", "seller_id", SELLER_ZIP))
    items = join_dimension(items, "shop_customers", "customer_id", CUSTOMER_ZIP)
    return materialize(
        items.withColumn(
            "matched", isnotnull("in_sellers") & isnotnull("in_shop_customers")
        )
    )


def _refresh_locations(data: DataFolder, path: str) -> None:
    """Recompute ZIP centroids only if a geolocation file has been added, changed or removed."""
    marker_path = join_path(path, f"_POINTS_{data.version('geolocation')}")
    if not exists(data.spark, marker_path):
        write_table(
            rename_locations_for_role(centroids(data.table("geolocation")), "customer"),
            path,
        )
        write_text(data.spark, marker_path)


def _get_days_within_threshold(
    counts: DataFrame, batch_id: int, config: Config
) -> tuple[set[int], set[int], set[int]]:
    """Return the delivery days within the threshold before and after this batch, and all days seen before it."""
    snapshots = when(col("batch") < batch_id, lit(["before", "after"])).otherwise(
        lit(["after"])
    )
    histograms = (
        counts.select(explode(snapshots).alias("moment"), DELIVERY_DAYS_COLUMN, "n")
        .groupBy("moment", DELIVERY_DAYS_COLUMN)
        .sum("n")
    )
    histograms = with_cumulative_counts(
        histograms.toDF("moment", DELIVERY_DAYS_COLUMN, "n"),
        ["moment"],
        DELIVERY_DAYS_COLUMN,
    )
    summary = (
        histograms.groupBy("moment")
        .agg(
            collect_set(DELIVERY_DAYS_COLUMN),
            quantile(DELIVERY_DAYS_COLUMN, config.kept_share),
        )
        .collect()
    )
    seen_days = {snapshot: set(days) for snapshot, days, _ in summary}
    included_days = {
        snapshot: {day for day in days if day <= threshold}
        for snapshot, days, threshold in summary
    }
    return (
        included_days.get("before", set()),
        included_days.get("after", set()),
        seen_days.get("before", set()),
    )
