"""Data profiling and key audits for initial exploration of the shop export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, get, lit, percentile_approx

from leadtime.config import ConfigSource, get_data_folder
from leadtime.functions.columns import ColumnOrName, column, alias_columns
from leadtime.operators import profiles
from leadtime.operators.audits import KeyColumn, audit_foreign_keys, audit_duplicates
from leadtime.operators.frames import explode_rows
from leadtime.operators.locations import LAT, LNG, ROW, ZIP
from leadtime.operators.orders import (
    DELIVERY_DAYS_COLUMN,
    parse_timestamp_columns,
    with_delivery_days,
)
from leadtime.operators.quantiles import SKETCH_ACCURACY, quantiles_by_key
from leadtime.sources.schemas import ORDER_TIMESTAMP_COLUMNS
from leadtime.sources.scratch import materialize_if_large
from leadtime.sources.tables import DataFolder

FOREIGN_KEYS = {
    KeyColumn("shop_orders", "customer_id"): KeyColumn("shop_customers", "customer_id"),
    KeyColumn("order_items", "order_id"): KeyColumn("shop_orders", "order_id"),
    KeyColumn("order_payments", "order_id"): KeyColumn("shop_orders", "order_id"),
    KeyColumn("order_reviews", "order_id"): KeyColumn("shop_orders", "order_id"),
    KeyColumn("order_items", "seller_id"): KeyColumn("sellers", "seller_id"),
    KeyColumn("order_items", "product_id"): KeyColumn("products", "product_id"),
    KeyColumn("products", "product_category_name"): KeyColumn(
        "category_translation", "product_category_name"
    ),
    KeyColumn("shop_customers", "customer_zip_code_prefix"): KeyColumn(
        "geolocation", ZIP
    ),
    KeyColumn("sellers", "seller_zip_code_prefix"): KeyColumn("geolocation", ZIP),
}
DUPLICATE_AUDIT_KEYS = (
    KeyColumn("shop_orders", "customer_id"),
    KeyColumn("order_items", "order_id"),
    KeyColumn("shop_customers", "customer_unique_id"),
    KeyColumn("geolocation", ZIP),
    KeyColumn("order_payments", "order_id"),
    KeyColumn("order_reviews", "review_id"),
    KeyColumn("order_reviews", "order_id"),
)
CATEGORICAL_COLUMNS = (
    KeyColumn("shop_orders", "order_status"),
    KeyColumn("products", "product_category_name"),
    KeyColumn("sellers", "seller_state"),
    KeyColumn("order_payments", "payment_type"),
)


def table_preview(
    spark: SparkSession, source: ConfigSource, limit: int = 5
) -> DataFrame:
    """Return the first geolocation rows in export order, regardless of storage order."""
    return profiles.preview(
        get_data_folder(spark, source).table("geolocation"), [ROW], limit
    )


def table_info(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Count the rows, columns and missing values of each export table in one scan, shuffling only the counts."""
    return profiles.table_shapes(get_data_folder(spark, source).export_tables())


def column_profile(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return the data type and exact non-null, missing and distinct counts of every export column."""
    return profiles.exact_profile(get_data_folder(spark, source).export_tables())


def column_examples(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return the first three values of every export column, as examples to accompany its profile."""
    return profiles.preview_column_values(
        get_data_folder(spark, source).export_tables()
    )


def approx_column_profile(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return exact non-null and missing counts and an approximate distinct count for every export column."""
    return profiles.approx_profile(get_data_folder(spark, source).export_tables())


def numeric_summary(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the minimum, mean, exact median and maximum of the numeric export columns and of delivery days."""
    tables = get_data_folder(spark, source).export_tables()
    tables |= {
        "shop_orders": _compute_delivery_days(tables["shop_orders"]),
        "geolocation": tables["geolocation"].drop(ROW),
    }
    return profiles.numeric_profile(tables)


def timestamp_summary(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the count, range, quartiles and mean of the five order timestamps and the shipping deadline."""
    data = get_data_folder(spark, source)
    timestamp_columns = {
        "shop_orders": ORDER_TIMESTAMP_COLUMNS,
        "order_items": ["shipping_limit_date"],
    }
    parsed_tables = {
        table: parse_timestamp_columns(data.table(table).select(*names), names)
        for table, names in timestamp_columns.items()
    }
    return profiles.timestamp_profile(parsed_tables).drop("table_name")


def distinct_values(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return value counts for order status, product category, seller state and payment type."""
    data = get_data_folder(spark, source)
    return profiles.value_frequencies(
        {key.column: data.table(key.table) for key in CATEGORICAL_COLUMNS}
    )


def exact_quantiles(
    spark: SparkSession, source: ConfigSource, percentiles: Sequence[int] = (25, 75, 95)
) -> DataFrame:
    """Compute exact quantiles of delivery days, prices, payments and coordinates."""
    data = get_data_folder(spark, source)
    measures = {
        DELIVERY_DAYS_COLUMN: _compute_delivery_days(data.table("shop_orders")),
        **_load_numeric_measures(data),
    }
    probabilities = {f"p{percent}": percent / 100 for percent in percentiles}
    quantiles_df = quantiles_by_key(
        profiles.stack_measures(measures), ["measure"], "value", probabilities
    )
    return _unpivot_quantiles(
        profiles.fill_missing_measures(measures, quantiles_df),
        percentiles,
        list(probabilities),
        "quantile",
    )


def approx_quantiles(
    spark: SparkSession,
    source: ConfigSource,
    percentiles: Sequence[int] = (25, 50, 75, 95),
) -> DataFrame:
    """Estimate quantiles of prices, freight, payments and coordinates in one pass, with at most 0.01% rank error."""
    data = get_data_folder(spark, source)
    measures = {
        "freight_value": data.table("order_items"),
        **_load_numeric_measures(data),
    }
    sketch = percentile_approx(
        "value", [percent / 100 for percent in percentiles], SKETCH_ACCURACY
    )
    quantiles_df = (
        profiles.stack_measures(measures)
        .groupBy("measure")
        .agg(*alias_columns(value_count=count("*"), sketch=sketch))
    )
    estimates = [get("sketch", index) for index in range(len(percentiles))]
    return _unpivot_quantiles(
        profiles.fill_missing_measures(measures, quantiles_df),
        percentiles,
        estimates,
        "estimate",
    )


def key_integrity_audit(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Count null and orphaned foreign keys in the export, whose rows an inner join would silently drop."""
    return audit_foreign_keys(
        get_data_folder(spark, source).export_tables(), FOREIGN_KEYS
    )


def repeated_key_audit(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Report duplicate keys, duplicate rows and key skew in the export, to show where a join would fan out."""
    data = get_data_folder(spark, source)
    return audit_duplicates(
        {key.table: data.table(key.table).drop(ROW) for key in DUPLICATE_AUDIT_KEYS},
        DUPLICATE_AUDIT_KEYS,
    )


def _compute_delivery_days(raw_orders_df: DataFrame) -> DataFrame:
    return materialize_if_large(
        with_delivery_days(raw_orders_df).select(DELIVERY_DAYS_COLUMN)
    )


def _load_numeric_measures(data: DataFolder) -> Mapping[str, DataFrame]:
    geolocation_df = data.table("geolocation")
    return {
        "price": data.table("order_items"),
        "payment_value": data.table("order_payments"),
        LAT: geolocation_df,
        LNG: geolocation_df,
    }


def _unpivot_quantiles(
    summary_df: DataFrame,
    percentiles: Sequence[int],
    values: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    rows = (
        {"percent": lit(percent), output_col: column(value)}
        for percent, value in zip(percentiles, values, strict=True)
    )
    return summary_df.select("measure", "value_count", explode_rows(*rows)).select(
        "measure", "percent", "value_count", output_col
    )
