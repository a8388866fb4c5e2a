"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``profiling``."""

from leadtime.plans.ingestion_sql import (
    CATALOG_SCAN,
    TYPED,
    nan_to_null_sql,
    parse_timestamp_sql,
    union_all,
)
from leadtime.plans.profiling import (
    CATEGORICAL_COLUMNS,
    FOREIGN_KEYS,
    DUPLICATE_AUDIT_KEYS,
)
from leadtime.sources.schemas import (
    DOUBLE,
    EXPORT_SCHEMAS,
    ORDER_TIMESTAMP_COLUMNS,
    TEXT,
)

_COLUMNS = [
    (table, field) for table, schema in EXPORT_SCHEMAS.items() for field in schema
]

TABLE_PREVIEW = """
SELECT row_number() OVER (ORDER BY geolocation_row)::INT AS position, * FROM geolocation QUALIFY position <= 5
"""

TABLE_INFO = CATALOG_SCAN

COLUMN_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
               count(v) AS non_null_count, count(*) - count(v) AS missing_count, count(DISTINCT v) AS distinct_count
        FROM (SELECT {nan_to_null_sql(field.name) if field.dataType == DOUBLE else field.name} AS v FROM {table})"""
    for table, field in _COLUMNS
)

_NUMBERS = [
    (table, table, f.name)
    for table, f in _COLUMNS
    if f.dataType != TEXT and f.name != "geolocation_row"
]

NUMERIC_SUMMARY = f"WITH {TYPED} " + union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(v) AS value_count, min(v) AS min_value,
               avg(v) AS mean_value, quantile_cont(v, 0.5) AS median_value, max(v) AS max_value
        FROM (SELECT {name}::DOUBLE AS v FROM {source}) WHERE isfinite(v)"""
    for table, source, name in [*_NUMBERS, ("shop_orders", "typed", "delivery_time")]
)


def _time(seconds: str) -> str:
    return f"make_timestamp(floor({seconds})::BIGINT * 1000000)"


TIMESTAMP_SUMMARY = union_all(
    f"""SELECT '{name}' AS column_name, count(s) AS value_count, count(*) - count(s) AS missing_count,
               {_time("min(s)")} AS min_time, {_time("quantile_cont(s, 0.25)")} AS q1_time,
               {_time("quantile_cont(s, 0.5)")} AS median_time, {_time("quantile_cont(s, 0.75)")} AS q3_time,
               {_time("max(s)")} AS max_time, {_time("sum(s) / count(s)")} AS mean_time
        FROM (SELECT epoch({parse_timestamp_sql(name)})::BIGINT AS s FROM {table})"""
    for table, name in [
        *(("shop_orders", name) for name in ORDER_TIMESTAMP_COLUMNS),
        ("order_items", "shipping_limit_date"),
    ]
)

DISTINCT_VALUES = union_all(
    f"SELECT '{name}' AS column_name, {name} AS value, count(*) AS row_count FROM {table} GROUP BY {name}"
    for table, name in CATEGORICAL_COLUMNS
)

_MEASURES = {
    "delivery_time": "typed",
    "price": "order_items",
    "payment_value": "order_payments",
    "geolocation_lat": "geolocation",
    "geolocation_lng": "geolocation",
}

EXACT_QUANTILES = f"WITH {TYPED} " + union_all(
    f"""SELECT '{name}' AS measure, {percent} AS percent, count(*) AS value_count,
               quantile_cont({name}::DOUBLE, {percent / 100}) AS quantile
        FROM {table} WHERE isfinite({name})"""
    for name, table in _MEASURES.items()
    for percent in (25, 75, 95)
)

KEY_INTEGRITY_AUDIT = union_all(
    f"""SELECT '{key.table}' AS table_name, '{key.column}' AS column_name, count(*) AS row_count,
               count(*) - count({key.column}) AS null_rows,
               count({key.column}) FILTER (known IS NULL) AS orphan_rows,
               count(DISTINCT {key.column}) FILTER (known IS NULL) AS orphan_keys
        FROM {key.table}
        LEFT JOIN (SELECT DISTINCT {target.column} AS known FROM {target.table}) ON known = {key.column}"""
    for key, target in FOREIGN_KEYS.items()
)


def _row_columns_sql(table: str) -> str:
    return ", ".join(
        name for name in EXPORT_SCHEMAS[table].names if name != "geolocation_row"
    )


REPEATED_KEY_AUDIT = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, (SELECT count(*) FROM {table}) AS row_count,
               count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
               coalesce(max(n), 0) AS max_rows_per_key,
               (SELECT count(*) FROM {table})
                   - (SELECT count(*) FROM (SELECT DISTINCT {_row_columns_sql(table)} FROM {table})) AS repeated_rows
        FROM (SELECT count(*) AS n FROM {table} WHERE {name} IS NOT NULL GROUP BY {name})"""
    for table, name in DUPLICATE_AUDIT_KEYS
)
