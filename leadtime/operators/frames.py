"""Helpers for creating and reshaping DataFrames and filling in missing keys in aggregated reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from leadtime.functions.columns import ColumnOrName, column
from leadtime.sources.schemas import TEXT, build_schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that Spark knows its size and needs no Python worker to read it."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def labels(spark: SparkSession, col_name: str, values: Iterable[str]) -> DataFrame:
    return create_local_df(
        spark, ((value,) for value in values), build_schema(**{col_name: TEXT})
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def fill_missing_keys(
    expected_df: DataFrame, actual_df: DataFrame, zero_fill_cols: Sequence[str] = ()
) -> DataFrame:
    """Left join ``expected_df`` to ``actual_df`` on their shared columns, filling nulls in ``zero_fill_cols`` with 0."""
    join_keys = [name for name in expected_df.columns if name in actual_df.columns]
    return expected_df.join(actual_df, join_keys, "left").fillna(
        0, list(zero_fill_cols)
    )


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """Return a generator expression that expands each input row into ``rows``, which must share a schema."""
    return inline(
        array(
            *(
                struct(*(value.alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row, e.g. for costly parsers.

    Predicate pushdown inlines a column's expression into every filter that references it. Wrapping the expressions
    in a generator prevents this, while filters on the other columns are still pushed down to the scan.
    """
    passthrough_cols = [column(name) for name in df.columns if name not in columns]
    output_cols = dict.fromkeys([*df.columns, *columns])
    return df.select(*passthrough_cols, explode_rows(columns)).select(
        *map(column, output_cols)
    )


def select_by_type(df: DataFrame, *data_types: type[DataType]) -> DataFrame:
    """Select the columns of the given data types, such as ``NumericType`` or ``StringType``."""
    return df.select(
        *(
            column(field.name)
            for field in df.schema
            if isinstance(field.dataType, data_types)
        )
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by``.

    Partial aggregation means each task shuffles only one row per key.
    """
    first_values = (
        min_by(name, order_by).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*first_values).select(*df.columns)
