"""Readers and writers for output tables. All writes are idempotent, so retries never duplicate rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, timedelta
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from leadtime.functions.numbers import present
from leadtime.functions.times import week_start
from leadtime.operators.filters import filter_date_range
from leadtime.sources.csv_files import read_csv, write_csv
from leadtime.sources.files import join_path, exists, is_complete, write_text
from leadtime.sources.schemas import DATE, TEXT

log = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str, table_format: str = "parquet") -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    if table_format == "csv":
        write_csv(df, path)
    else:
        df.write.mode("overwrite").parquet(path)
    log.info("wrote %s", path)
    return read_table(df.sparkSession, path, df.schema, table_format)


def write_if_incomplete(df: DataFrame, path: str) -> DataFrame:
    """Return the Parquet table at ``path``, first writing ``df`` to it if it is missing or partially written."""
    spark = df.sparkSession
    return (
        read_table(spark, path, df.schema)
        if is_complete(spark, path)
        else write_table(df, path)
    )


def write_and_count(df: DataFrame, path: str) -> int:
    """Overwrite the Parquet table at ``path`` and return the number of rows written."""
    observation = Observation()
    write_table(df.observe(observation, count("*").alias("rows")), path)
    return observation.get["rows"]


def read_table(
    spark: SparkSession, path: str, schema: StructType, table_format: str = "parquet"
) -> DataFrame:
    """Read a table written by ``write_table``.

    Its CSV files are small enough not to need splitting, so multiline parsing is enabled for any schema with a
    string column.
    """
    if table_format == "csv":
        return read_csv(
            spark,
            path,
            schema,
            multi_line=any(field.dataType == TEXT for field in schema),
        )
    return spark.read.schema(schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it has not been written yet."""
    return (
        read_table(spark, path, schema).select(*schema.names)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )


def write_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite an entire partitioned Parquet table. Rebalancing spreads large partitions across tasks."""
    writer = df.hint("rebalance", partition_by).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "static").partitionBy(partition_by).parquet(
        path
    )


def write_partitioned_by_week(
    df: DataFrame, path: str, date_column: str = "purchase_dt"
) -> None:
    """Overwrite a table, partitioning by week so that ``read_date_range`` can prune partitions."""
    write_partitioned(
        df.withColumn("week_start", week_start(date_column)), path, "week_start"
    )


def read_date_range(
    spark: SparkSession,
    path: str,
    schema: StructType,
    start: date | None = None,
    end: date | None = None,
    table_format: str = "parquet",
    date_column: str = "purchase_dt",
) -> DataFrame:
    """Read rows dated from ``start`` to ``end``, plus rows with a null date.

    All rows are returned unless both bounds are given. NaN is read as null.
    """
    df = read_table(spark, path, schema, table_format)
    if start is not None and end is not None:
        if "week_start" in df.columns and df.schema["week_start"].dataType == DATE:
            df = filter_date_range(df, "week_start", start - timedelta(days=6), end)
        df = filter_date_range(df, date_column, start, end)
    return df.select(*(present(field).alias(field.name) for field in schema))


def write_partition(df: DataFrame, table_path: str, **part: object) -> DataFrame:
    """Write ``df`` to the partition specified by ``part``, such as ``batch=7``, overwriting any earlier attempt."""
    return write_table(df, partition_path(table_path, **part))


def partition_path(table_path: str, **part: object) -> str:
    return join_path(
        table_path,
        *(f"{name}={quote(str(value), safe='')}" for name, value in part.items()),
    )


def overwrite_partitions(df: DataFrame, table_path: str, *partition_by: str) -> None:
    """Dynamically overwrite the partitions present in ``df``, leaving all other partitions untouched."""
    writer = df.hint("rebalance", *partition_by).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(table_path)


def merge_batch(
    updates_df: DataFrame,
    table_path: str,
    partition_by: str,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a micro-batch into the affected partitions with exactly-once semantics.

    ``merge_fn`` reduces the union of existing and new rows to one row per key. The result is staged next to the
    table before any partition is overwritten, so a replayed batch republishes the same rows instead of merging
    twice. ``partition_by`` must have low cardinality, such as months or a fixed number of buckets.
    """
    spark = updates_df.sparkSession
    staging_path = f"{table_path}.staging"
    merged_path = join_path(staging_path, "merged")
    marker_path = join_path(staging_path, "merged", f"_BATCH_{batch_id}")
    if not exists(spark, marker_path):
        updates_df = write_table(updates_df, join_path(staging_path, "changes"))
        affected_partitions = [
            row[0] for row in updates_df.select(partition_by).distinct().collect()
        ]
        existing_df = read_or_empty(spark, table_path, updates_df.schema).filter(
            col(partition_by).isin(affected_partitions)
        )
        write_table(merge_fn(existing_df.unionByName(updates_df)), merged_path)
        write_text(spark, marker_path)
    else:
        # Force evaluation: upstream stateful operators commit their state only when the batch is computed.
        updates_df.write.format("noop").mode("append").save()
    overwrite_partitions(
        read_table(spark, merged_path, updates_df.schema), table_path, partition_by
    )
