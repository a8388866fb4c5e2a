"""Row filters with explicit null handling and range bounds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from leadtime.functions.times import to_date


def filter_date_range(
    df: DataFrame, time_col: str, start: date, end: date, end_inclusive: bool = True
) -> DataFrame:
    """Keep rows where ``time_col`` is within the date range or null."""
    day = to_date(time_col)
    in_range = (day >= start) & (day <= end if end_inclusive else day < end)
    return df.filter(in_range | isnull(time_col))


def filter_at_most(df: DataFrame, col_name: str, limit: Column | float) -> DataFrame:
    """Keep rows where the column is at or below ``limit``. Nulls are dropped."""
    return df.filter(col(col_name) <= limit)


def filter_at_most_or_null(
    df: DataFrame, col_name: str, limit: Column | float
) -> DataFrame:
    """Keep rows where the column is at or below ``limit``, or null."""
    return df.filter((col(col_name) <= limit) | isnull(col_name))
