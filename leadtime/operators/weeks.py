"""Helpers for Monday-to-Sunday weeks, keyed by ``week_start``."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from leadtime.config import DateRange
from leadtime.functions.times import to_date, week_start
from leadtime.operators.frames import create_local_df
from leadtime.sources.schemas import DATE, build_schema


def build_week_calendar(spark: SparkSession, mondays: Sequence[date]) -> DataFrame:
    """Build a date spine with one row per week, for reports that must include empty weeks."""
    return create_local_df(
        spark, ((monday,) for monday in mondays), build_schema(week_start=DATE)
    )


def is_in_period(period: DateRange, date_col: str = "purchase_dt") -> Column:
    """Check whether ``date_col`` falls within the period, including its start and end dates."""
    return to_date(date_col).between(period.start, period.end)


def filter_to_period(
    df: DataFrame, period: DateRange, date_col: str = "purchase_dt"
) -> DataFrame:
    return df.filter(is_in_period(period, date_col))


def add_week_start(df: DataFrame, date_col: str = "purchase_dt") -> DataFrame:
    """Add ``week_start``, dropping rows where ``date_col`` is null."""
    return df.filter(isnotnull(date_col)).withColumn("week_start", week_start(date_col))


def filter_weeks_in_period(
    df: DataFrame, period: DateRange, date_col: str = "purchase_dt"
) -> DataFrame:
    """Keep rows whose week starts within the period, and add ``week_start``."""
    mondays = period.mondays()
    if not mondays:
        return add_week_start(df, date_col).filter(lit(False))
    return add_week_start(
        filter_to_period(
            df, DateRange(mondays[0], mondays[-1] + timedelta(days=6)), date_col
        ),
        date_col,
    )
