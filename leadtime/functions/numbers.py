"""Expressions for parsing numbers and handling missing or non-finite values."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import isnan, rint, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from leadtime.functions.columns import ColumnOrName, column

DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Uses a range check to allow Parquet filter pushdown."""
    return column(value).between(-sys.float_info.max, sys.float_info.max)


def finite(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), column(value))


def present(field: StructField) -> Column:
    """Replace NaN with null in a column of any type. Infinities and empty strings are preserved."""
    value = column(field.name)
    return when(~isnan(value), value) if is_floating(field) else value


def nullify_invalid(field: StructField) -> Column:
    """Replace NaN, infinities and empty strings with null in a column of any type."""
    value = column(field.name)
    if isinstance(field.dataType, StringType):
        return when(value != "", value)
    return finite(value) if is_floating(field) else value


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double; null if it is malformed or overflows."""
    text = column(text).cast("string")
    return finite(when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def round_days(days: ColumnOrName) -> Column:
    """Round to the nearest integer using half-even rounding: 2.5 becomes 2 and 3.5 becomes 4."""
    return rint(days).try_cast("long")
