"""Round-trip-safe CSV I/O: quotes are escaped per RFC 4180, and whitespace and newlines are preserved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from leadtime.sources.schemas import TEXT

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = CSV_OPTIONS | {
    # Fail on a header mismatch or malformed row instead of producing nulls.
    "enforceSchema": False,
    "mode": "FAILFAST",
    # Match Python's float formatting. Spark's own NaN and Infinity are still parsed.
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
    # Defaults to the NUL character, which the parser would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
}

# Multiline CSV is not splittable, so keep each output file small enough for a single task.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a folder of CSV files, each with a header."""
    df.write.mode("overwrite").options(
        **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or folder, inferring the schema if none is given. Empty strings are read as null.

    By default each line is a row regardless of line ending, blank lines are skipped, and large files are splittable.
    With ``multi_line``, quoted values may contain newlines, but each file must use consistent line endings and is
    read by a single task.
    """
    return spark.read.options(**CSV_READ_OPTIONS).csv(
        path, schema=schema, inferSchema=schema is None, multiLine=multi_line
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**CSV_READ_OPTIONS).csv(path).columns


def read_csv_by_header(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read the header's columns in any order, taking types from ``schema`` and reading unknown columns as strings."""
    fields = [
        schema[name] if name in schema.names else StructField(name, TEXT)
        for name in read_csv_header(spark, path)
    ]
    return read_csv(spark, path, StructType(fields), multi_line)
