"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadtime.operators.frames import create_local_df
from leadtime.sources.schemas import INPUT_SCHEMAS

NAN, INF = math.nan, math.inf

# Disable automatic broadcast joins and AQE partition coalescing so query plans match those of a large cluster.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sample_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows of an input table to a single Parquet file. Missing columns are filled with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table])), path
    )


def write_data_folder(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def list_data_files(table_dir: str | Path) -> set[Path]:
    """Return the part files of a stored table. Spark generates new file names on every write."""
    return set(Path(table_dir).rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE TABLE {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(actual: DataFrame, connection, sql: str) -> None:
    expected = connection.sql(sql)
    assert actual.columns == list(expected.columns)
    assert_rows_equal(actual, expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]
