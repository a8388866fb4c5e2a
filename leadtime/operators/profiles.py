"""Schema-agnostic table profiling. Each profiler takes a mapping of named tables and builds a single query plan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from leadtime.functions.columns import column, alias_columns
from leadtime.functions.numbers import is_finite, present
from leadtime.functions.times import from_epoch_seconds, to_epoch_seconds
from leadtime.operators.frames import (
    fill_missing_keys,
    labels,
    select_by_type,
    create_local_df,
    explode_rows,
    union_all,
)
from leadtime.operators.quantiles import QUARTILES, quantiles_by_key
from leadtime.sources.schemas import INT, TEXT, build_schema
from leadtime.sources.scratch import materialize_if_large

# HyperLogLog sketches with 2 ** 14 registers estimate distinct counts with a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by ``order_by``, with a 1-based ``position`` column."""
    sort_cols = [column(name) for name in order_by]
    return (
        df.orderBy(*sort_cols)
        .limit(num_rows)
        .select(row_number().over(Window.orderBy(*sort_cols)).alias("position"), "*")
    )


def preview_column_values(
    tables: Mapping[str, DataFrame], num_rows: int = 3
) -> DataFrame:
    """Unpivot each table's first rows into one string ``value`` per cell. Tables are sorted by all their columns."""

    def preview_table(name: str, table: DataFrame) -> DataFrame:
        cells = (
            {"column_name": lit(col_name), "value": column(col_name).cast("string")}
            for col_name in table.columns
        )
        return preview(table, table.columns, num_rows).select(
            lit(name).alias("table_name"), "position", explode_rows(*cells)
        )

    return union_all(preview_table(name, table) for name, table in tables.items())


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, numeric and other columns, and missing cells (null, NaN or empty string)."""

    def count_non_missing(field: StructField) -> Column:
        return (
            count_if(column(field.name) != "")
            if field.dataType == StringType()
            else F.count(present(field))
        )

    def compute_shape(name: str, table: DataFrame) -> DataFrame:
        column_count = len(table.columns)
        numeric_fields = [
            field for field in table.schema if isinstance(field.dataType, NumericType)
        ]
        numeric_count = sum(
            ((count_non_missing(field) > 0).cast("int") for field in numeric_fields),
            lit(0),
        )
        return table.agg(
            *alias_columns(
                table_name=lit(name),
                row_count=F.count("*"),
                column_count=lit(column_count),
            ),
            *alias_columns(
                numeric_columns=numeric_count, text_columns=column_count - numeric_count
            ),
            (
                F.count("*") * column_count
                - sum(map(count_non_missing, table.schema), lit(0))
            ).alias("missing_cells"),
        )

    return union_all(compute_shape(name, table) for name, table in tables.items())


def exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type and exact counts of non-missing, missing (null or NaN) and distinct values.

    Columns of the same type share a shuffle, which keeps the number of shuffles low without casting numbers to strings.
    """
    count_aggs = alias_columns(
        non_null_count=F.sum(when(isnotnull("value"), col("count"))),
        missing_count=F.sum(when(isnull("value"), col("count"))),
        distinct_count=F.count("value"),
    )

    def profile_columns_of_type(data_type: DataType) -> DataFrame:
        cells = _unpivot_cells(
            tables, present, lambda field: field.dataType == data_type
        )
        return (
            cells.groupBy("column_id", "value")
            .count()
            .groupBy("column_id")
            .agg(*count_aggs)
        )

    stats = union_all(
        map(
            profile_columns_of_type,
            dict.fromkeys(field.dataType for _, _, field in _enumerate_columns(tables)),
        )
    )
    return fill_missing_keys(
        _build_column_metadata(tables), stats, stats.columns[1:]
    ).drop("column_id")


def approx_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Approximate ``exact_profile``, using HyperLogLog sketches for distinct counts to avoid shuffling values."""

    def profile_column(table_name: str, field: StructField) -> dict[str, Column]:
        value = present(field)
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), HLL_PRECISION_BITS
        )
        return {
            "table_name": lit(table_name),
            "column_name": lit(field.name),
            "non_null_count": F.count(value),
            "missing_count": F.count("*") - F.count(value),
            "distinct_estimate": least(hll_sketch_estimate(sketch), F.count(value)),
        }

    return union_all(
        table.select(
            explode_rows(*(profile_column(name, field) for field in table.schema))
        )
        for name, table in tables.items()
    )


def numeric_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, minimum, mean, exact median and maximum of each numeric column's finite values."""
    numeric_tables = {
        name: select_by_type(table, NumericType) for name, table in tables.items()
    }
    numeric_tables = {
        name: table for name, table in numeric_tables.items() if table.columns
    }
    values = _unpivot_cells(
        numeric_tables, lambda field: column(field.name).cast("double")
    ).filter(is_finite("value"))
    means = values.groupBy("column_id").agg(avg("value").alias("mean_value"))
    quantiles = quantiles_by_key(
        values,
        ["column_id"],
        "value",
        {"min_value": 0, "median_value": 0.5, "max_value": 1},
    )
    return fill_missing_keys(
        _build_column_metadata(numeric_tables),
        quantiles.join(means, "column_id"),
        ["value_count"],
    ).select(
        "table_name",
        "column_name",
        "value_count",
        "min_value",
        "mean_value",
        "median_value",
        "max_value",
    )


def timestamp_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts, range, exact quartiles and mean, floored to seconds. All columns must be timestamps."""
    epoch_seconds = materialize_if_large(
        _unpivot_cells(tables, lambda field: to_epoch_seconds(field.name))
    )
    count = F.count("value")
    total = F.sum(col("value").cast("decimal(20, 0)"))
    floored_mean = when(count > 0, (total - pmod(total, count)) / count)
    totals = epoch_seconds.groupBy("column_id").agg(
        *alias_columns(missing_count=F.count("*") - count, mean=floored_mean)
    )
    probabilities = {"min": 0, **QUARTILES, "max": 1}
    stats = totals.join(
        quantiles_by_key(epoch_seconds, ["column_id"], "value", probabilities),
        "column_id",
        "left",
    )
    return fill_missing_keys(
        _build_column_metadata(tables), stats, ["value_count", "missing_count"]
    ).select(
        "table_name",
        "column_name",
        "value_count",
        "missing_count",
        *(
            from_epoch_seconds(name).alias(f"{name}_time")
            for name in (*probabilities, "mean")
        ),
    )


def value_frequencies(tables_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each value, including null, in the named column of each table."""
    cells = union_all(
        table.select(
            *alias_columns(column_name=lit(name), value=column(name).cast("string"))
        )
        for name, table in tables_by_column.items()
    )
    return cells.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def stack_measures(measures: Mapping[str, DataFrame]) -> DataFrame:
    """Union the finite values of the named column of each table into ``measure`` and ``value`` rows."""
    return union_all(
        table.filter(is_finite(name)).select(
            *alias_columns(measure=lit(name), value=column(name).cast("double"))
        )
        for name, table in measures.items()
    )


def fill_missing_measures(
    measures: Mapping[str, DataFrame], summary: DataFrame
) -> DataFrame:
    """Add a row with zero counts for each measure missing from a summary of ``stack_measures``."""
    count_cols = [name for name in summary.columns if name.endswith("_count")]
    return fill_missing_keys(
        labels(summary.sparkSession, "measure", measures), summary, count_cols
    )


def _enumerate_columns(
    tables: Mapping[str, DataFrame],
) -> list[tuple[int, str, StructField]]:
    fields = [(name, field) for name, table in tables.items() for field in table.schema]
    return [(column_id, name, field) for column_id, (name, field) in enumerate(fields)]


def _build_column_metadata(tables: Mapping[str, DataFrame]) -> DataFrame:
    rows = [
        (column_id, name, f.name, f.dataType.simpleString())
        for column_id, name, f in _enumerate_columns(tables)
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_local_df(
        spark,
        rows,
        build_schema(column_id=INT, table_name=TEXT, column_name=TEXT, data_type=TEXT),
    )


def _unpivot_cells(
    tables: Mapping[str, DataFrame],
    value_fn: Callable[[StructField], Column],
    field_filter: Callable[[StructField], bool] = lambda field: True,
) -> DataFrame:
    """Unpivot to one ``column_id`` and ``value`` row per cell. The ID is cheaper to shuffle than table and column names."""
    rows_by_table = defaultdict(list)
    for column_id, name, field in _enumerate_columns(tables):
        if field_filter(field):
            rows_by_table[name].append(
                {"column_id": lit(column_id), "value": value_fn(field)}
            )
    return union_all(
        tables[name].select(explode_rows(*rows)) for name, rows in rows_by_table.items()
    )
