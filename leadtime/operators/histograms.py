"""Equal-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from leadtime.functions.columns import alias_columns
from leadtime.functions.numbers import is_finite
from leadtime.operators.frames import with_columns_evaluated_once

# Prevents floating-point rounding from assigning a value on a bin edge to the lower bin.
BIN_EDGE_EPSILON = 1e-9


def compute_histogram(
    df: DataFrame,
    value_col: str,
    num_bins: int,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count each group's finite values in ``num_bins`` equal-width bins, including empty bins.

    All groups share the same bin edges, from the global minimum to the global maximum, and the last bin includes its
    upper edge. If all values are equal, the bins span one unit centered on that value. Rows are weighted by the
    ``weight`` column, if given.
    """
    if num_bins < 1:
        raise ValueError("a histogram needs at least one bin")
    input_cols = alias_columns(
        value=col(value_col).cast("double"), weight=col(weight) if weight else lit(1)
    )
    values_df = df.select(*keys, *input_cols).filter(is_finite("value"))
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds = values_df.agg(
        struct(
            *alias_columns(low=F.min("value") - margin, high=F.max("value") + margin)
        )
    ).scalar()
    low = col("span.low")
    width = col("span.high") - col("span.low")
    assigned_bin = least(
        floor(num_bins * (col("value") - low) / width + BIN_EDGE_EPSILON),
        lit(num_bins - 1),
    ).cast("int")
    counts_df = (
        with_columns_evaluated_once(values_df, {"span": bounds})
        .groupBy(*keys, *alias_columns(low=low, width=width, bin=assigned_bin))
        .agg(F.sum("weight").alias("count"))
        .groupBy(*keys, "low", "width")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )

    def bin_edge(bin_index: Column) -> Column:
        return F.round(col("low") + bin_index * col("width") / num_bins, 6)

    bin_index = col("bin")
    return counts_df.withColumn(
        "bin", explode(sequence(lit(0), lit(num_bins - 1)))
    ).select(
        *keys,
        "bin",
        *alias_columns(bin_start=bin_edge(bin_index), bin_end=bin_edge(bin_index + 1)),
        zeroifnull(try_element_at("counts", bin_index)).alias("value_count"),
    )
