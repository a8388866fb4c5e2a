"""Running aggregates over groups too large for a single task.

A standard window sorts an entire group in one task. Here the rows are range-partitioned into equal-sized partitions,
one per task, so a large group spans many partitions. Each partition evaluates its own window and combines the result
with the aggregates of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, spark_partition_id, zeroifnull

from leadtime.operators.joins import lookup_join
from leadtime.sources.scratch import materialize_if_large, materialize_with_metrics


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    lowest: Sequence[str] = (),
    highest: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before``: the sum, minimum or maximum of a column over the group's preceding rows.

    A group's first row gets 0 for sums and null otherwise. Each column in ``sums`` also gets ``<name>_total``, its
    sum over the whole group. ``order_by`` should have no ties within a group.
    """
    agg_fns = (
        dict.fromkeys(sums, F.sum)
        | dict.fromkeys(lowest, F.min)
        | dict.fromkeys(highest, F.max)
    )
    # Spark resamples range boundaries on every execution, so materialize to give both consumers the same partitions.
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned, metrics = materialize_with_metrics(
        partitioned, slices=zeroifnull(F.max("_slice")) + 1
    )

    partition_keys = ["_slice", *keys]
    preceding_rows = _preceding_rows_window(partition_keys, order_by)
    preceding_partitions = _preceding_rows_window(keys, ["_slice"])
    all_partitions = preceding_partitions.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_aggs = partitioned.groupBy(*partition_keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    )
    prefix_aggs = partition_aggs.select(
        *partition_keys,
        *(
            agg_fn(name).over(preceding_partitions).alias(f"{name}_carried")
            for name, agg_fn in agg_fns.items()
        ),
        *(F.sum(name).over(all_partitions).alias(f"{name}_total") for name in sums),
    )
    windowed = partitioned.repartitionById(metrics["slices"], "_slice").withColumns(
        {
            f"{name}_before": agg_fn(name).over(preceding_rows)
            for name, agg_fn in agg_fns.items()
        }
    )

    running_cols = {}
    for name in agg_fns:
        carried_col = f"{name}_carried"
        before_col = f"{name}_before"
        if name in sums:
            running_cols[before_col] = zeroifnull(carried_col) + zeroifnull(before_col)
        else:
            running_cols[before_col] = (least if name in lowest else greatest)(
                carried_col, before_col
            )
    joined = lookup_join(
        windowed,
        materialize_if_large(prefix_aggs),
        partition_keys,
        nulls_match=True,
        keys_from=partitioned,
    )
    return joined.withColumns(running_cols).drop(
        "_slice", *(f"{name}_carried" for name in agg_fns)
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Add only the ``<name>_total`` columns of ``with_running_aggregates``, which do not require a sort."""
    df = materialize_if_large(df)
    totals = df.groupBy(*keys).agg(
        *(F.sum(name).alias(f"{name}_total") for name in sums)
    )
    return lookup_join(df, materialize_if_large(totals), keys, nulls_match=True)


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
