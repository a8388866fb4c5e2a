"""Data quality checks on keys. They use counts instead of joins, so partial aggregation absorbs hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from leadtime.functions.aggregates import total
from leadtime.functions.columns import column, alias_columns
from leadtime.operators.frames import explode_rows, union_all


class KeyColumn(NamedTuple):
    table: str
    column: str

    def labels(self) -> dict[str, Column]:
        return {"table_name": lit(self.table), "column_name": lit(self.column)}


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[KeyColumn, KeyColumn]
) -> DataFrame:
    """Count the total rows, null rows, orphan rows and distinct orphan values for each foreign key.

    Foreign keys that reference the same parent key share one shuffle, so the parent table is scanned only once.
    """

    def build_metrics(key: KeyColumn, row_count: Column) -> dict[str, Column]:
        is_orphan = isnotnull("value") & (col("rows0") == 0) & (row_count > 0)
        return key.labels() | {
            "row_count": total(row_count),
            "null_rows": total(when(isnull("value"), row_count)),
            "orphan_rows": total(when(is_orphan, row_count)),
            "orphan_keys": count_if(is_orphan),
        }

    def audit_references(parent_key: KeyColumn) -> DataFrame:
        sides = dict(
            enumerate(
                [
                    parent_key,
                    *(key for key in foreign_keys if foreign_keys[key] == parent_key),
                ]
            )
        )
        values_df = union_all(
            tables[key.table].select(
                *alias_columns(side=lit(side), value=column(key.column))
            )
            for side, key in sides.items()
        )
        counts_df = values_df.groupBy("value").agg(
            *(count_if(col("side") == side).alias(f"rows{side}") for side in sides)
        )
        return counts_df.select(
            explode_rows(
                *(
                    build_metrics(key, col(f"rows{side}"))
                    for side, key in sides.items()
                    if side
                )
            )
        )

    return union_all(map(audit_references, dict.fromkeys(foreign_keys.values())))


def audit_duplicates(
    tables: Mapping[str, DataFrame], keys: Sequence[KeyColumn]
) -> DataFrame:
    """For each key, report distinct and duplicated values, maximum rows per value, and its table's duplicate rows."""

    def audit_key(key: KeyColumn) -> DataFrame:
        df = tables[key.table]
        rows_per_key = when(isnotnull("value"), col("n"))
        return (
            df.groupBy(*map(column, df.columns))
            .agg(count("*").alias("_copies"))
            .groupBy(column(key.column).alias("value"))
            .agg(*alias_columns(n=F.sum("_copies"), different=count("*")))
            .agg(
                *alias_columns(
                    **key.labels(), row_count=total("n"), distinct_keys=count("value")
                ),
                *alias_columns(
                    repeated_keys=count_if(rows_per_key > 1),
                    max_rows_per_key=zeroifnull(F.max(rows_per_key)),
                ),
                total(col("n") - col("different")).alias("repeated_rows"),
            )
        )

    return union_all(map(audit_key, keys))
