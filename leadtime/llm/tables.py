"""Materialized intermediate tables with size statistics, and joins that choose their strategy by size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import copy_context
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from leadtime.functions.columns import column
from leadtime.operators.joins import lookup_join
from leadtime.session import session_settings
from leadtime.sources.scratch import materialize_with_metrics, short_lived_scratch

BROADCAST_BYTES = 32 << 20
_BYTES_PER_TASK = 16 << 20
_ROW_OVERHEAD_BYTES = 24
# A materialized table's shuffle files are never read again, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame on shared storage, with its row count, uncompressed size in bytes, and metrics observed on write."""

    rows: DataFrame
    count: int
    size: int
    seen: dict

    @property
    def tasks(self) -> int:
        """The number of tasks to use for a lightweight stage over this table."""
        return 1 + self.size // _BYTES_PER_TASK

    @property
    def fits_broadcast(self) -> bool:
        """Whether this table is within ``BROADCAST_BYTES`` and the session has not disabled broadcast joins."""
        broadcast_disabled = self.rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        return self.size <= BROADCAST_BYTES and not broadcast_disabled

    def renamed(self, **new_names: str) -> MaterializedTable:
        return replace(
            self,
            rows=self.rows.toDF(
                *(new_names.get(name, name) for name in self.rows.columns)
            ),
        )

    def summarised(self, summary: DataFrame) -> MaterializedTable:
        """Wrap ``summary``, which must be no larger than this table.

        Reuses this table's statistics as an upper bound if it is within ``BROADCAST_BYTES``, and materializes
        ``summary`` otherwise.
        """
        return (
            replace(self, rows=summary.coalesce(self.tasks))
            if self.size <= BROADCAST_BYTES
            else store(summary)
        )

    def joined_to(
        self,
        facts: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        *,
        skewed: bool = False,
    ) -> DataFrame:
        """Join ``facts`` to this table, which should have few rows per join key.

        Broadcasts this table if it fits. Otherwise uses a shuffle join, salting the hot keys if ``skewed`` is set.
        """
        keys = [on] if isinstance(on, str) else list(on)
        if self.fits_broadcast:
            return facts.join(broadcast(self.rows), keys, how)
        if skewed:
            return lookup_join(facts, self.rows, keys, how)
        return facts.join(self.rows, keys, how)


def store(rows: DataFrame, /, **aggregates: Column) -> MaterializedTable:
    """Materialize ``rows`` in the shared checkpoint directory, so that they survive executor loss."""
    row_bytes = sum(
        (_estimate_bytes(column(field.name), field.dataType) for field in rows.schema),
        lit(_ROW_OVERHEAD_BYTES),
    )
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        materialized, metrics = materialize_with_metrics(
            rows, count=F.count("*"), size=F.sum(row_bytes), **aggregates
        )
    return MaterializedTable(
        materialized, metrics["count"], metrics["size"] or 0, metrics
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> MaterializedTable:
    """Materialize the result of ``compute``, then delete the intermediate tables that it created."""
    outer_context = copy_context()
    with short_lived_scratch(spark):
        return outer_context.run(store, compute())


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {col_name.lower() for col_name in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, preserving the column order."""
    remaining = store(rejected.select("doc_id")).joined_to(docs, "doc_id", "anti")
    return remaining.select(*map(column, docs.columns))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + zeroifnull(octet_length(value))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return slot_bytes * (1 + zeroifnull(array_size(value)))
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            ),
            slot_bytes,
        )
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    return slot_bytes
