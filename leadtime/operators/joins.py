"""Skew-aware joins between fact and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from leadtime.sources.scratch import is_broadcastable, materialize

HOT_KEY_FRACTION = 0.005


class HotKeys:
    """Detects hot values for one or more join keys of a table, lazily and in a single pass."""

    def __init__(self, df: DataFrame, *keys: str | Sequence[str]) -> None:
        self.table = df
        self._keys = [_normalize_keys(key) for key in keys]

    def is_hot(self, key: str | Sequence[str]) -> Column:
        """Return a predicate that matches every key value with more than ``HOT_KEY_FRACTION`` of the rows.

        False positives are possible, but at most ``1 / HOT_KEY_FRACTION`` values match in total.
        """
        return self._fingerprint(_normalize_keys(key)).isin(
            self._frequent[self._keys.index(_normalize_keys(key))]
        )

    @cached_property
    def _frequent(self) -> Sequence[list[int]]:
        hashed_df = self.table.select(
            *(
                self._fingerprint(key).alias(f"key_{i}")
                for i, key in enumerate(self._keys)
            )
        )
        return hashed_df.freqItems(hashed_df.columns, HOT_KEY_FRACTION).first()

    def _fingerprint(self, key: Sequence[str]) -> Column:
        return xxhash64(
            *(
                col(field.name).try_cast(field.dataType)
                for field in self.table.select(*key).schema
            )
        )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    keys_from: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a ``lookup_df`` that has one row, or very few, per join key.

    A lookup within the session's broadcast threshold is broadcast to avoid shuffling the fact table. A larger one
    uses a shuffle join with salted hot keys: their fact rows are spread across partitions, and only their lookup rows
    are replicated. Detecting hot keys costs one scan of the key columns. If ``fact_df`` is expensive to compute but
    has at most one row per row of a cheaper source table, pass that table as ``keys_from``, or pass its ``HotKeys``
    to reuse them across joins.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    keys = _normalize_keys(on)
    if is_broadcastable(lookup_df):
        return _equi_join(fact_df, broadcast(lookup_df), keys, how, nulls_match)
    if not isinstance(keys_from, HotKeys):
        keys_from = HotKeys(fact_df if keys_from is None else keys_from, keys)
    if is_broadcastable(keys_from.table.select(*keys)):
        return _equi_join(fact_df, lookup_df, keys, how, nulls_match)

    is_hot = keys_from.is_hot(keys)
    num_salts = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salt by source partition ID: it spreads even identical rows and stays the same when a lost task is recomputed.
    salted_df = fact_df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return _equi_join(
        salted_df, replicated_df, [*keys, "_salt"], how, nulls_match
    ).drop("_salt")


def prefilter_for_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter a large ``lookup_df`` to the join keys in ``df``, using a broadcast semi join to avoid a shuffle.

    Returns ``lookup_df`` unchanged if it is already broadcastable or the keys exceed the broadcast threshold.
    """
    keys_df = df.select(key)
    if is_broadcastable(lookup_df) or not is_broadcastable(keys_df):
        return lookup_df
    return materialize(lookup_df.join(broadcast(keys_df), key, "semi"))


def _normalize_keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _equi_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match or not any(left.schema[key].nullable for key in keys):
        return left.join(right, keys, how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
