"""Shared helpers for starting streaming queries and deduplicating their input."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, current_timestamp, first, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from leadtime.functions.columns import alias_columns
from leadtime.session import session_settings
from leadtime.sources.files import join_path
from leadtime.sources.scratch import short_lived_scratch

# State that grows with the data is kept on disk in RocksDB, with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Use few partitions when state is one row per week or ZIP, since every batch opens and commits each state store.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}

_query_start_lock = threading.Lock()


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
    state_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``process_batch``, which must be idempotent.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query stops after processing all
    available data. ``state_conf`` holds the state store settings: ``LARGE_STATE_CONF`` or ``SMALL_STATE_CONF``.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    # A query snapshots the session configuration at startup and uses it for its lifetime.
    with _query_start_lock, session_settings(stream.sparkSession, state_conf or {}):
        return writer.option(
            "checkpointLocation", join_path(folder, "checkpoint")
        ).start()


def start_deduplicated(
    stream: DataFrame,
    key: str,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``start``, but emit each key only in the first batch that contains it, however late its duplicates arrive.

    Streaming ``dropDuplicates`` would send every duplicate of a key to one task. An aggregation combines duplicates
    before the shuffle instead. ``current_timestamp`` is constant within a batch, including on replay, so a key is new
    if and only if its first-seen and last-seen timestamps are equal. State holds only the key and those timestamps:
    the rows bypass the state store and are matched to the new keys within the batch.
    """
    grouped = stream.select(key, current_timestamp().alias("seen_at")).groupBy(key)
    new_keys = (
        grouped.agg(*alias_columns(first=F.min("seen_at"), last=F.max("seen_at")))
        .filter("first = last")
        .select(key)
    )
    rows = stream.select(key, struct(*stream.drop(key).columns).alias("row"))

    def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = batch_df.groupBy(key).agg(
            *alias_columns(
                row=first("row", ignorenulls=True), is_new=bool_or(isnull("row"))
            )
        )
        process_batch(deduplicated.filter("is_new").select(key, "row.*"), batch_id)

    return start(
        rows.unionByName(new_keys, allowMissingColumns=True),
        process_new_rows,
        folder,
        every,
        LARGE_STATE_CONF,
    )
