"""Intermediate tables stored in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from leadtime.sources.files import join_path, resolve_hadoop_path

_APPLICATION_FOLDER = f"leadtime-{uuid.uuid4().hex}"
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="leadtime-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's folder under the checkpoint directory. It is deleted on exit."""
    folder = join_path(get_checkpoint_dir(spark), _APPLICATION_FOLDER)
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return join_path(
        _block_folder.get() or _get_application_folder(spark),
        f"{prefix}-{uuid.uuid4().hex}",
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder and delete it on exit, so long-running jobs do not accumulate files."""
    folder = new_scratch_path(spark, "block")
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, computing them once and truncating their lineage."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the values of ``aggregates``, observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate, derived from file sizes, is within the broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if their estimated size exceeds the broadcast join threshold.

    Spark estimates an aggregate to be about as large as its input. Materializing gives the optimizer the actual size
    and avoids rescanning the large input downstream.
    """
    return rows if is_broadcastable(rows) else materialize(rows)
