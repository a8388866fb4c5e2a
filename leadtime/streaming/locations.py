"""Incrementally maintain the ZIP location lookup table from a stream of geolocation points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from leadtime.config import ConfigSource, get_data_folder
from leadtime.operators.frames import first_per_key
from leadtime.operators.locations import ROW, centroids
from leadtime.sources.files import join_path
from leadtime.sources.schemas import DOUBLE, LONG, build_schema
from leadtime.sources.scratch import new_scratch_path
from leadtime.sources.stored import merge_batch, read_or_empty
from leadtime.streaming.runner import SMALL_STATE_CONF, start

ZIP_LOCATIONS = build_schema(
    zip_code_prefix=LONG, point_count=LONG, lat=DOUBLE, lng=DOUBLE, first_row=LONG
)
NUM_BUCKETS = 8


def start_zip_centroids(
    points: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts into ``zip_locations``. State is a few sums per ZIP, so each point is read once."""

    def get_latest_per_zip(versions: DataFrame) -> DataFrame:
        return first_per_key(versions, ["zip_code_prefix"], -col("point_count"))

    def process_batch(updated_zips: DataFrame, batch_id: int) -> None:
        bucketed = updated_zips.withColumn(
            "bucket", pmod(F.hash("zip_code_prefix"), lit(NUM_BUCKETS))
        )
        merge_batch(
            bucketed,
            join_path(folder, "zip_locations"),
            "bucket",
            batch_id,
            get_latest_per_zip,
        )

    return start(
        centroids(points, F.min(ROW).alias("first_row")),
        process_batch,
        folder,
        every,
        SMALL_STATE_CONF,
    )


def stored_zip_locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, join_path(folder, "zip_locations"), ZIP_LOCATIONS)


def stream_zip_centroids(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute each ZIP's centroid and first exported row from a stream."""
    folder = new_scratch_path(spark, "zip-locations")
    start_zip_centroids(
        get_data_folder(spark, source).stream("geolocation"), folder
    ).awaitTermination()
    return stored_zip_locations(spark, folder)
