"""Aggregate geolocation points into one location per ZIP code prefix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping,
    isnotnull,
    min_by,
    struct,
    when,
    zeroifnull,
)

from leadtime.functions.columns import alias_columns
from leadtime.functions.geo import haversine_km
from leadtime.functions.numbers import finite
from leadtime.functions.text import normalize_name
from leadtime.operators.frames import first_per_key
from leadtime.operators.joins import lookup_join
from leadtime.sources.schemas import GEOLOCATION_ROW_COLUMN
from leadtime.sources.scratch import materialize_if_large

ROW = GEOLOCATION_ROW_COLUMN
ZIP = "geolocation_zip_code_prefix"
LAT, LNG = "geolocation_lat", "geolocation_lng"
CITY = "geolocation_city"
STATE = "geolocation_state"


def centroids(points: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each ZIP's ``point_count`` and the mean ``lat`` and ``lng`` of its finite coordinates."""
    return (
        points.filter(isnotnull(ZIP))
        .groupBy(col(ZIP).alias("zip_code_prefix"))
        .agg(
            *alias_columns(
                point_count=count("*"), lat=avg(finite(LAT)), lng=avg(finite(LNG))
            ),
            *extra_aggs,
        )
    )


def first_point_per_zip(points: DataFrame) -> DataFrame:
    """Return the ``lat`` and ``lng`` of each ZIP's first point in export order."""
    first_points = first_per_key(points.select(ROW, ZIP, LAT, LNG), [ZIP], ROW).drop(
        ROW
    )
    return first_points.withColumnsRenamed(
        {ZIP: "zip_code_prefix", LAT: "lat", LNG: "lng"}
    )


def rename_locations_for_role(locations: DataFrame, role: str) -> DataFrame:
    """Select the ZIP location columns, prefixed with ``role`` (``customer`` or ``seller``)."""
    return locations.select(
        *(
            col(name).alias(f"{role}_{name}")
            for name in ("zip_code_prefix", "lat", "lng")
        )
    )


def compute_centroid_distances(points: DataFrame) -> DataFrame:
    """Compute the km from each ZIP's centroid to its first and farthest points, ignoring out-of-range coordinates."""
    valid_points = points.filter(
        isnotnull(ZIP) & col(LAT).between(-90, 90) & col(LNG).between(-180, 180)
    )
    zip_centroids = materialize_if_large(centroids(valid_points).drop("point_count"))
    return (
        lookup_join(
            valid_points.withColumnRenamed(ZIP, "zip_code_prefix"),
            zip_centroids,
            "zip_code_prefix",
        )
        .withColumn("gap", haversine_km("lat", "lng", LAT, LNG))
        .groupBy("zip_code_prefix")
        .agg(
            count("*").alias("point_count"),
            F.round(min_by("gap", ROW), 3).alias("first_gap_km"),
            F.round(F.max("gap"), 3).alias("max_gap_km"),
        )
    )


def group_city_spellings(points: DataFrame) -> DataFrame:
    """Group city spellings by state and normalized ``city_key``, and find the most common spelling."""
    counts = points.filter(isnotnull(CITY)).groupBy(STATE, CITY, ZIP).count()
    # The grouping sets yield one row per spelling, which holds its point count, and one row per spelling and ZIP.
    spellings = counts.groupingSets(
        [[STATE, CITY], [STATE, CITY, ZIP]], STATE, CITY, ZIP
    ).agg(when(grouping(ZIP) == 1, F.sum("count")).alias("points"))
    return (
        spellings.groupBy(STATE, normalize_name(CITY).alias("city_key"))
        .agg(
            F.sum("points").alias("point_count"),
            count_distinct(ZIP).alias("zip_count"),
            count("points").alias("spelling_count"),
            min_by(CITY, struct(-zeroifnull("points"), CITY)).alias("common_spelling"),
        )
        .filter(col("city_key") != "")
    )
