"""ZIP locations, geolocation quality checks and delivery region clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from leadtime.config import ConfigSource, get_data_folder
from leadtime.operators.clustering import assign_clusters
from leadtime.operators.joins import lookup_join
from leadtime.operators.locations import (
    ROW,
    ZIP,
    centroids,
    group_city_spellings,
    compute_centroid_distances,
)
from leadtime.sources.scratch import materialize, materialize_if_large


def zip_centroids(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the centroid of each ZIP. Duplicate points and outliers are not removed."""
    return centroids(get_data_folder(spark, source).table("geolocation"))


def zip_first_location(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return the first exported row of each ZIP, unchanged. Rows with a null ZIP form one group.

    Finding the minimum row numbers and then semi-joining on them avoids the sort-based aggregation that Spark uses for
    string columns, which would sort all rows.
    """
    points = get_data_folder(spark, source).table("geolocation")
    first_row_numbers = materialize_if_large(
        points.groupBy(ZIP).agg(F.min(ROW).alias(ROW)).select(ROW)
    )
    return lookup_join(points, first_row_numbers, ROW, "semi")


def zip_location_gap(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compute the distance from each ZIP's centroid to its first and farthest points.

    Large distances indicate unreliable locations.
    """
    return compute_centroid_distances(
        get_data_folder(spark, source).table("geolocation")
    )


def city_name_variants(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """List each state's cities, grouping spellings that differ only in case, accents or whitespace."""
    return group_city_spellings(get_data_folder(spark, source).table("geolocation"))


def location_clusters(
    spark: SparkSession, source: ConfigSource, regions: int = 10
) -> DataFrame:
    """Cluster customer ZIPs into delivery regions, weighting each ZIP by its customer count."""
    data = get_data_folder(spark, source)
    customer_counts = (
        data.table("shop_customers")
        .groupBy(col("customer_zip_code_prefix").alias("zip_code_prefix"))
        .agg(count("*").alias("customer_count"))
    )
    weighted_centroids = (
        centroids(data.table("geolocation"))
        .drop("point_count")
        .dropna()
        .join(customer_counts, "zip_code_prefix")
    )
    return assign_clusters(
        materialize(weighted_centroids), ["lat", "lng"], "customer_count", regions
    )
