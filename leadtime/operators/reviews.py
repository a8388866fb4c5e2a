"""Resolve duplicate or conflicting reviews to one score per order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, max_by, struct

from leadtime.functions.times import parse_timestamp


def get_latest_review_scores(reviews: DataFrame) -> DataFrame:
    """Return the ``review_score`` of each order's most recently answered review.

    Malformed answer timestamps sort earliest, and ties are broken by taking the lowest score.
    """
    sort_key = struct(
        parse_timestamp("review_answer_timestamp"), bitwise_not("review_score")
    )
    return reviews.groupBy("order_id").agg(
        max_by("review_score", sort_key).alias("review_score")
    )
