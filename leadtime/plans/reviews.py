"""Customer dissatisfaction analysis based on review scores and review text."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    try_divide,
    when,
)

from leadtime.config import Config, ConfigSource, get_data_folder
from leadtime.functions.columns import alias_columns
from leadtime.functions.times import to_date, parse_timestamp
from leadtime.operators.frames import create_local_df, explode_rows
from leadtime.operators.joins import lookup_join
from leadtime.operators.reviews import get_latest_review_scores
from leadtime.sources.schemas import DOUBLE, LONG, build_schema
from leadtime.sources.scratch import (
    materialize_if_large,
    materialize_with_metrics,
    new_scratch_path,
)
from leadtime.sources.stored import write_table

log = logging.getLogger(__name__)

HIGHEST_NEGATIVE, LOWEST_POSITIVE = 2, 4
TEST_START_DATE = date(2017, 6, 1)
EVALUATION_SCHEMA = build_schema(train_rows=LONG, test_rows=LONG, area_under_roc=DOUBLE)


def score_reviews(
    spark: SparkSession, config: Config, first_test_day: date = TEST_START_DATE
) -> DataFrame:
    """Overwrite ``scored_reviews`` with each distinct review that has text and its predicted probability of a low score.

    The model is trained on reviews created before ``first_test_day``. Predictions are null unless those include both
    negative and non-negative reviews. The ROC AUC on all other reviews is written to ``review_separation``.
    """
    text = concat_ws(" ", "review_comment_title", "review_comment_message")
    split = when(
        to_date(parse_timestamp("review_creation_date")) < first_test_day, "train"
    ).otherwise("test")
    text_reviews_df = (
        config.data(spark)
        .table("order_reviews")
        .filter(text.rlike(r"\p{L}"))
        .distinct()
    )
    is_train = col("split") == "train"
    reviews_df, counts = materialize_with_metrics(
        text_reviews_df.select(
            "review_id",
            "order_id",
            "review_score",
            *alias_columns(review_text=text, split=split),
        ),
        train=count_if(is_train),
        test=count_if(~is_train),
        train_negative=count_if(is_train & _is_negative()),
        test_negative=count_if(~is_train & _is_negative()),
    )
    can_train, can_evaluate = (
        0 < counts[f"{name}_negative"] < counts[name] for name in ("train", "test")
    )
    if can_train:
        reviews_df = _add_dissatisfaction_score(reviews_df, is_train)
    else:
        reviews_df = reviews_df.withColumn("dissatisfaction", lit(None).cast("double"))
    is_hidden_complaint = (
        (col("review_score") >= LOWEST_POSITIVE) & (col("dissatisfaction") > 0.5)
    ).eqNullSafe(True)
    scored_df = write_table(
        reviews_df.withColumn("hidden_complaint", is_hidden_complaint),
        config.path("scored_reviews"),
    )

    test_df = scored_df.filter(~is_train).withColumn(
        "label", _is_negative().cast("double")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="dissatisfaction")
    auc = evaluator.evaluate(test_df) if can_train and can_evaluate else None
    write_table(
        create_local_df(
            spark, [(counts["train"], counts["test"], auc)], EVALUATION_SCHEMA
        ),
        config.path("review_separation"),
    )
    log.info("area under the ROC curve on %d test reviews: %s", counts["test"], auc)
    return scored_df


def review_text_dissatisfaction(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Score each review's text for dissatisfaction and flag negative text that accompanies a high review score."""
    return score_reviews(spark, Config.one_off(spark, source))


def negative_review_hotspots(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Aggregate negative reviews by customer state, seller and category. ``lift`` is the segment rate over the overall rate."""
    data = get_data_folder(spark, source)
    reviewed_orders_df = data.table("shop_orders").join(
        get_latest_review_scores(data.table("order_reviews")), "order_id"
    )
    reviewed_orders_df = materialize_if_large(
        reviewed_orders_df.select("order_id", "customer_id", "review_score")
    )
    customers_df = data.table("shop_customers").select(
        "customer_id", col("customer_state").alias("segment")
    )
    by_state_df = lookup_join(
        reviewed_orders_df, customers_df, "customer_id", "left"
    ).withColumn("dimension", lit("customer_state"))

    category_col = "product_category_name"
    items_df = data.table("order_items")
    products_df = lookup_join(
        data.table("products"), data.table("category_translation"), category_col, "left"
    )
    products_df = products_df.select(
        "product_id",
        coalesce("product_category_name_english", category_col).alias("category"),
    )
    seller_segment = {"dimension": lit("seller"), "segment": col("seller_id")}
    category_segment = {"dimension": lit("category"), "segment": col("category")}
    segments_df = lookup_join(items_df, products_df, "product_id", "left").select(
        "order_id", explode_rows(seller_segment, category_segment)
    )
    by_item_df = lookup_join(
        segments_df.distinct(), reviewed_orders_df, "order_id", keys_from=items_df
    )

    negative_rate = avg(_is_negative().cast("int"))
    segment_stats_df = (
        by_state_df.unionByName(by_item_df)
        .groupBy("dimension", "segment")
        .agg(
            *alias_columns(
                order_count=count("*"), negative_count=count_if(_is_negative())
            ),
            *alias_columns(mean_score=avg("review_score"), share=negative_rate),
        )
    )
    return segment_stats_df.withColumn(
        "lift", try_divide("share", reviewed_orders_df.agg(negative_rate).scalar())
    ).drop("share")


def _is_negative() -> Column:
    return col("review_score") <= HIGHEST_NEGATIVE


def _add_dissatisfaction_score(reviews_df: DataFrame, is_train: Column) -> DataFrame:
    """Score reviews with logistic regression on binary word and symbol features, normalized for text length."""
    tokens = regexp_extract_all(
        lower("review_text"), lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0
    )
    labeled_df = reviews_df.withColumns(
        {"words": tokens, "label": _is_negative().cast("double")}
    )
    stages = [
        HashingTF(
            inputCol="words", outputCol="present", numFeatures=2**16, binary=True
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(maxIter=20, regParam=0.01),
    ]
    # Save and reload the model: a freshly fitted one references its SparkSession, which cannot be serialized to tasks.
    model_path = new_scratch_path(reviews_df.sparkSession, "review-model")
    Pipeline(stages=stages).fit(labeled_df.filter(is_train)).save(model_path)
    scored_df = PipelineModel.load(model_path).transform(labeled_df)
    return scored_df.select(
        *reviews_df.columns, vector_to_array("probability")[1].alias("dissatisfaction")
    )
