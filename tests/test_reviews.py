from leadtime.config import Config
from leadtime.plans.reviews import review_text_dissatisfaction, score_reviews
from tests.support import assert_rows_equal, write_data_folder


def make_review(review_id, score, title, message, created_at="2017-06-01 00:00:00"):
    """Build a synthetic review row."""
    row = {
        "review_id": review_id,
        "order_id": "o",
        "review_score": score,
        "review_creation_date": created_at,
    }
    return row | {"review_comment_title": title, "review_comment_message": message}


TRAINING_REVIEWS = [
    make_review(f"early {n}", score, None, message, "2017-05-31 23:59:59")
    for n in range(10)
    for score, message in ((2, "box was broken"), (3, "box was lovely"))
]


def test_dissatisfaction_is_predicted_from_text_only(spark, tmp_path):
    holdout_reviews = [
        *[make_review("hidden", 4, "Broken", "box", "n/a")] * 2,
        make_review("open", 1, None, "BROKEN BOX"),
        make_review("misleading", 1, "lovely", None),
        make_review("unseen", 5, "", "ünknown"),
        make_review("wordless", 1, "5/5", "😀"),
    ]
    data_dir = write_data_folder(
        tmp_path, order_reviews=TRAINING_REVIEWS + holdout_reviews
    )
    rows = (
        review_text_dissatisfaction(spark, data_dir)
        .filter("split = 'test'")
        .orderBy("review_id")
        .collect()
    )
    hidden, misleading, explicit, unseen = rows
    assert (hidden.review_text, unseen.review_text) == ("Broken box", " ünknown")
    assert (
        hidden.dissatisfaction
        == explicit.dissatisfaction
        > unseen.dissatisfaction
        > misleading.dissatisfaction
    )
    assert hidden.hidden_complaint and not explicit.hidden_complaint


def test_single_class_training_set_yields_null_dissatisfaction(spark, tmp_path):
    scored_df = review_text_dissatisfaction(
        spark, write_data_folder(tmp_path, order_reviews=TRAINING_REVIEWS[:1])
    )
    assert_rows_equal(
        scored_df, [("early 0", "o", 2, "box was broken", "train", None, False)]
    )


def test_holdout_auc_exceeds_threshold_on_sample_data(spark, sample_shop, tmp_path):
    score_reviews(spark, Config(sample_shop, str(tmp_path)))
    assert (
        spark.read.parquet(str(tmp_path / "review_separation")).first().area_under_roc
        > 0.75
    )
