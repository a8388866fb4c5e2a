"""Test the regressor on synthetic deliveries with known delivery times."""

import math
import random
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from leadtime.config import Config, FeatureSpec, GBTParams
from leadtime.model.encoding import FOLD, out_of_fold_encoding
from leadtime.model.regressor import DeliveryModel, TrainingSet
from leadtime.plans import training
from leadtime.session import session_settings
from leadtime.sources.schemas import FEATURES_SCHEMA
from tests.support import LARGE_CLUSTER_CONF, INF, NAN, assert_rows_equal, create_df

SMALL_MODEL_SETTINGS = GBTParams(iterations=3, learning_rate=0.5, depth=3)


def generate_deliveries(spark, count, seed, purchase_date=date(2017, 3, 1)):
    """Generate deliveries where odd seller ZIPs add 10 days and northern customers add 5, with +/-1 day of noise. Longitude is constant."""
    rng = random.Random(seed)
    locations = [(rng.randrange(1000, 1100), rng.uniform(-30, 0)) for _ in range(count)]
    rows = [
        (
            zip_code,
            lat,
            -46.0,
            3 + zip_code % 2 * 10 + (lat > -15) * 5 + rng.randint(-1, 1),
            purchase_date,
        )
        for zip_code, lat in locations
    ]
    return create_df(spark, FEATURES_SCHEMA.toDDL(), rows)


@pytest.fixture(scope="module")
def splits(spark):
    return {
        "train": generate_deliveries(spark, 2000, 1),
        "valid": generate_deliveries(spark, 500, 2, date(2017, 4, 9)),
    }


@pytest.fixture(scope="module")
def examples(splits):
    return TrainingSet(splits["train"])


@pytest.fixture(scope="module")
def model(examples):
    return examples.fit(SMALL_MODEL_SETTINGS)


def test_predictions_are_finite_for_null_unseen_and_extreme_features(spark, model):
    rows = [
        (zip_code, lat, lng)
        for zip_code in (1001, -7, None)
        for lat in (-20.0, None, NAN, 1e300)
        for lng in (None, -INF)
    ]
    features_df = create_df(
        spark,
        "seller_zip_code_prefix long, customer_lat double, customer_lng double",
        rows,
    )
    predictions = model.predict(features_df).collect()
    assert_rows_equal([row[:3] for row in predictions], rows)
    assert all(math.isfinite(row.prediction) for row in predictions)


def test_predict_reports_missing_feature_column(model, splits):
    with pytest.raises(ValueError, match=r"lacks the column\(s\) customer_lng"):
        model.predict(splits["valid"].drop("customer_lng"))


def test_model_is_independent_of_row_order_and_join_strategy(spark, model, splits):
    with session_settings(spark, LARGE_CLUSTER_CONF):
        refitted_model = TrainingSet(splits["train"].repartition(7)).fit(
            SMALL_MODEL_SETTINGS
        )
        predictions = refitted_model.predict(splits["valid"]).collect()
    assert_rows_equal(predictions, model.predict(splits["valid"]))


def test_training_includes_duplicates_and_rows_with_null_features(spark):
    data = [(None, 1.0)] * 90 + [(NAN, 11.0)] * 10 + [(None, None), (None, INF)]
    data = create_df(spark, "x double, days double", data)
    training_set = TrainingSet(data, FeatureSpec((), ("x",), "days"))
    model = training_set.fit(SMALL_MODEL_SETTINGS)
    assert training_set.row_count == 100
    assert_rows_equal(model.predict(data).select("prediction").distinct(), [(2.0,)])
    assert model.importances() == {"x": 0}


def test_rejects_empty_training_set(splits):
    with pytest.raises(ValueError, match="no training row"):
        TrainingSet(splits["train"].filter("delivery_time > 99"))


def test_target_encoding_excludes_own_fold(spark):
    rng = random.Random(3)
    fold_stats = [
        (name, rng.randrange(3), rng.randint(1, 4), rng.randrange(50))
        for name in ["a", "b", None] * 12
    ]
    fold_stats.append(("alone", 0, 5, 500))
    out_of_fold_rows = {
        (name, fold): [row for row in fold_stats if row[0] == name and row[1] != fold]
        for name, fold, *_ in fold_stats
    }
    expected = [
        (*key, (sum(r[3] for r in rows) + 7.5) / (sum(r[2] for r in rows) + 1))
        for key, rows in out_of_fold_rows.items()
    ]
    df = create_df(
        spark, f"name string, {FOLD} int, weight long, target_sum long", fold_stats
    )
    assert_rows_equal(out_of_fold_encoding(df, "name", 7.5), expected)


def simulate_interrupted_save(model, path):
    with patch(
        "leadtime.model.regressor.write_table", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        model.save(path)


def test_save_load_round_trip_ignores_incomplete_saves(spark, model, splits, tmp_path):
    (tmp_path / "notes.txt").touch()
    simulate_interrupted_save(model, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no complete model"):
        DeliveryModel.load(spark, str(tmp_path))
    model.save(tmp_path.as_uri())
    simulate_interrupted_save(model, str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
    assert_rows_equal(
        DeliveryModel.load(spark, str(tmp_path)).predict(splits["valid"]),
        model.predict(splits["valid"]),
    )


def test_retraining_overwrites_saved_model_without_affecting_loaded_model(
    spark, config, model, splits
):
    delayed_df = splits["train"].withColumn("delivery_time", col("delivery_time") + 100)
    model.save(config.path("model"))
    loaded_model = training.fit_and_save(spark, config, delayed_df, reuse=True)
    training.fit_and_save(spark, config, delayed_df)
    assert (
        loaded_model.encoder.prior
        < 100
        < DeliveryModel.load(spark, config.path("model")).encoder.prior
    )
    assert_rows_equal(
        loaded_model.predict(splits["valid"]), model.predict(splits["valid"])
    )


def test_partially_saved_model_is_not_reused(spark, config, model, splits):
    simulate_interrupted_save(model, config.path("model"))
    training.fit_and_save(spark, config, splits["valid"], reuse=True)
    assert DeliveryModel.load(spark, config.path("model")).encoder.train_rows == 500


def test_feature_importance_ranks_predictive_features_first(spark, model):
    first, second, last = training.build_importance_table(
        spark, model.spec, model.importances()
    ).collect()
    assert (first.feature, first.kind, second.feature) == (
        "seller_zip_code_prefix",
        "categorical",
        "customer_lat",
    )
    assert first.importance + second.importance == pytest.approx(100)
    assert tuple(last) == ("customer_lng", "numerical", 0, 3)


@pytest.mark.parametrize(
    ("study", "count"),
    [
        (training.train_model, 2),
        (training.rolling_backtest, 3),
        (training.wide_model_fit, 1),
    ],
)
def test_models_beat_mean_baseline_on_sample_data(spark, sample_shop, study, count):
    rows = study(spark, sample_shop).collect()
    assert len(rows) == count
    assert all(
        row.rmse < 0.9 * row.baseline_rmse and not row.asDict().get("changed_rows")
        for row in rows
    )


def test_wide_model_uses_configured_gbt_params(spark, sample_shop):
    importance_df = training.feature_importance(
        spark, Config(sample_shop, trees=GBTParams(iterations=1, depth=1))
    )
    assert_rows_equal(
        importance_df.select("importance_rank", "importance"),
        enumerate([100.0] + [0.0] * 5, 1),
    )
    assert {row.feature for row in importance_df.collect()} == set(
        training.WIDE_FEATURES.columns
    )
