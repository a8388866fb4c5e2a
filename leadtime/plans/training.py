"""Training and diagnostics for the delivery time model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from leadtime.config import Config, FeatureSpec, ConfigSource, GBTParams
from leadtime.functions.aggregates import rmse
from leadtime.functions.columns import alias_columns
from leadtime.model.encoding import (
    ordered_target_encoding,
    smoothed_target_mean,
    aggregate_target_sums,
)
from leadtime.model.evaluation import error_measures, evaluate, unmeasured
from leadtime.model.regressor import DeliveryModel, TrainingSet
from leadtime.operators.frames import (
    fill_missing_keys,
    labels,
    create_local_df,
    union_all,
)
from leadtime.operators.orders import DELIVERY_DAYS_COLUMN
from leadtime.operators.weeks import is_in_period
from leadtime.plans.exploration import exploration_table
from leadtime.plans.preparation import (
    CUSTOMER_ZIP,
    SELLER_ZIP,
    feature_rows,
    union_splits,
    split_by_date,
    read_splits,
)
from leadtime.session import run_concurrently
from leadtime.sources.schemas import DOUBLE, INT, TEXT, build_schema
from leadtime.sources.scratch import materialize

WIDE_FEATURES = FeatureSpec(
    categorical=(SELLER_ZIP, CUSTOMER_ZIP, "purchase_weekday_name"),
    numerical=("customer_lat", "customer_lng", "price"),
)
CURVE_TREE_SETTINGS = GBTParams(iterations=100, learning_rate=0.1, depth=4)
BACKTEST_MONTHS = (date(2017, 5, 1), date(2017, 6, 1), date(2017, 7, 1))


def fit_and_save(
    spark: SparkSession, config: Config, train_df: DataFrame, reuse: bool = False
) -> DeliveryModel:
    """Fit the configured model and save it as ``model``. With ``reuse``, load a complete saved model if one exists."""
    if reuse and DeliveryModel.is_saved(spark, config.path("model")):
        return DeliveryModel.load(spark, config.path("model"))
    model = TrainingSet(train_df, config.features).fit(config.trees)
    model.save(config.path("model"))
    return model


def train(
    spark: SparkSession,
    config: Config,
    reuse: bool = False,
    splits: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Fit and save the model, then evaluate a reloaded copy on both splits, which default to the stored ones.

    ``changed_rows`` counts the predictions that differ after the save/load round trip, and should be 0.
    """
    splits = splits or read_splits(spark, config)
    fitted_model = fit_and_save(spark, config, splits["train"], reuse)
    reloaded_model = DeliveryModel.load(spark, config.path("model"))
    changed_count = count_if(~col("prediction").eqNullSafe(col("before_saving"))).alias(
        "changed_rows"
    )
    scored_df = reloaded_model.predict(
        fitted_model.predict(union_splits(splits), "before_saving")
    )
    metrics_df = scored_df.groupBy("split").agg(
        *error_measures(reloaded_model), changed_count
    )
    return fill_missing_keys(
        labels(spark, "split", splits), metrics_df, ["row_count", "changed_rows"]
    )


def build_splits(spark: SparkSession, config: Config) -> dict[str, DataFrame]:
    """Build the training and validation splits directly from the source tables, for analyses that write no tables."""
    features_df = feature_rows(spark, config).filter(
        is_in_period(config.train) | is_in_period(config.valid)
    )
    return split_by_date(materialize(features_df), config)


def fit_and_evaluate_wide_model(
    train_df: DataFrame, tree_params: GBTParams
) -> tuple[DataFrame, DataFrame]:
    """Fit the wide model on an exploration table and return its training metrics and feature importance table."""
    if train_df.isEmpty():
        metrics_df = unmeasured(train_df)
        importances = dict.fromkeys(WIDE_FEATURES.columns, 0.0)
    else:
        model = TrainingSet(train_df, WIDE_FEATURES).fit(tree_params)
        metrics_df = evaluate(model, train_df)
        importances = model.importances()
    return metrics_df, build_importance_table(
        train_df.sparkSession, WIDE_FEATURES, importances
    )


def build_importance_table(
    spark: SparkSession, spec: FeatureSpec, importances: Mapping[str, float]
) -> DataFrame:
    """Rank features by descending importance, breaking ties by name."""
    ranking = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
    rows = (
        (
            name,
            "categorical" if name in spec.categorical else "numerical",
            importance,
            rank,
        )
        for rank, (name, importance) in enumerate(ranking, 1)
    )
    return create_local_df(
        spark,
        rows,
        build_schema(feature=TEXT, kind=TEXT, importance=DOUBLE, importance_rank=INT),
    )


def compute_error_curve(
    model: DeliveryModel, splits: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute each split's RMSE by tree count. ``is_best`` marks the smallest count with the lowest validation RMSE."""
    spark = splits["train"].sparkSession
    train_errors, valid_errors = run_concurrently(
        spark, model.rmse_by_tree_count, [splits["train"], splits["valid"]]
    )
    is_valid = col("split") == "valid"
    split_stats_df = union_splits(splits).agg(
        *alias_columns(train_rows=count_if(~is_valid), valid_rows=count_if(is_valid)),
        rmse(when(is_valid, col(model.spec.target)), lit(model.encoder.prior)).alias(
            "baseline_rmse"
        ),
    )
    train_curve, valid_curve = (
        lit(errors).cast("array<double>") for errors in (train_errors, valid_errors)
    )
    tree_count = col("tree_count")
    best_tree_count = coalesce(
        array_position(valid_curve, array_min(valid_curve)), lit(1)
    )
    return split_stats_df.withColumn(
        "tree_count", explode(sequence(lit(1), lit(len(train_errors))))
    ).select(
        "tree_count",
        "train_rows",
        "valid_rows",
        *alias_columns(
            train_rmse=element_at(train_curve, tree_count),
            valid_rmse=element_at(valid_curve, tree_count),
        ),
        "baseline_rmse",
        (tree_count == best_tree_count).alias("is_best"),
    )


def backtest(
    features_df: DataFrame,
    months: Sequence[date],
    spec: FeatureSpec,
    tree_params: GBTParams,
) -> DataFrame:
    """Evaluate each month with a new model and encoder, both fitted only on earlier purchases."""
    purchase_date = col("purchase_dt")

    def evaluate_month(month: date) -> DataFrame:
        train_df = features_df.filter(purchase_date < month)
        test_df = features_df.filter(trunc(purchase_date, "month") == month)
        if train_df.isEmpty():
            train_count, metrics_df = 0, unmeasured(test_df)
        else:
            training_set = TrainingSet(train_df, spec)
            train_count = training_set.row_count
            metrics_df = evaluate(training_set.fit(tree_params), test_df)
        count_cols = alias_columns(
            train_rows=lit(train_count).cast("long"), test_rows=col("row_count")
        )
        return metrics_df.select(
            lit(month).alias("month_start"), *count_cols, "rmse", "baseline_rmse"
        )

    return union_all(run_concurrently(features_df.sparkSession, evaluate_month, months))


def train_model(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Train, save and reload the model, and return its metrics on the training months and the validation month."""
    config = Config.one_off(spark, source)
    return train(spark, config, splits=build_splits(spark, config))


def encode_categories(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Target-encode each seller ZIP as its smoothed mean delivery days on training rows, with row counts per split."""
    config = Config.of(source)
    in_train = is_in_period(config.train)
    in_valid = is_in_period(config.valid)
    sums_df = materialize(
        feature_rows(spark, config)
        .filter(in_train | in_valid)
        .groupBy(SELLER_ZIP)
        .agg(
            *alias_columns(
                train_rows=count_if(in_train), valid_rows=count_if(in_valid)
            ),
            F.sum(when(in_train, col(DELIVERY_DAYS_COLUMN))).alias("target_sum"),
        )
    )
    prior = sums_df.agg(try_divide(F.sum("target_sum"), F.sum("train_rows"))).scalar()
    return sums_df.withColumn(
        "encoded", smoothed_target_mean(col("target_sum"), col("train_rows"), prior)
    ).drop("target_sum")


def ordered_category_encoding(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Target-encode each seller ZIP per training day using only earlier days, to avoid target leakage."""
    config = Config.of(source)
    train_df = split_by_date(feature_rows(spark, config), config)["train"]
    daily_sums_df = materialize(
        aggregate_target_sums(
            train_df, [SELLER_ZIP, "purchase_dt"], DELIVERY_DAYS_COLUMN
        )
    )
    prior = daily_sums_df.agg(F.sum("target_sum") / F.sum("weight")).scalar()
    return ordered_target_encoding(daily_sums_df, SELLER_ZIP, "purchase_dt", prior)


def wide_model_fit(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Return the training error of an exploratory six-feature model. No rows are held out, so it is optimistic."""
    metrics_df, _ = fit_and_evaluate_wide_model(
        _build_wide_features(spark, source), Config.of(source).trees
    )
    return metrics_df


def feature_importance(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Rank the six exploration features by their importance in the wide model."""
    _, importances_df = fit_and_evaluate_wide_model(
        _build_wide_features(spark, source), Config.of(source).trees
    )
    return importances_df


def boosting_curve(
    spark: SparkSession,
    source: ConfigSource,
    tree_params: GBTParams = CURVE_TREE_SETTINGS,
) -> DataFrame:
    """Return training and validation error per boosting iteration, to help choose the number of trees."""
    config = Config.of(source)
    splits = build_splits(spark, config)
    return compute_error_curve(
        TrainingSet(splits["train"], config.features).fit(tree_params), splits
    )


def rolling_backtest(
    spark: SparkSession, source: ConfigSource, months: Sequence[date] = BACKTEST_MONTHS
) -> DataFrame:
    """Run an expanding-window backtest, retraining the model each month and evaluating it on the following month."""
    config = Config.of(source)
    return backtest(
        materialize(feature_rows(spark, config)), months, config.features, config.trees
    )


def _build_wide_features(spark: SparkSession, source: ConfigSource) -> DataFrame:
    return materialize(
        exploration_table(spark, source).select(
            *WIDE_FEATURES.columns, DELIVERY_DAYS_COLUMN
        )
    )
