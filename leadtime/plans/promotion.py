"""Champion/challenger promotion: retrain on newer purchases and promote the model only if it performs better."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType

from leadtime.config import Config, ConfigSource
from leadtime.model.evaluation import evaluate
from leadtime.model.registry import ModelRegistry
from leadtime.model.regressor import DeliveryModel, TrainingSet
from leadtime.operators.frames import create_local_df
from leadtime.operators.weeks import filter_to_period
from leadtime.plans.preparation import feature_rows
from leadtime.sources.schemas import DOUBLE, INT, LONG, build_schema
from leadtime.sources.scratch import materialize
from leadtime.sources.stored import write_partition

log = logging.getLogger(__name__)

PROMOTION_SCHEMA = build_schema(
    version=INT,
    train_rows=LONG,
    test_rows=LONG,
    rmse=DOUBLE,
    baseline_rmse=DOUBLE,
    in_production=BooleanType(),
)


def challenge(spark: SparkSession, config: Config) -> DataFrame:
    """Fit a challenger on all purchases before the ``holdout`` period and promote it if its holdout RMSE is strictly lower.

    The challenger uses the configured tree parameters and the production model's features. An empty registry is first
    seeded with the configured model, fitted on the training period. Both versions' metrics and the outcome are written
    to ``promotion_decisions``. Each holdout period has one challenger, so a rerun does not register a duplicate.
    """
    registry = ModelRegistry(spark, config.path())
    model_name = config.model_name
    features_df = materialize(feature_rows(spark, config))

    def fit_and_register(
        train_df: DataFrame, model_config: Config, run_id: str, candidate: bool
    ) -> Row:
        return registry.register(
            model_name,
            TrainingSet(train_df, model_config.features).fit(model_config.trees),
            run_id,
            candidate,
        )

    run_id = f"challenger-{config.holdout.start}"
    challenger = registry.of_run(model_name, run_id)
    champion = registry.production(
        model_name, before=challenger.version if challenger else None
    )
    champion = champion or fit_and_register(
        filter_to_period(features_df, config.train), config, "initial", candidate=False
    )
    models = {champion.version: DeliveryModel.load(spark, champion.model_path)}
    if challenger is None:
        pre_holdout_df = features_df.filter(col("purchase_dt") < config.holdout.start)
        challenger = fit_and_register(
            pre_holdout_df,
            replace(config, features=models[champion.version].spec),
            run_id,
            candidate=True,
        )
    models[challenger.version] = DeliveryModel.load(spark, challenger.model_path)

    metrics = {
        version: evaluate(model, filter_to_period(features_df, config.holdout)).first()
        for version, model in models.items()
    }
    champion_rmse, challenger_rmse = (row.rmse for row in metrics.values())
    winner = (
        challenger
        if None not in (champion_rmse, challenger_rmse)
        and challenger_rmse < champion_rmse
        else champion
    )
    rows = [
        (
            version,
            models[version].encoder.train_rows,
            *metrics[version],
            version == winner.version,
        )
        for version in models
    ]
    decision_df = create_local_df(spark, rows, PROMOTION_SCHEMA)
    decision_df = write_partition(
        decision_df,
        config.path("promotion_decisions"),
        entry=f"{model_name}-{challenger.version}",
    )
    if winner is challenger:
        registry.promote(challenger)
    log.info(
        "production has rmse %s and the challenger %s, so version %d serves",
        champion_rmse,
        challenger_rmse,
        winner.version,
    )
    return decision_df


def retrain_and_promote(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Compare the initial model with a retrained challenger on the holdout month and report which is in production."""
    return challenge(spark, Config.one_off(spark, source))
