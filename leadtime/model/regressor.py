"""Gradient-boosted regression trees with squared loss, over numerical and target-encoded categorical features."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    pmod,
    var_pop,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from leadtime.config import FeatureSpec, GBTParams
from leadtime.functions.aggregates import total, weighted_mean
from leadtime.functions.columns import column
from leadtime.functions.numbers import finite, is_finite
from leadtime.model.encoding import (
    FOLD,
    FOLDS,
    full_encoding,
    out_of_fold_encoding,
    aggregate_target_sums,
)
from leadtime.operators.joins import lookup_join
from leadtime.operators.layout import repartition_for_fitting
from leadtime.sources.files import join_path, exists, list_names, read_text, write_text
from leadtime.sources.schemas import DOUBLE
from leadtime.sources.scratch import materialize_if_large, materialize_with_metrics
from leadtime.sources.stored import read_table, write_table

log = logging.getLogger(__name__)

MANIFEST_FILE = "manifest.json"
MAX_BINS = 64
# Spark's trees have no L2 leaf regularization. Approximate it with a minimum leaf size that excludes leaves the
# penalty would shrink by more than about 10%.
LEAF_ROWS_PER_PENALTY = 10
# Spark requires minWeightFractionPerNode to be below 0.5.
MAX_LEAF_FRACTION = 0.49


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted preprocessing state for building feature vectors, including for nulls and unseen categories."""

    spec: FeatureSpec
    schema: StructType
    prior: float
    means: Mapping[str, float]
    encodings: Mapping[str, DataFrame]
    train_rows: int | None

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Add the ``_features`` vector column.

        Unseen categories get the target mean. Null and non-finite numbers are imputed with their training mean.
        """
        require_columns(rows, self.spec.columns)
        encoded_df, feature_cols = rows, []
        for name, encoding_df in self.encodings.items():
            join_keys = [key for key in encoding_df.columns if key != "encoded"]
            encoded_col = f"_input_{len(feature_cols)}"
            encoding_df = encoding_df.withColumnRenamed("encoded", encoded_col)
            encoded_df = lookup_join(
                encoded_df,
                encoding_df,
                join_keys,
                "left",
                nulls_match=True,
                keys_from=rows,
            )
            feature_cols.append(coalesce(encoded_col, lit(self.prior)))
        for name in self.spec.numerical:
            feature_cols.append(
                coalesce(
                    _numeric_feature(name), lit(self.means[name]).cast("float")
                ).cast("double")
            )
        return encoded_df.select(
            *map(column, rows.columns),
            array_to_vector(array(*feature_cols)).alias("_features"),
        )


@dataclass(frozen=True)
class DeliveryModel:
    """A fitted GBT model and the feature encoder it was trained with."""

    encoder: FeatureEncoder
    trees: GBTRegressionModel

    @property
    def spec(self) -> FeatureSpec:
        return self.encoder.spec

    def predict(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a finite, unrounded prediction to every row, based only on the feature columns."""
        features_df = self.encoder.with_vector(rows.drop(output_col))
        return self.trees.transform(
            features_df, {self.trees.predictionCol: output_col}
        ).drop("_features")

    def importances(self) -> dict[str, float]:
        """Return feature importances as percentages of the squared error reduction; all 0 if no tree splits."""
        return dict(
            zip(
                self.spec.columns,
                (100 * self.trees.featureImportances.toArray()).tolist(),
            )
        )

    def rmse_by_tree_count(self, rows: DataFrame) -> list[float | None]:
        """Return the RMSE after each boosting iteration.

        Each distinct feature combination is scored once. The target variance within each combination is added back
        as irreducible error.
        """
        points_df = _aggregate_by_features(
            rows, self.spec, var_pop(self.spec.target).alias("variance")
        )
        points_df, metrics = materialize_with_metrics(
            points_df, variance=weighted_mean("variance", "weight")
        )
        if metrics["variance"] is None:
            return [None] * self.trees.getNumTrees
        mse_by_iteration = self.trees.evaluateEachIteration(
            _with_label(self.encoder.with_vector(points_df)), "squared"
        )
        return [math.sqrt(mse + metrics["variance"]) for mse in mse_by_iteration]

    def save(self, path: str) -> None:
        """Save this as the current model at ``path``. Concurrent saves to the same path are unsupported.

        Each save goes to a new numbered directory and is committed by writing its manifest last. An interrupted save
        therefore leaves the previous model intact, and jobs that already loaded that model can keep using it.
        """
        encoder = self.encoder
        spark = SparkSession.active()
        save_dir = _save_folder_path(
            path, max(_list_save_numbers(spark, path), default=0) + 1
        )
        self.trees.write().save(join_path(save_dir, "trees"))
        for index, encoding_df in enumerate(encoder.encodings.values()):
            write_table(encoding_df, join_path(save_dir, f"encoding-{index}"))
        manifest = {"spec": asdict(self.spec), "schema": encoder.schema.jsonValue()}
        manifest |= {
            "prior": encoder.prior,
            "means": dict(encoder.means),
            "train_rows": encoder.train_rows,
        }
        write_text(
            spark, join_path(save_dir, MANIFEST_FILE), json.dumps(manifest, indent=2)
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return _find_latest_complete_save(spark, path) is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DeliveryModel:
        save_dir = _find_latest_complete_save(spark, path)
        if save_dir is None:
            raise FileNotFoundError(f"no complete model at {path}")
        manifest = json.loads(read_text(spark, join_path(save_dir, MANIFEST_FILE)))
        spec = FeatureSpec(**manifest["spec"])
        schema = StructType.fromJson(manifest["schema"])
        encoded_field = StructField("encoded", DOUBLE)
        encodings = {
            name: read_table(
                spark,
                join_path(save_dir, f"encoding-{index}"),
                StructType([schema[name], encoded_field]),
            )
            for index, name in enumerate(spec.categorical)
        }
        encoder = FeatureEncoder(
            spec,
            schema,
            manifest["prior"],
            manifest["means"],
            encodings,
            manifest.get("train_rows"),
        )
        return cls(encoder, GBTRegressionModel.load(join_path(save_dir, "trees")))


class TrainingSet:
    """Training data that is preprocessed once and reused across fits.

    Under squared loss, rows with identical features can be aggregated into one weighted point labelled with their
    mean target without changing any split's gain. Locations are ZIP centroids, so the number of distinct points
    plateaus as the row count grows, and the boosting iterations only scan the aggregated points.
    """

    def __init__(self, rows: DataFrame, spec: FeatureSpec = FeatureSpec()) -> None:
        # Assign folds by feature hash so that the items of one order, which share a target, stay in the same fold.
        fold = pmod(xxhash64(*spec.columns), lit(FOLDS))
        points_df, metrics = materialize_with_metrics(
            _aggregate_by_features(rows, spec).withColumn(FOLD, fold),
            points=count("*"),
            rows=total("weight"),
            target_sum=F.sum("target_sum"),
            **{
                f"mean_{name}": weighted_mean(name, "weight") for name in spec.numerical
            },
        )
        if not metrics["rows"]:
            raise ValueError(f"cannot fit a model: no training row has a {spec.target}")
        self.row_count = metrics["rows"]
        prior = metrics["target_sum"] / metrics["rows"]
        means = {name: metrics[f"mean_{name}"] or 0.0 for name in spec.numerical}

        def build_encoder(encoding_fn) -> FeatureEncoder:
            encodings = {
                name: materialize_if_large(encoding_fn(points_df, name, prior))
                for name in spec.categorical
            }
            return FeatureEncoder(
                spec,
                rows.select(*spec.columns).schema,
                prior,
                means,
                encodings,
                self.row_count,
            )

        self.encoder = build_encoder(full_encoding)
        examples_df = build_encoder(out_of_fold_encoding).with_vector(points_df)
        examples_df = repartition_for_fitting(
            examples_df, spec.columns, metrics["points"]
        )
        self._examples = (
            _with_label(examples_df).select("_features", "label", "weight").checkpoint()
        )

    def fit(self, params: GBTParams = GBTParams()) -> DeliveryModel:
        """Fit a model with ``params.iterations`` trees, without early stopping."""
        min_leaf_rows = params.leaf_regularization * LEAF_ROWS_PER_PENALTY
        if min_leaf_rows > MAX_LEAF_FRACTION * self.row_count:
            log.warning(
                "%d rows are too few for leaves of %g, so smaller ones are allowed",
                self.row_count,
                min_leaf_rows,
            )
        regressor = GBTRegressor(
            featuresCol="_features",
            weightCol="weight",
            lossType="squared",
            maxIter=params.iterations,
            stepSize=params.learning_rate,
            maxDepth=params.depth,
            minWeightFractionPerNode=min(
                min_leaf_rows / self.row_count, MAX_LEAF_FRACTION
            ),
            maxBins=MAX_BINS,
            seed=params.seed,
        )
        return DeliveryModel(self.encoder, regressor.fit(self._examples))


def require_columns(rows: DataFrame, required_cols) -> None:
    if missing_cols := [name for name in required_cols if name not in rows.columns]:
        raise ValueError(
            f"the input lacks the column(s) {', '.join(missing_cols)}; it has {', '.join(rows.columns)}"
        )


def _save_folder_path(path: str, save_number: int) -> str:
    return join_path(path, f"save-{save_number}")


def _list_save_numbers(spark: SparkSession, path: str) -> list[int]:
    name_parts = (name.partition("-") for name in list_names(spark, path))
    return sorted(
        int(number)
        for prefix, _, number in name_parts
        if prefix == "save" and number.isdigit()
    )


def _find_latest_complete_save(spark: SparkSession, path: str) -> str | None:
    """Return the latest save directory with a complete manifest. ``path`` may itself be a save directory."""
    for save_dir in (
        *(
            _save_folder_path(path, number)
            for number in reversed(_list_save_numbers(spark, path))
        ),
        path,
    ):
        if exists(spark, join_path(save_dir, MANIFEST_FILE)) and read_text(
            spark, join_path(save_dir, MANIFEST_FILE)
        ).endswith("\n}"):
            return save_dir
    return None


def _numeric_feature(name: str) -> Column:
    """Cast a feature to float and replace non-finite values with null.

    Single precision is enough for trees and masks the rounding noise in means caused by varying summation order.
    """
    return finite(col(name).cast("float"))


def _with_label(points_df: DataFrame) -> DataFrame:
    return points_df.withColumn("label", col("target_sum") / col("weight"))


def _aggregate_by_features(
    rows: DataFrame, spec: FeatureSpec, *extra_aggs: Column
) -> DataFrame:
    """Group the rows with a finite target by feature combination, using ``aggregate_target_sums``."""
    require_columns(rows, [*spec.columns, spec.target])
    feature_cols = [
        *spec.categorical,
        *(_numeric_feature(name).alias(name) for name in spec.numerical),
    ]
    return aggregate_target_sums(
        rows.filter(is_finite(spec.target)), feature_cols, spec.target, *extra_aggs
    )
