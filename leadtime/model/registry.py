"""Model registry backed by a versions table, with one artifact directory per model version."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import BooleanType

from leadtime.model.regressor import DeliveryModel
from leadtime.operators.frames import create_local_df
from leadtime.sources.files import join_path, is_up_to_date
from leadtime.sources.schemas import INT, TEXT, build_schema
from leadtime.sources.stored import (
    partition_path,
    read_or_empty,
    write_partition,
    write_table,
)

VERSIONS_SCHEMA = build_schema(
    model_name=TEXT, version=INT, run_id=TEXT, model_path=TEXT, candidate=BooleanType()
)
PROMOTIONS_SCHEMA = build_schema(model_name=TEXT, version=INT)


@dataclass(frozen=True)
class ModelRegistry:
    """Registry of the models in a working directory. Concurrent registration of the same model name is unsupported."""

    spark: SparkSession
    folder: str

    def versions(self) -> DataFrame:
        return read_or_empty(
            self.spark, join_path(self.folder, "model_versions"), VERSIONS_SCHEMA
        )

    def latest(self, name: str) -> Row | None:
        return _get_latest_version(self.versions(), name)

    def of_run(self, name: str, run_id: str) -> Row | None:
        return _get_latest_version(
            self.versions().filter(col("run_id") == run_id), name
        )

    def production(self, name: str, before: int | None = None) -> Row | None:
        """Return the latest non-candidate or promoted version, optionally limited to versions below ``before``."""
        versions_df = (
            self.versions()
            if before is None
            else self.versions().filter(col("version") < before)
        )
        promotions_df = read_or_empty(
            self.spark, join_path(self.folder, "model_promotions"), PROMOTIONS_SCHEMA
        )
        promoted_df = versions_df.join(promotions_df, PROMOTIONS_SCHEMA.names, "semi")
        return _get_latest_version(
            versions_df.filter("candidate IS NOT TRUE").unionByName(promoted_df), name
        )

    def promote(self, entry: Row) -> None:
        """Promote a registered candidate, making it eligible for production."""
        promotion_df = create_local_df(
            self.spark, [(entry.model_name, entry.version)], PROMOTIONS_SCHEMA
        )
        write_partition(
            promotion_df,
            join_path(self.folder, "model_promotions"),
            entry=f"{entry.model_name}-{entry.version}",
        )

    def has_version_since(self, name: str, table_path: str) -> bool:
        """Return whether the model's latest version was registered after the table was last written."""
        latest = self.latest(name)
        return latest is not None and is_up_to_date(
            self.spark, self._entry_path(name, latest.version), table_path
        )

    def register(
        self, name: str, model: DeliveryModel, run_id: str, candidate: bool = False
    ) -> Row:
        """Register the model as the next version once fully saved. A ``candidate`` is not served until promoted."""
        latest = self.latest(name)
        version = latest.version + 1 if latest else 1
        path = join_path(
            self.folder, "models", quote(name, safe=""), f"version-{version}"
        )
        model.save(path)
        entry = Row(
            model_name=name,
            version=version,
            run_id=run_id,
            model_path=path,
            candidate=candidate,
        )
        write_table(
            create_local_df(self.spark, [entry], VERSIONS_SCHEMA),
            self._entry_path(name, version),
        )
        return entry

    def _entry_path(self, name: str, version: int) -> str:
        return partition_path(
            join_path(self.folder, "model_versions"), entry=f"{name}-{version}"
        )


def _get_latest_version(versions_df: DataFrame, name: str) -> Row | None:
    return (
        versions_df.filter(col("model_name") == name).orderBy(desc("version")).first()
    )
