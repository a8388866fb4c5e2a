"""Resumable release pipeline: data preparation, model registration, batch scoring and the monitoring backfill."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from leadtime.config import Config, ConfigSource
from leadtime.functions.columns import alias_columns
from leadtime.model.registry import ModelRegistry
from leadtime.operators.frames import union_all
from leadtime.plans.monitoring import backfill, get_metrics_table
from leadtime.plans.preparation import read_features, write_merged, write_splits
from leadtime.plans.scoring import write_predictions
from leadtime.plans.tuning import production_model, register_best
from leadtime.sources.csv_files import read_csv
from leadtime.sources.files import join_path, is_complete, list_names, write_text
from leadtime.sources.schemas import SCORED_SCHEMA

log = logging.getLogger(__name__)

# Stages in execution order, mapped to the outputs they write.
STAGE_OUTPUTS = {
    "merge": ("merged",),
    "split": ("train", "valid"),
    "register": ("model_versions",),
    "score": ("predictions",),
    "backfill": ("model_metrics",),
}


@dataclass(frozen=True)
class ReleaseJournal:
    """Records release attempts and their finished stages as empty marker files named ``<attempt>.<stage>.<event>``."""

    spark: SparkSession
    folder: str

    def note(self, attempt: int, stage: str, event: str) -> None:
        write_text(self.spark, join_path(self.folder, f"{attempt}.{stage}.{event}"))

    def last_start(self, stage: str, event: str) -> int:
        """Return the latest attempt number that recorded this event for the stage, or 0 if none did."""
        entries = (name.split(".") for name in list_names(self.spark, self.folder))
        return max(
            (int(attempt) for attempt, *rest in entries if rest == [stage, event]),
            default=0,
        )


def release(spark: SparkSession, config: Config, stop_after: str | None = None) -> None:
    """Run the incomplete stages, up to and including ``stop_after``.

    A stage is rerun if any of its outputs is missing or partially written, or if an upstream stage has been rerun
    since it finished. A work directory holds a single release, so each new release needs a new directory.
    """
    if stop_after not in (None, *STAGE_OUTPUTS):
        raise ValueError(
            f"unknown stage {stop_after!r}; choose from {', '.join(STAGE_OUTPUTS)}"
        )
    journal = ReleaseJournal(spark, config.path("release_journal"))
    registry = ModelRegistry(spark, config.work_dir)
    attempt = journal.last_start("release", "begun") + 1
    journal.note(attempt, "release", "begun")
    get_model = cache(lambda: production_model(spark, config))

    def is_registered() -> bool:
        """Check the registry directly: registration appends, so it must not rerun even if a crash left it unjournaled."""
        return registry.has_version_since(config.model_name, config.path("train"))

    actions: dict[str, Callable[[], object]] = {
        "merge": lambda: write_merged(spark, config),
        "split": lambda: write_splits(spark, config),
        "register": lambda: is_registered() or register_best(spark, config),
        "score": lambda: write_predictions(
            get_model(),
            read_features(spark, config, "merged"),
            config.path("predictions"),
        ),
        "backfill": lambda: backfill(spark, config, model=get_model()),
    }

    def outputs_are_complete(stage: str) -> bool:
        return (
            is_registered()
            if stage == "register"
            else is_complete(spark, *map(config.path, STAGE_OUTPUTS[stage]))
        )

    upstream_attempt = 1
    for stage, action in actions.items():
        if journal.last_start(
            stage, "finished"
        ) >= upstream_attempt and outputs_are_complete(stage):
            log.info("start %d skips %s, which is complete", attempt, stage)
        else:
            action()
            journal.note(attempt, stage, "finished")
        upstream_attempt = journal.last_start(stage, "finished")
        if stage == stop_after:
            break


def summarize_release_outputs(spark: SparkSession, config: Config) -> DataFrame:
    """Return the row count of each output of a finished release and the attempt that wrote it."""
    journal = ReleaseJournal(spark, config.path("release_journal"))
    predictions_schema = StructType(
        [SCORED_SCHEMA[name] for name in (*config.features.columns, "prediction")]
    )
    outputs = {
        name: read_features(spark, config, name)
        for name in ("merged", "train", "valid")
    } | {
        "model_versions": ModelRegistry(spark, config.work_dir).versions(),
        "predictions": read_csv(spark, config.path("predictions"), predictions_schema),
        "model_metrics": get_metrics_table(spark, config).read(),
    }
    return union_all(
        outputs[name].agg(
            *alias_columns(output_name=lit(name), row_count=count("*")),
            lit(journal.last_start(stage, "finished")).alias("written_by"),
        )
        for stage, names in STAGE_OUTPUTS.items()
        for name in names
    )


def release_run(spark: SparkSession, source: ConfigSource) -> DataFrame:
    """Run a release in two attempts: the first stops after model registration and the second resumes from there."""
    config = Config.one_off(spark, source)
    release(spark, config, stop_after="register")
    release(spark, config)
    return summarize_release_outputs(spark, config)
