"""Configuration shared by all jobs, loaded from a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import SparkSession

from leadtime.sources.files import join_path
from leadtime.sources.schemas import INPUT_SCHEMAS, MULTI_LINE_TABLES
from leadtime.sources.scratch import new_scratch_path
from leadtime.sources.tables import DataFolder


@dataclass(frozen=True)
class DateRange:
    """A date range, inclusive on both ends unless documented otherwise where it is used."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"date range starts on {self.start}, after its end on {self.end}"
            )

    def mondays(self) -> list[date]:
        """Return the week start dates (Mondays) in the range. The last week may extend past the end date."""
        first_monday = self.start + timedelta(days=-self.start.weekday() % 7)
        return [
            first_monday + timedelta(weeks=week)
            for week in range((self.end - first_monday).days // 7 + 1)
        ]


@dataclass(frozen=True)
class FeatureSpec:
    """Column names of the categorical features, numerical features and prediction target."""

    categorical: tuple[str, ...] = ("seller_zip_code_prefix",)
    numerical: tuple[str, ...] = ("customer_lat", "customer_lng")
    target: str = "delivery_time"

    def __post_init__(self) -> None:
        object.__setattr__(self, "categorical", tuple(self.categorical))
        object.__setattr__(self, "numerical", tuple(self.numerical))
        if not self.columns or len({*self.columns, self.target}) <= len(self.columns):
            raise ValueError(
                "name at least one feature, and give each column only one role"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return self.categorical + self.numerical


@dataclass(frozen=True)
class GBTParams:
    """Gradient-boosted tree hyperparameters. Each leaf needs at least ``10 * leaf_regularization`` training rows."""

    iterations: int = 12
    learning_rate: float = 0.2
    depth: int = 4
    leaf_regularization: float = 3.0
    seed: int = 42


# PURCHASE_PERIOD excludes orders purchased on its end date; the other ranges are inclusive on both ends.
PURCHASE_PERIOD = DateRange(date(2017, 2, 1), date(2017, 7, 30))
TRAIN_PERIOD = DateRange(date(2017, 2, 1), date(2017, 4, 30))
VALIDATION_PERIOD = DateRange(date(2017, 5, 1), date(2017, 5, 31))
BACKFILL_PERIOD = DateRange(date(2017, 6, 1), date(2017, 7, 31))
HOLDOUT_PERIOD = DateRange(date(2017, 7, 1), date(2017, 7, 31))
TRIM_QUANTILE = 0.95


@dataclass(frozen=True)
class Config:
    """Where the jobs read and write, and what they compute. ``config.example.toml`` explains every setting."""

    data_dir: str
    work_dir: str | None = None
    files: Mapping[str, str] = field(default_factory=dict)
    multi_line_tables: tuple[str, ...] = MULTI_LINE_TABLES
    table_format: str = "parquet"
    purchases: DateRange = PURCHASE_PERIOD
    train: DateRange = TRAIN_PERIOD
    valid: DateRange = VALIDATION_PERIOD
    backfill: DateRange = BACKFILL_PERIOD
    holdout: DateRange = HOLDOUT_PERIOD
    kept_share: float = TRIM_QUANTILE
    features: FeatureSpec = FeatureSpec()
    trees: GBTParams = GBTParams()
    experiment: str = "delivery-params"
    model_name: str = "best-model"
    metrics_jdbc: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "multi_line_tables", tuple(self.multi_line_tables))
        if unknown := sorted(set(self.multi_line_tables) - INPUT_SCHEMAS.keys()):
            raise ValueError(
                f"multi_line_tables names the unknown table(s) {', '.join(unknown)}"
            )
        if self.table_format not in ("parquet", "csv"):
            raise ValueError(
                f"table_format must be 'parquet' or 'csv', not {self.table_format!r}"
            )
        if not 0 < self.kept_share <= 1:
            raise ValueError(
                f"kept_share must lie above 0 and at most at 1, not at {self.kept_share}"
            )

    @classmethod
    def load(cls, path: str) -> Config:
        """Load a TOML config file. Omitted settings use their defaults; unknown settings raise ``ValueError``."""
        with open(path, "rb") as file:
            settings = tomllib.load(file)
        section_parsers = dict.fromkeys(
            ("purchases", "train", "valid", "backfill", "holdout"), _parse_date_range
        )
        section_parsers |= {"features": FeatureSpec, "trees": GBTParams}
        try:
            parsed = {
                name: parse(**settings[name])
                for name, parse in section_parsers.items()
                if name in settings
            }
            return cls(**settings | parsed)
        except TypeError as error:
            raise ValueError(f"bad configuration in {path}: {error}") from error

    @classmethod
    def of(cls, source: ConfigSource) -> Config:
        return source if isinstance(source, Config) else cls(source)

    @classmethod
    def one_off(cls, spark: SparkSession, source: ConfigSource, **overrides) -> Config:
        """Build a config for an ad hoc run, using a temporary work directory that is deleted on application exit."""
        return replace(
            cls.of(source),
            work_dir=new_scratch_path(spark, "work"),
            metrics_jdbc={},
            **overrides,
        )

    def data(self, spark: SparkSession) -> DataFolder:
        return DataFolder(spark, self.data_dir, self.files, self.multi_line_tables)

    def path(self, *parts: str) -> str:
        """Return the path of an output under ``work_dir``."""
        if not self.work_dir:
            raise ValueError(
                "this job stores its outputs, so the configuration must name a work_dir"
            )
        return join_path(self.work_dir, *parts)


# Report input: either a data directory path (read with default settings) or a full Config.
ConfigSource = str | Config


def get_data_folder(spark: SparkSession, source: ConfigSource) -> DataFolder:
    return Config.of(source).data(spark)


def _parse_date_range(start: date | str, end: date | str) -> DateRange:
    return DateRange(date.fromisoformat(str(start)), date.fromisoformat(str(end)))
