"""Storage for the six-column weekly metrics table that backs the dashboard."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadtime.functions.times import week_start
from leadtime.sources.files import join_path, exists, list_names, write_text
from leadtime.sources.schemas import METRICS_SCHEMA
from leadtime.sources.scratch import materialize
from leadtime.sources.stored import create_empty_df, read_or_empty, write_table


@dataclass(frozen=True)
class MetricsTable:
    """A Parquet table, mirrored to a database if ``jdbc`` contains Spark JDBC options (``url``, ``dbtable``, ...)."""

    spark: SparkSession
    path: str
    jdbc: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, METRICS_SCHEMA)

    def mondays(self) -> set[date]:
        """Return the start dates of the stored weeks."""
        return {
            monday
            for (monday,) in self.read().select(week_start("timestamp")).collect()
        }

    def replace(self, weeks: DataFrame) -> DataFrame:
        """Overwrite the table with ``weeks``, so reruns do not create duplicates."""
        stored_df = write_table(weeks.select(*METRICS_SCHEMA.names), self.path)
        self._mirror(stored_df, "overwrite")
        return stored_df

    def reset(self) -> DataFrame:
        """Drop the table and recreate it empty."""
        return self.replace(create_empty_df(self.spark, METRICS_SCHEMA))

    def append(self, weeks: DataFrame) -> DataFrame:
        """Insert weeks that are not yet in the table, leaving existing weeks unchanged.

        Only new weeks are sent to the database, unless it missed an earlier write and needs a full refresh.
        """
        was_mirrored = exists(self.spark, self._mirror_marker())
        new_weeks_df = materialize(
            weeks.select(*METRICS_SCHEMA.names).join(self.read(), "timestamp", "anti")
        )
        new_weeks_df.write.mode("append").parquet(self.path)
        if was_mirrored:
            self._mirror(new_weeks_df, "append")
        else:
            self._mirror(self.read(), "overwrite")
        return self.read()

    def correct(self, weeks: DataFrame) -> DataFrame:
        """Upsert ``weeks`` by ``timestamp``, leaving all other weeks unchanged."""
        weeks = materialize(weeks.select(*METRICS_SCHEMA.names))
        return self.replace(
            materialize(self.read().join(weeks, "timestamp", "anti").unionByName(weeks))
        )

    def _mirror(self, weeks: DataFrame, mode: str) -> None:
        if self.jdbc:
            weeks.write.save(format="jdbc", mode=mode, **self.jdbc)
            write_text(self.spark, self._mirror_marker())

    def _mirror_marker(self) -> str:
        """Return the path of the marker file indicating that the database is in sync with the current data files."""
        return join_path(
            self.path, f"_MIRRORED_{len(list_names(self.spark, self.path))}"
        )
