"""Weekly summary table maintained by incremental upserts instead of full refreshes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, try_divide

from leadtime.config import ConfigSource, get_data_folder
from leadtime.functions.columns import alias_columns
from leadtime.functions.numbers import finite
from leadtime.functions.times import timestamp_literal
from leadtime.operators.quality import PREDICTION_COLUMN
from leadtime.operators.weeks import add_week_start
from leadtime.sources.files import join_path, is_complete
from leadtime.sources.schemas import DATE, DOUBLE, INT, LONG, build_schema
from leadtime.sources.scratch import new_scratch_path
from leadtime.sources.stored import (
    create_empty_df,
    read_or_empty,
    overwrite_partitions,
    write_partition,
)

WEEKLY_SUMMARY_SCHEMA = build_schema(
    week_start=DATE,
    num_rows=LONG,
    mean_prediction=DOUBLE,
    first_load=INT,
    last_load=INT,
)
LOAD_SUMS_SCHEMA = build_schema(
    week_start=DATE,
    num_rows=LONG,
    prediction_count=LONG,
    prediction_sum=DOUBLE,
    load=INT,
)
SECOND_LOAD_START = datetime(2017, 7, 10)


@dataclass(frozen=True)
class WeeklySummaryTable:
    """Row count and mean prediction per week, stored in one folder with the partial aggregates of each load."""

    spark: SparkSession
    folder: str

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        writer = create_empty_df(self.spark, WEEKLY_SUMMARY_SCHEMA).write.mode("ignore")
        writer.partitionBy("week_start").parquet(join_path(self.folder, "weeks"))

    def read(self) -> DataFrame:
        return read_or_empty(
            self.spark, join_path(self.folder, "weeks"), WEEKLY_SUMMARY_SCHEMA
        )

    def load(self, scored_df: DataFrame, load_id: int) -> None:
        """Upsert the weeks affected by a load, leaving all other weeks unchanged.

        Partial aggregates are written once per ``load_id``, and affected weeks are recomputed from those of all
        loads. Retried or out-of-order loads therefore never double count, and earlier input is never rescanned.
        """
        loads_path = join_path(self.folder, "loads")
        prediction = finite(PREDICTION_COLUMN)
        if not is_complete(self.spark, join_path(loads_path, f"load={load_id}")):
            agg_exprs = alias_columns(
                num_rows=count("*"),
                prediction_count=count(prediction),
                prediction_sum=F.sum(prediction),
            )
            write_partition(
                add_week_start(scored_df).groupBy("week_start").agg(*agg_exprs),
                loads_path,
                load=load_id,
            )
        weekly_df = (
            read_or_empty(self.spark, loads_path, LOAD_SUMS_SCHEMA)
            .groupBy("week_start")
            .agg(
                F.sum("num_rows").alias("num_rows"),
                try_divide(F.sum("prediction_sum"), F.sum("prediction_count")).alias(
                    "mean_prediction"
                ),
                *alias_columns(
                    first_load=F.min("load"),
                    last_load=F.max("load"),
                    touched=bool_or(col("load") == load_id),
                ),
            )
        )
        overwrite_partitions(
            weekly_df.filter("touched").drop("touched"),
            join_path(self.folder, "weeks"),
            "week_start",
        )


def metrics_upsert(
    spark: SparkSession,
    source: ConfigSource,
    second_load_from: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Upsert the prediction log in two loads, retry the second, and return the weekly summary."""
    predictions_df = get_data_folder(spark, source).table("prediction_log")
    in_second_load = col("logged_at") >= timestamp_literal(second_load_from)
    table = WeeklySummaryTable(spark, new_scratch_path(spark, "weekly"))
    table.create()
    for load_id, condition in (
        (1, ~in_second_load),
        (2, in_second_load),
        (2, in_second_load),
    ):
        table.load(predictions_df.filter(condition), load_id)
    return table.read()
