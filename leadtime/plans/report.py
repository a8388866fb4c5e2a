"""The whole exploration as one job, which stores every result as a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from leadtime.config import Config, ConfigSource, get_data_folder
from leadtime.functions.columns import alias_columns
from leadtime.operators.frames import union_all
from leadtime.plans import exploration, profiling
from leadtime.plans.ingestion import convert_export
from leadtime.plans.training import fit_and_evaluate_wide_model
from leadtime.session import run_concurrently
from leadtime.sources.files import join_path
from leadtime.sources.schemas import EXPORT_SCHEMAS
from leadtime.sources.scratch import new_scratch_path
from leadtime.sources.stored import write_table

PROFILING_REPORTS = (
    profiling.column_profile,
    profiling.numeric_summary,
    profiling.timestamp_summary,
    profiling.distinct_values,
    exploration.iqr_outliers,
    exploration.histogram,
    exploration.box_stats,
    exploration.grouped_histogram,
    exploration.grouped_box_stats,
)


def exploration_report(
    spark: SparkSession, source: ConfigSource, report_dir: str | None = None
) -> DataFrame:
    """Replace the twelve tables of the report in ``report_dir``, and return the size of each.

    The export tables are left registered as temporary views under their names, for follow-up questions. The sections
    are independent, so they run side by side. They scan the tables many times, so CSV is first converted.
    """
    report_dir, trees = (
        report_dir or new_scratch_path(spark, "report"),
        Config.of(source).trees,
    )
    if any(map(get_data_folder(spark, source).is_csv, EXPORT_SCHEMAS)):
        converted = new_scratch_path(spark, "export")
        convert_export(spark, Config.of(source), converted)
        source = converted
    for name, table in get_data_folder(spark, source).export_tables().items():
        table.createOrReplaceTempView(name)

    def store(section: str, rows: DataFrame) -> dict[str, DataFrame]:
        return {section: write_table(rows, join_path(report_dir, section))}

    def build(
        describe: Callable[[SparkSession, str], DataFrame],
    ) -> dict[str, DataFrame]:
        stored = store(describe.__name__, describe(spark, source))
        if (rows := stored.get("exploration_table")) is not None:
            errors, importances = fit_and_evaluate_wide_model(rows, trees)
            stored |= store("wide_model_fit", errors) | store(
                "feature_importance", importances
            )
        return stored

    return union_all(
        rows.agg(
            *alias_columns(
                section=lit(section),
                row_count=count("*"),
                column_count=lit(len(rows.columns)),
            )
        )
        for stored in run_concurrently(
            spark, build, (exploration.exploration_table, *PROFILING_REPORTS), at_once=4
        )
        for section, rows in stored.items()
    )
