import pytest

from leadtime.config import Config
from leadtime.plans import exploration_sql, profiling_sql
from leadtime.plans.report import exploration_report
from leadtime.sources.csv_files import write_csv
from leadtime.sources.tables import DataFolder
from tests.awkward_shop import generate_edge_case_tables
from tests.support import assert_matches_sql, connect_duckdb, write_data_folder


def test_report_writes_all_sections_from_mixed_input_formats(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "shop", **generate_edge_case_tables())
    report_dir = tmp_path / "report"
    write_csv(
        DataFolder(spark, data_dir).table("order_payments"), f"{data_dir}/paid.csv"
    )
    spark.range(9).write.parquet(str(report_dir / "histogram"))
    shapes = exploration_report(
        spark, Config(data_dir, files={"order_payments": "paid.csv"}), str(report_dir)
    ).collect()

    sections = {
        path.name: spark.read.parquet(str(path)) for path in report_dir.iterdir()
    }
    assert sorted(shapes) == sorted(
        (name, df.count(), len(df.columns)) for name, df in sections.items()
    )
    assert len(sections) == 12 and spark.table("order_payments").count() == 900

    metrics = sections.pop("wide_model_fit").first()
    importances = sections.pop("feature_importance").collect()
    assert (
        metrics.row_count == sections["exploration_table"].count()
        and metrics.rmse < metrics.baseline_rmse
    )
    assert len(importances) == 6 and sum(
        row.importance for row in importances
    ) == pytest.approx(100)
    connection, reference_queries = connect_duckdb(data_dir), vars(
        exploration_sql
    ) | vars(profiling_sql)
    for name, df in sections.items():
        assert_matches_sql(df, connection, reference_queries[name.upper()])


def test_report_writes_empty_sections(spark, empty_shop):
    shapes = {
        row.section: row[1:] for row in exploration_report(spark, empty_shop).collect()
    }
    assert (len(shapes), shapes["exploration_table"], shapes["histogram"]) == (
        12,
        (0, 11),
        (0, 5),
    )
    assert (shapes["wide_model_fit"], shapes["feature_importance"]) == ((1, 3), (6, 4))
