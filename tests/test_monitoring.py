from dataclasses import replace
from datetime import date

import pytest

from leadtime.config import DateRange, FeatureSpec
from leadtime.plans import drift, monitoring_sql
from leadtime.plans.monitoring import (
    backfill,
    backfill_monitor,
    get_metrics_table,
    monitor,
    weekly_monitor,
    weekly_summary,
)
from leadtime.plans.weekly_loads import WeeklySummaryTable
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    connect_duckdb,
    create_df,
    read_rows,
    write_data_folder,
)

JUNE = DateRange(date(2017, 6, 1), date(2017, 6, 30))


def test_append_preserves_existing_weeks_and_full_refresh_overwrites_them(
    spark, config
):
    share_rows = (
        connect_duckdb(config.data_dir)
        .sql(f"{monitoring_sql.RANGE_SHARE} ORDER BY week_start")
        .fetchall()
    )
    weekly_shares = [row[-2] for row in share_rows]
    baseline_share = share_rows[0][-1]

    def collect_shares(metrics_df):
        return [
            week.value_range_share_in_range
            for week in metrics_df.orderBy("timestamp").collect()
        ]

    monitor(
        spark, replace(config, backfill=JUNE), baseline_range_share=True, append=True
    )
    assert collect_shares(monitor(spark, config, append=True)) == pytest.approx(
        [baseline_share] * 4 + weekly_shares[4:]
    )
    files_before = list_data_files(config.path("model_metrics"))
    monitor(spark, config, append=True)
    assert list_data_files(config.path("model_metrics")) == files_before
    assert collect_shares(monitor(spark, config)) == pytest.approx(weekly_shares)


def test_incremental_append_matches_full_refresh(spark, config, tmp_path):
    log_rows = read_rows(config.data_dir, "prediction_log")
    partial_data_dir = write_data_folder(
        tmp_path / "early",
        prediction_log=[
            r for r in log_rows if r["logged_at"].date() < date(2017, 6, 28)
        ],
    )
    monitor(spark, replace(config, data_dir=partial_data_dir), append=True)
    assert get_metrics_table(spark, config).mondays() == set(JUNE.mondays()[:3])
    assert_matches_sql(
        monitor(spark, config, append=True),
        connect_duckdb(config.data_dir),
        monitoring_sql.WEEKLY_MONITOR,
    )


def test_non_empty_week_without_baseline_has_zero_drifted_columns(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        prediction_log=[
            {"log_id": 1, "purchase_dt": date(2017, 6, 6), "prediction": 3.0}
        ],
    )
    weeks = weekly_monitor(spark, data_dir).orderBy("timestamp").collect()
    assert [week.num_drifted_columns for week in weeks] == [0] + [None] * 8


def test_reports_use_configured_weeks_and_features(spark, config):
    config = replace(config, backfill=JUNE, features=FeatureSpec((), ("customer_lng",)))
    assert (
        sorted(row.week_start for row in weekly_summary(spark, config).collect())
        == JUNE.mondays()
    )
    expected = [
        (monday, name)
        for monday in JUNE.mondays()
        for name in ("customer_lng", "prediction")
    ]
    assert_rows_equal(
        drift.column_drift(spark, config).select("week_start", "column_name"), expected
    )


def test_load_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    week1, week2, week3 = JUNE.mondays()[:3]
    table = WeeklySummaryTable(spark, str(tmp_path))

    def load_batch(batch_id, *rows):
        table.load(
            create_df(spark, "purchase_dt date, prediction double", rows), batch_id
        )

    table.create()
    assert table.read().isEmpty()
    load_batch(1, (week1, 1.0), (week2, 2.0), (None, 9.0))
    week1_files = list_data_files(tmp_path / "weeks" / f"week_start={week1}")
    for _ in range(2):
        table.create()
        load_batch(2, (week2, 4.0), (week2, NAN), (week3, None))
    assert_rows_equal(
        table.read(),
        [(week1, 1, 1.0, 1, 1), (week2, 3, 3.0, 1, 2), (week3, 1, None, 2, 2)],
    )
    assert week1_files and week1_files <= list_data_files(tmp_path / "weeks")
