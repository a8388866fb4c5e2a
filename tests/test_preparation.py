from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from leadtime.config import DateRange
from leadtime.operators.filters import filter_date_range
from leadtime.operators.orders import (
    DELIVERY_DAYS_COLUMN,
    DELIVERED,
    PURCHASED,
    trim_slowest_deliveries,
    with_delivery_days,
)
from leadtime.plans.preparation import (
    SOURCE_TABLES,
    feature_rows,
    union_splits,
    prepare,
    read_features,
    write_merged,
)
from leadtime.plans.preparation_sql import TRAIN_VALID_SPLIT
from leadtime.sources.catalog import export_csv_folder
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    connect_duckdb,
    create_df,
    get_physical_plan,
)

OUTPUT_TABLES = ("merged", "train", "valid")


def test_trims_deliveries_by_explicit_threshold_or_95th_percentile(spark):
    delivery_timestamps = [f"2017-03-0{1 + days} 08:00:00" for days in (1, 2, 3, 4)] + [
        None
    ]
    raw_df = create_df(
        spark,
        f"{PURCHASED} string, {DELIVERED} string",
        [("2017-03-01 08:00:00", end) for end in delivery_timestamps],
    )
    assert_rows_equal(
        trim_slowest_deliveries(with_delivery_days(raw_df), threshold=2).select(
            DELIVERY_DAYS_COLUMN
        ),
        [(1,), (2,)],
    )
    assert_rows_equal(
        trim_slowest_deliveries(with_delivery_days(raw_df)).select(
            DELIVERY_DAYS_COLUMN
        ),
        [(1,), (2,), (3,)],
    )


def test_date_range_filter_supports_exclusive_end(spark):
    timestamps = [
        (datetime(2017, 7, 29, 23, 59, 59),),
        (None,),
        (datetime(2017, 7, 30),),
    ]
    df = create_df(spark, "time timestamp_ntz", timestamps)
    bounds = (date(2017, 2, 1), date(2017, 7, 30))
    assert_rows_equal(filter_date_range(df, "time", *bounds), timestamps)
    assert_rows_equal(
        filter_date_range(df, "time", *bounds, end_inclusive=False), timestamps[:2]
    )


def test_pushes_down_purchase_date_filter_and_prunes_unused_columns(spark, config):
    plan = get_physical_plan(feature_rows(spark, config))
    assert f"GreaterThanOrEqual({PURCHASED},2017-02-01)" in plan
    assert not any(
        token in plan
        for token in ("geolocation_city", "price", "NestedLoop", "Cartesian", "Python")
    )


def test_prepare_supports_csv_input_and_output(spark, config, tmp_path, as_if_large):
    export_dir = str(tmp_path / "export")
    export_csv_folder(
        spark,
        {name: config.data(spark).table(name) for name in SOURCE_TABLES},
        export_dir,
    )
    splits = prepare(
        spark,
        replace(
            config,
            data_dir=export_dir,
            multi_line_tables=SOURCE_TABLES,
            table_format="csv",
        ),
    )
    assert_matches_sql(
        union_splits(splits), connect_duckdb(config.data_dir), TRAIN_VALID_SPLIT
    )
    assert not spark.read.parquet(config.path("unreadable_orders")).isEmpty()


def test_scheduled_run_overwrites_outputs_and_logs_paths(spark, config, caplog):
    original_rows = prepare(spark, config)["valid"].collect()
    one_week = DateRange(date(2017, 5, 8), date(2017, 5, 14))
    with caplog.at_level("INFO", "leadtime"):
        rerun_df = prepare(spark, replace(config, valid=one_week))["valid"]
    assert_rows_equal(
        rerun_df,
        [
            row
            for row in original_rows
            if one_week.start <= row.purchase_dt <= one_week.end
        ],
    )
    assert all(config.path(name) in caplog.text for name in OUTPUT_TABLES)


def test_resumed_run_recomputes_only_incomplete_and_downstream_stages(spark, config):
    def corrupt_and_resume(*table_names):
        files_before = {
            name: list_data_files(config.path(name)) for name in OUTPUT_TABLES
        }
        for name in table_names:
            Path(config.path(name, "_SUCCESS")).unlink()
            max(files_before[name]).unlink()
        assert_rows_equal(
            union_splits(prepare(spark, config, reuse=True, open_ended=True)), expected
        )
        return [
            name
            for name in OUTPUT_TABLES
            if list_data_files(config.path(name)) != files_before[name]
        ]

    expected = union_splits(
        prepare(spark, config, reuse=True, open_ended=True)
    ).collect()
    assert corrupt_and_resume() == []
    assert corrupt_and_resume("valid") == ["train", "valid"]
    assert corrupt_and_resume("merged") == ["merged", "train", "valid"]


def test_resumed_run_rebuilds_stale_splits(spark, trained):
    stricter_config = replace(trained, kept_share=0.5)
    write_merged(spark, stricter_config)
    splits = prepare(spark, stricter_config, reuse=True)
    assert_rows_equal(
        splits["valid"],
        read_features(spark, stricter_config, "merged").filter(
            "month(purchase_dt) = 5"
        ),
    )


def test_read_features_fails_before_preparation(spark, config):
    with pytest.raises(FileNotFoundError, match="run the preparation"):
        read_features(spark, config, "train")
