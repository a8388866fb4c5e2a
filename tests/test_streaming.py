"""Tests for streaming jobs that receive rows in several batches, stop after each, and replay a batch on restart."""

import os
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from leadtime.config import VALIDATION_PERIOD, Config
from leadtime.operators.joins import lookup_join
from leadtime.operators.weeks import filter_to_period
from leadtime.plans.preparation import SOURCE_TABLES
from leadtime.plans.scoring import answer_requests
from leadtime.session import session_settings
from leadtime.sources.tables import DataFolder
from leadtime.streaming import (
    closed_weeks,
    features,
    final_tables_sql,
    locations,
    monitoring,
    requests,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    connect_duckdb,
    read_rows,
    write_rows,
    write_data_folder,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path, folder):
    """Return a helper that adds a source file, runs the job, and deletes the last commit to force a batch replay."""

    def write_and_run(table, rows, start_query):
        source_dir = tmp_path / "inbox" / f"{table}.parquet"
        batch_id = len(list_data_files(source_dir))
        write_rows(source_dir / f"part-{batch_id}.parquet", table, rows)
        start_query(
            DataFolder(spark, str(source_dir.parent)).stream(table)
        ).awaitTermination()
        for file_name in (str(batch_id), f".{batch_id}.crc"):
            Path(folder, "checkpoint", "commits", file_name).unlink()

    return write_and_run


def split_into_three_batches(rows):
    shuffled = random.Random(8).sample(rows, len(rows))
    return [shuffled[offset::3] for offset in range(3)]


@pytest.mark.parametrize(
    ("table", "start", "stored", "sql"),
    [
        (
            "geolocation",
            locations.start_zip_centroids,
            locations.stored_zip_locations,
            "ZIP_LOCATIONS",
        ),
        (
            "prediction_log",
            monitoring.start_weekly_health,
            monitoring.stored_weekly_health,
            "WEEKLY_HEALTH",
        ),
        (
            "delivery_requests",
            requests.start_request_counts,
            requests.stored_request_counts,
            "DAILY_REQUEST_COUNTS",
        ),
    ],
)
def test_running_aggregates_count_rows_exactly_once(
    spark, awkward_shop, folder, deliver, table, start, stored, sql
):
    for rows in split_into_three_batches(read_rows(awkward_shop, table)):
        deliver(table, rows, lambda stream: start(stream, folder))
    assert_matches_sql(
        stored(spark, folder),
        connect_duckdb(awkward_shop),
        getattr(final_tables_sql, sql),
    )


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, folder):
    source_dir = tmp_path / "geolocation.parquet"
    source_dir.mkdir()
    query = locations.start_zip_centroids(
        DataFolder(spark, str(tmp_path)).stream("geolocation"), folder, "1 second"
    )
    try:
        for row_number, lat in ((7, 1.0), (3, 4.0)):
            point = {
                "geolocation_row": row_number,
                "geolocation_zip_code_prefix": 9,
                "geolocation_lat": lat,
            }
            write_rows(tmp_path / "upload", "geolocation", [point])
            (tmp_path / "upload").rename(source_dir / f"part-{row_number}.parquet")
            # Wait twice: the first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        locations.stored_zip_locations(spark, folder), [(9, 2, 2.5, None, 3)]
    )


def test_late_rows_update_only_their_weekly_drift_partition(
    spark, awkward_shop, folder, deliver
):
    baseline_df = filter_to_period(
        DataFolder(spark, awkward_shop).table("prediction_log"), VALIDATION_PERIOD
    )
    log_rows = read_rows(awkward_shop, "prediction_log")
    late_date = date(2017, 6, 7)

    def start_query(stream):
        return monitoring.start_weekly_drift(stream, baseline_df, folder)

    deliver(
        "prediction_log",
        [row for row in log_rows if row["purchase_dt"] not in (late_date, None)],
        start_query,
    )
    deliver(
        "prediction_log",
        [row for row in log_rows if row["purchase_dt"] is None],
        start_query,
    )
    files_before = list_data_files(f"{folder}/model_metrics")
    deliver(
        "prediction_log",
        [row for row in log_rows if row["purchase_dt"] == late_date],
        start_query,
    )
    assert {
        file.parent.name
        for file in files_before ^ list_data_files(f"{folder}/model_metrics")
    } == {"week=2017-06-05"}
    drift_df = monitoring.read_weekly_drift(spark, folder)
    assert_matches_sql(
        drift_df, connect_duckdb(awkward_shop), final_tables_sql.WEEKLY_DRIFT
    )


def test_feature_table_is_refiltered_when_outlier_threshold_changes(
    spark, tmp_path, folder, deliver
):
    purchased_at = datetime(2017, 3, 1)
    delivery_days = [1, 2, 9] + [30] * 3 + [-1] * 80
    orders = [
        {
            "order_id": f"o{index}",
            "customer_id": "c",
            "order_purchase_timestamp": str(purchased_at),
            "order_delivered_customer_date": str(purchased_at + timedelta(days)),
        }
        for index, days in enumerate(delivery_days)
    ]
    data_dir = write_data_folder(
        tmp_path / "shop",
        order_items=[
            {"order_id": order["order_id"], "order_item_id": 1, "seller_id": "s"}
            for order in orders
        ],
        sellers=[{"seller_id": "s"}],
        shop_customers=[{"customer_id": "c", "customer_zip_code_prefix": 7}],
        geolocation=[{"geolocation_zip_code_prefix": 7}],
    )

    def ingest_and_get_delivery_times(rows):
        deliver(
            "shop_orders",
            rows,
            lambda stream: features.start_feature_refresh(
                stream, Config(data_dir), folder
            ),
        )
        return sorted(
            row.delivery_time
            for row in features.read_item_features(spark, folder).collect()
        )

    # The 95th percentile moves from 8.3 to 30, and then to 1.75.
    assert ingest_and_get_delivery_times(orders[:3]) == [1, 2]
    assert ingest_and_get_delivery_times(orders[:6]) == [1, 2, 9, 30, 30, 30]
    assert ingest_and_get_delivery_times(orders[6:]) == [-1] * 80 + [1]


def test_feature_refresh_joins_late_arriving_items_customers_and_zips(
    spark, awkward_shop, tmp_path, folder, deliver
):
    batches_by_table = {
        table: split_into_three_batches(read_rows(awkward_shop, table))
        for table in SOURCE_TABLES
    }
    config = Config(str(tmp_path / "inbox"))
    for batch_id, orders in enumerate(batches_by_table.pop("shop_orders")):
        for table, batches in batches_by_table.items():
            write_rows(
                tmp_path / "inbox" / f"{table}.parquet" / f"part-{batch_id}.parquet",
                table,
                batches[batch_id],
            )
        deliver(
            "shop_orders",
            orders,
            lambda stream: features.start_feature_refresh(stream, config, folder),
        )
    features_df = features.read_item_features(spark, folder)
    assert_matches_sql(
        features_df, connect_duckdb(awkward_shop), final_tables_sql.ITEM_FEATURES
    )


def test_new_items_export_adds_only_missing_items_of_ingested_orders(
    spark, tmp_path, folder, deliver
):
    def ingest_and_get_item_keys(order_id, *item_keys):
        items = [
            {"order_id": order, "order_item_id": item_id, "seller_id": "s"}
            for order, item_id in item_keys
        ]
        write_rows(Path(data_dir, "order_items.parquet"), "order_items", items)
        order = {
            "order_id": order_id,
            "customer_id": "c",
            **dict.fromkeys(timestamp_columns, "2017-03-01 00:00:00"),
        }
        deliver(
            "shop_orders",
            [order],
            lambda stream: features.start_feature_refresh(
                stream, Config(data_dir), folder
            ),
        )
        return sorted(
            row[:2] for row in features.read_item_features(spark, folder).collect()
        )

    timestamp_columns = ("order_purchase_timestamp", "order_delivered_customer_date")
    data_dir = write_data_folder(
        tmp_path / "shop",
        sellers=[{"seller_id": "s"}],
        shop_customers=[{"customer_id": "c", "customer_zip_code_prefix": 7}],
        geolocation=[{"geolocation_zip_code_prefix": 7}],
    )
    assert ingest_and_get_item_keys("a", ("a", 1), ("b", 1)) == [("a", 1)]
    assert ingest_and_get_item_keys(
        "b", ("a", 1), ("a", 2), ("b", 1), ("unsent", 1)
    ) == [("a", 1), ("a", 2), ("b", 1)]


def test_small_batch_joins_only_matching_items_and_customers(
    spark, sample_shop, folder, deliver, monkeypatch
):
    def spy_lookup_join(facts_df, lookup_df, *args):
        input_counts.extend([facts_df.count(), lookup_df.count()])
        return lookup_join(facts_df, lookup_df, *args)

    input_counts = []
    orders = read_rows(sample_shop, "shop_orders")[:20]
    config = Config(sample_shop)
    monkeypatch.setattr(features, "lookup_join", spy_lookup_join)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        deliver(
            "shop_orders",
            orders,
            lambda stream: features.start_feature_refresh(stream, config, folder),
        )
    # The 200-row sellers table is small enough to broadcast in full; items and customers have thousands of rows.
    assert 0 < min(input_counts) and max(input_counts) <= 200


def test_week_is_published_once_and_late_rows_are_quarantined(
    spark, tmp_path, folder, deliver
):
    week1 = date(2017, 6, 5)
    week2 = date(2017, 6, 12)
    data_folder = DataFolder(spark, str(tmp_path / "inbox"))

    def ingest_and_get_closed_weeks(*rows, year=2017):
        log_rows = [
            dict(log_id=log_id, purchase_dt=week, logged_at=datetime(year, 6, day))
            for log_id, week, day in rows
        ]
        deliver(
            "prediction_log",
            log_rows,
            lambda _: closed_weeks.start_closed_weeks(
                data_folder, folder, allowed_days=2
            ),
        )
        return sorted(
            row[:2] for row in closed_weeks.read_closed_weeks(spark, folder).collect()
        )

    assert (
        ingest_and_get_closed_weeks(
            (1, week1, 6), (2, week1, 13), (3, week2, 13), (4, None, 30)
        )
        == []
    )
    assert (
        ingest_and_get_closed_weeks(
            (11, None, 1), (12, week1, 1), (13, date(2171, 6, 1), 1), year=2171
        )
        == []
    )
    assert ingest_and_get_closed_weeks(
        (5, week1, 13), (6, week1, 14), (7, week2, 15)
    ) == [(week1, 3)]
    assert ingest_and_get_closed_weeks(
        (8, week1, 7), (9, week2, 20), (10, date(2017, 6, 21), 21)
    ) == [(week1, 3), (week2, 3)]
    assert sorted(
        row.log_id for row in closed_weeks.read_late_rows(spark, folder).collect()
    ) == [6, 8, 12]


@pytest.mark.parametrize(("seconds_apart", "files_per_batch"), [(0, 3), (1, 6)])
def test_backlog_yields_same_weeks_for_any_batch_size(
    spark, awkward_shop, tmp_path, seconds_apart, files_per_batch
):
    log_rows = read_rows(awkward_shop, "prediction_log")
    folder = str(tmp_path / "job")
    data_folder = DataFolder(spark, tmp_path)
    for index, rows in enumerate([*(log_rows[offset::7] for offset in range(7)), []]):
        file = tmp_path / "prediction_log.parquet" / f"part-{index}.parquet"
        write_rows(file, "prediction_log", rows)
        os.utime(file, (1e9, 1e9 + index * seconds_apart))
    closed_weeks.start_closed_weeks(
        data_folder, folder, files_per_batch=files_per_batch
    ).awaitTermination()
    expected_sql = (
        f"SELECT * EXCLUDE (late_rows) FROM ({final_tables_sql.CLOSED_WEEKS})"
    )
    assert_matches_sql(
        closed_weeks.read_closed_weeks(spark, folder),
        connect_duckdb(awkward_shop),
        expected_sql,
    )
