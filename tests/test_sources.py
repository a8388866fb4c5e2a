import csv
import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from leadtime.session import session_settings
from leadtime.sources import csv_files
from leadtime.sources.catalog import load_csv_folder, derive_table_names
from leadtime.sources.files import exists
from leadtime.sources.metrics import MetricsTable
from leadtime.sources.schemas import EXPORT_SCHEMAS, METRICS_SCHEMA
from leadtime.sources.scratch import (
    materialize,
    get_checkpoint_dir,
    short_lived_scratch,
)
from leadtime.sources.stored import (
    merge_batch,
    read_date_range,
    write_partitioned_by_week,
    write_if_incomplete,
    write_table,
)
from leadtime.sources.tables import DataFolder
from tests.support import (
    LARGE_CLUSTER_CONF,
    INF,
    NAN,
    assert_rows_equal,
    create_df,
    get_physical_plan,
)

SELLERS_HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"


def test_csv_write_round_trips_arbitrary_text_and_overwrites_output(spark, tmp_path):
    # Generate random strings from characters and tokens that commonly break CSV parsers.
    rng, tokens = random.Random(6), [
        *",\"\\\t\n\r #'a\0",
        "\r\n",
        "NA",
        "null",
        "﻿",
        " ",
        "😀",
        "é",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(3000)] + [
        None,
        "x\n" * 50_000,
    ]
    rows = [(text, number, text) for number, text in enumerate(texts)] + [
        (None, None, None)
    ] * 2
    schema = "first string, number long, last string"
    path = str(tmp_path / "out")
    write_table(create_df(spark, schema, [("earlier", 0, "")]), path, "csv")
    stored_df = write_table(create_df(spark, schema, rows).repartition(20), path, "csv")
    assert_rows_equal(
        stored_df,
        [(first or None, number, last or None) for first, number, last in rows],
    )


def test_renamed_csv_export_uses_declared_schema(spark, tmp_path):
    (tmp_path / "vendors.csv").write_bytes(
        f'{SELLERS_HEADER}\r\ns1,09350,"vel, ""old""",NA\r\n'.encode()
    )
    sellers_df = DataFolder(spark, tmp_path.as_uri(), {"sellers": "vendors.csv"}).table(
        "sellers"
    )
    assert_rows_equal(sellers_df, [("s1", 9350, 'vel, "old"', "NA")])


@pytest.mark.parametrize(("block_bytes", "is_split"), [("1000", True), ("128m", False)])
def test_mixed_line_endings_and_blank_lines_parse_at_any_partition_size(
    spark, tmp_path, block_bytes, is_split
):
    line_endings = ["\n", "\r\n", "\n\n", "\r\n   \r\n"]
    lines = "".join(
        f'{number},{number},"vel, ""old""",AA{line_endings[number % 4]}'
        for number in range(400)
    )
    (tmp_path / "sellers.csv").write_bytes(f"{SELLERS_HEADER}\n{lines}".encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        rows = (
            DataFolder(spark, str(tmp_path))
            .table("sellers")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert_rows_equal(
        [row[:-1] for row in rows],
        [(str(number), number, 'vel, "old"', "AA") for number in range(400)],
    )
    assert (len({row.task for row in rows}) > 1) == is_split


@pytest.mark.parametrize(
    ("city", "multi_line_tables"), [('vel, "old"', []), ("old\nvel", ["geolocation"])]
)
def test_row_numbers_follow_file_and_line_order_regardless_of_file_size(
    spark, tmp_path, city, multi_line_tables
):
    points = [(zip_code, 1.5, 2.5, city, "AA") for zip_code in range(500)]
    table_dir = tmp_path / "geolocation.csv"
    table_dir.mkdir()
    for file_name, rows in {
        "part-0.csv": points[:20],
        "part-1.csv": points[20:],
    }.items():
        with open(table_dir / file_name, "w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows(
                [EXPORT_SCHEMAS["geolocation"].names[1:], *rows]
            )
    with session_settings(
        spark, LARGE_CLUSTER_CONF | {"spark.sql.files.maxPartitionBytes": "1000"}
    ):
        geolocation_df = DataFolder(
            spark, str(tmp_path), multi_line_tables=multi_line_tables
        ).table("geolocation")
        assert_rows_equal(
            geolocation_df,
            [(row_number, *point) for row_number, point in enumerate(points)],
        )


def test_read_csv_parses_nan_and_infinity_in_python_and_spark_formats(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text(
        "x\nnan\ninf\n-inf\nNaN\nInfinity\n-Infinity\n"
    )
    assert_rows_equal(
        csv_files.read_csv(spark, str(tmp_path / "numbers.csv")),
        zip([NAN, INF, -INF] * 2),
    )


@pytest.mark.parametrize(
    "content", [f"{SELLERS_HEADER}\ns1,none,vel,AA\n", "a,b,c,d\ns1,1,vel,AA\n"]
)
def test_malformed_csv_export_raises_instead_of_returning_nulls(
    spark, tmp_path, content
):
    (tmp_path / "sellers.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        DataFolder(spark, str(tmp_path)).table("sellers").collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sellers"):
        DataFolder(spark, str(tmp_path)).table("sellers")


def test_derive_table_names_strips_only_common_prefixes_and_suffixes():
    tables = ["orders", "order_items", "sellers", "products"]
    assert derive_table_names([f"shop_{name}_export.csv" for name in tables]) == tables
    assert derive_table_names(
        [*(f"shop_{name}_export.csv" for name in tables), "my_notes.csv"]
    ) == [*tables, "my_notes"]
    assert derive_table_names(["sales.csv", "sellers.csv"]) == ["sales", "sellers"]
    assert derive_table_names(["order.csv", "order_items.csv"]) == [
        "order",
        "order_items",
    ]
    assert derive_table_names(["shop_orders.csv"]) == ["shop_orders"]


def test_load_csv_folder_registers_views_with_inferred_schemas(spark, tmp_path):
    (tmp_path / "x_parcels.csv").write_text("code,grams\na,1.5\nb,\n")
    (tmp_path / "x_depots.csv").write_text("number\n7\n")
    (tmp_path / "notes.txt").write_text("not a table")
    assert list(load_csv_folder(spark, str(tmp_path))) == ["depots", "parcels"]
    assert_rows_equal(spark.sql("SELECT * FROM parcels"), [("a", 1.5), ("b", None)])


def test_read_date_range_includes_bounds_and_null_dates_and_prunes_partitions(
    spark, tmp_path
):
    dates = [
        date(2017, 6, 4),
        date(2017, 6, 6),
        date(2017, 6, 7),
        date(2017, 6, 12),
        date(2017, 6, 13),
        None,
    ]
    df = create_df(
        spark, "purchase_dt date, x double", zip(dates, [1.0, 1.0, NAN, INF, 1.0, 2.0])
    )
    path = str(tmp_path / "scored")
    write_partitioned_by_week(df, path)
    result_df = read_date_range(spark, path, df.schema, dates[2], dates[3])
    assert_rows_equal(result_df, [(dates[2], None), (dates[3], INF), (None, 2.0)])
    assert "PartitionFilters: []" not in get_physical_plan(result_df)
    assert read_date_range(spark, path, df.schema, start=dates[2]).count() == len(dates)


def test_write_if_incomplete_overwrites_only_without_success_marker(spark, tmp_path):
    path = tmp_path / "table"
    write_if_incomplete(spark.range(1), str(path))
    assert write_if_incomplete(spark.range(2), str(path)).count() == 1
    (path / "_SUCCESS").unlink()
    assert write_if_incomplete(spark.range(3), str(path)).count() == 3


def test_merge_batch_is_idempotent_on_replay(spark, tmp_path):
    def merge(batch_id, rows):
        batch_df = create_df(spark, "key string, n long, bucket int", rows)
        merge_batch(
            batch_df,
            table_path,
            "bucket",
            batch_id,
            lambda df: df.groupBy("key", "bucket").agg(sum_expr),
        )

    table_path = str(tmp_path / "counts")
    sum_expr = F.sum("n").alias("n")
    merge(0, [("a", 1, 0), ("b", 1, 0), ("c", 1, 1)])
    merge(1, [("a", 5, 0)])
    merge(1, [("a", 5, 0)])
    assert_rows_equal(
        spark.read.parquet(table_path), [("a", 6, 0), ("b", 1, 0), ("c", 1, 1)]
    )


def weeks(spark, *days):
    return create_df(
        spark,
        METRICS_SCHEMA.toDDL(),
        [(datetime(2017, 6, day), 0.1, 1, 0.0, 1.0, 0.5) for day in days],
    )


def test_metrics_table_supports_reset_and_append(spark, tmp_path):
    table = MetricsTable(spark, str(tmp_path / "metrics"))
    table.replace(weeks(spark, 4))
    assert (
        table.reset().isEmpty()
        and spark.read.parquet(table.path).columns == METRICS_SCHEMA.names
    )
    table.append(weeks(spark, 11))
    assert_rows_equal(table.append(weeks(spark, 11, 18)), weeks(spark, 11, 18))


def test_jdbc_mirror_appends_new_weeks_and_overwrites_when_out_of_sync(
    spark, tmp_path, monkeypatch
):
    def fake_save(writer, **options):
        assert (options["format"], options["dbtable"]) == ("jdbc", "metrics")
        save_calls.append(
            (options["mode"], sorted(row.timestamp.day for row in writer._df.collect()))
        )

    save_calls, path = [], str(tmp_path / "metrics")
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    # The JDBC URL is a placeholder; no connection is opened.
    mirrored_table = MetricsTable(
        spark, path, {"url": "jdbc:none:dashboard", "dbtable": "metrics"}
    )
    mirrored_table.replace(weeks(spark, 4))
    mirrored_table.append(weeks(spark, 4, 11))
    MetricsTable(spark, path).append(weeks(spark, 18))
    mirrored_table.append(weeks(spark, 25))
    assert save_calls == [
        ("overwrite", [4]),
        ("append", [11]),
        ("overwrite", [4, 11, 18, 25]),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(Path(get_checkpoint_dir(spark)).name in file for file in files)


def test_short_lived_scratch_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        file, *_ = materialize(outer_df).inputFiles()
        assert exists(spark, file)
    assert not exists(spark, file)
    assert materialize(outer_df).count() == 3


def test_get_checkpoint_dir_raises_when_unset_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
