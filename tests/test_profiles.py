"""Test data profiling on tables with arbitrary column names and types, beyond the shop schema."""

from datetime import date

import pytest

from leadtime.operators.profiles import (
    exact_profile,
    preview_column_values,
    numeric_profile,
)
from leadtime.plans.profiling import column_examples
from leadtime.sources.schemas import EXPORT_SCHEMAS
from tests.support import INF, NAN, assert_rows_equal, create_df, read_rows


@pytest.fixture
def tables(spark):
    day = date(2017, 6, 5)
    rows = [
        (3, NAN, day, "a"),
        (1, -0.0, None, ""),
        (2, 0.0, day, "A"),
        (2, INF, None, None),
    ]
    return {
        "parcels": create_df(
            spark, "`no.` int, `net kg` float, sent date, note string", rows
        ).repartition(3)
    }


def test_exact_profile(tables):
    expected = [
        ("no.", "int", 4, 0, 3),
        ("net kg", "float", 3, 1, 2),
        ("sent", "date", 2, 2, 1),
    ]
    assert_rows_equal(
        exact_profile(tables).drop("table_name"),
        [*expected, ("note", "string", 3, 1, 3)],
    )


def test_numeric_profile(tables):
    assert_rows_equal(
        numeric_profile(tables).drop("table_name"),
        [("no.", 4, 1, 2, 2, 3), ("net kg", 2, 0, 0, 0, 0)],
    )


def test_preview_column_values(tables):
    columns = {
        "no.": ["1", "2"],
        "net kg": ["-0.0", "0.0"],
        "sent": [None, "2017-06-05"],
        "note": ["", "A"],
    }
    expected = [
        ("parcels", i + 1, name, values[i])
        for name, values in columns.items()
        for i in range(2)
    ]
    assert_rows_equal(preview_column_values(tables, 2), expected)


def test_column_examples_cover_all_export_columns(spark, awkward_shop):
    examples = sorted(column_examples(spark, awkward_shop).collect())
    preview_rows = [
        row for table in EXPORT_SCHEMAS for row in read_rows(awkward_shop, table)[:3]
    ]
    assert len(examples) == sum(map(len, preview_rows))
    points = sorted(
        read_rows(awkward_shop, "geolocation"),
        key=lambda point: point["geolocation_row"],
    )
    cities = [row.value for row in examples if row.column_name == "geolocation_city"]
    assert cities == [point["geolocation_city"] for point in points[:3]]
