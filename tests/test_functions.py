import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from leadtime.functions.aggregates import correlation, mean_absolute
from leadtime.functions.geo import haversine_km
from leadtime.functions.numbers import parse_number, round_days
from leadtime.functions.probability import (
    chi_square_sf,
    kolmogorov_sf,
    normal_two_sided_p_value,
)
from leadtime.functions.text import normalize_name
from leadtime.functions.times import (
    elapsed_days,
    parse_timestamp,
    week_start,
    weekday_name,
)
from tests.awkward_shop import MALFORMED_TIMESTAMPS
from tests.support import INF, NAN, assert_rows_equal, create_df


def evaluate_expression(spark, schema, rows, expression):
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def test_parse_timestamp_requires_valid_value_in_exact_format(spark):
    near_misses = [
        "2017-03-01 10:00:60",
        "2017-03-01 10:00:0Z",
        "2017-3-1 10:00:00.0",
        "0000-01-01 00:00:00",
    ]
    rows = [
        ("2016-10-16 00:30:00",),
        *((text,) for text in (*MALFORMED_TIMESTAMPS, *near_misses)),
    ]
    valid_result, *invalid_results = evaluate_expression(
        spark, "text string", rows, parse_timestamp("text")
    )
    assert valid_result == datetime(2016, 10, 16, 0, 30)
    assert set(invalid_results) == {None}


def test_parse_timestamp_matches_strict_parser_on_fuzzed_input(spark):
    def parse_strict(text):
        try:
            timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return timestamp if str(timestamp) == text else None

    # Fuzz valid timestamps by deleting a few characters and inserting the same number.
    rng, texts = random.Random(10), set()
    for _ in range(60_000):
        chars = list(rng.choice(["2016-02-29 23:59:59", "0001-10-10 00:00:00"]))
        for _ in range(rng.randint(1, 3)):
            del chars[index := rng.randrange(19)]
            chars.insert(
                rng.choice([index, 0, 17, 18]), rng.choice("0016  --::..+TZ\t\n\0é")
            )
        texts.add("".join(chars))
    parsed_df = create_df(spark, "text string", zip(texts)).select(
        "text", parse_timestamp("text")
    )
    assert dict(parsed_df.collect()) == {text: parse_strict(text) for text in texts}


def test_elapsed_days_rounds_down_and_ignores_dst(spark):
    cases = {
        (datetime(2017, 1, 1, 23), datetime(2017, 1, 2, 1)): 0,
        (datetime(2017, 1, 1, 12), datetime(2017, 1, 1, 11)): -1,
        (datetime(2017, 1, 1), datetime(2017, 1, 3, 23)): 2,
        (datetime(2017, 1, 1), datetime(2017, 1, 4)): 3,
        (datetime(2016, 10, 15, 1), datetime(2016, 10, 16, 0, 30)): 0,
        (datetime(2017, 1, 1), None): None,
    }
    assert evaluate_expression(
        spark, "a timestamp_ntz, b timestamp_ntz", cases, elapsed_days("a", "b")
    ) == list(cases.values())


def test_weeks_run_from_monday_to_sunday(spark):
    days_df = create_df(
        spark, "day date", [(date(2017, 6, 5),), (date(2017, 6, 11),), (None,)]
    )
    expected = [
        (date(2017, 6, 5), "Monday"),
        (date(2017, 6, 5), "Sunday"),
        (None, None),
    ]
    assert_rows_equal(days_df.select(week_start("day"), weekday_name("day")), expected)


def test_round_days_rounds_half_to_even(spark):
    estimates = [(2.5,), (3.5,), (-0.5,), (2.51,), (None,)]
    assert evaluate_expression(spark, "days double", estimates, round_days("days")) == [
        2,
        4,
        0,
        3,
        None,
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {
        "300.0": 300,
        " 2e-1 ": 0.2,
        "-.5": -0.5,
        "1e999": None,
        "nan": None,
        "4d": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(
        spark, "text string", zip(cases), parse_number("text")
    ) == list(cases.values())


def test_correlation_is_null_when_undefined(spark):
    rows = [("line", x, -2.0 * x) for x in (1.0, 2.0, 4.0, NAN, INF)] + [
        ("single", 1.0, 1.0),
        ("single", None, 2.0),
    ]
    rows += [("constant", 0.1, float(y)) for y in range(47)]
    grouped = (
        create_df(spark, "kind string, x double, y double", rows)
        .repartition(7)
        .groupBy("kind")
    )
    assert_rows_equal(
        grouped.agg(correlation("x", "y")),
        [("line", -1.0), ("single", None), ("constant", None)],
    )


def test_mean_absolute_skips_nulls_and_defaults_to_zero(spark):
    rows = [(-0.5, 0.25), (None, -0.5), (None, None)]
    assert evaluate_expression(
        spark, "a double, b double", rows, mean_absolute(["a", "b"])
    ) == [0.375, 0.5, 0.0]


def test_haversine_distance(spark):
    rows = [
        (-23.5, -46.6, -23.5, -46.6),
        (0.0, 0.0, 0.0, 90.0),
        (12.3, 10.0, -12.3, -170.0),
        (None, 0.0, 0.0, 0.0),
    ]
    distances = evaluate_expression(
        spark,
        "a double, b double, c double, d double",
        rows,
        haversine_km("a", "b", "c", "d"),
    )
    assert distances == [
        0,
        pytest.approx(6371 * math.pi / 2),
        pytest.approx(6371 * math.pi),
        None,
    ]


def test_normalize_name_ignores_case_accents_whitespace_and_unicode_form(spark):
    names = [("São Vel",), ("São Vel",), (" SÃO \t\n\x0bVEL ",), ("sao vel",), (None,)]
    assert evaluate_expression(spark, "name string", names, normalize_name("name")) == [
        "sao vel"
    ] * 3 + ["sao vel", None]


def test_tail_probabilities_match_reference_values(spark):
    x = col("x")
    p_values = evaluate_expression(
        spark, "x double", zip([0.0, 0.15, 1.0, 1.3581, 4.0, None]), kolmogorov_sf(x)
    )
    assert p_values.pop() is None and p_values == pytest.approx(
        [1, 1, 0.27, 0.05, 0], rel=1e-4
    )
    p_values = evaluate_expression(
        spark,
        "x double",
        zip([0.0, -1.959964, 5.0, 7.0, 1e6, None]),
        normal_two_sided_p_value(x),
    )
    assert p_values.pop() is None and p_values == pytest.approx(
        [1, 0.05, math.erfc(5 / math.sqrt(2)), 0, 0], rel=1e-6
    )
    points = [
        (3.841459, 1),
        (18.307038, 10),
        (1074.679449, 1000),
        (0.0, 3),
        (0.0, 0),
        (1e9, 20_000),
        (None, 2),
    ]
    p_values = evaluate_expression(
        spark, "x double, degrees long", points, chi_square_sf(x, col("degrees"))
    )
    assert p_values.pop() is None and p_values == pytest.approx(
        [0.05, 0.05, 0.05, 1, 1, 0], rel=1e-5
    )
