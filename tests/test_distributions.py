"""Test running aggregates, quantiles, outlier fences and histograms against brute-force results."""

import math
import random

import numpy as np
import pytest

from leadtime.operators.histograms import compute_histogram
from leadtime.operators.outliers import boxplot_summary, compute_converged_fences
from leadtime.operators.quantiles import day_quantiles, quantiles_by_key
from leadtime.operators.running import with_running_aggregates
from leadtime.session import session_settings
from tests.support import INF, NAN, assert_rows_equal, create_df

QUANTILES = {"lowest": 0, "q1": 0.25, "median": 0.5, "p95": 0.95, "highest": 1}


def test_running_aggregates_carry_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    keys = ["hot", "hot", "other", None]
    rows = [
        (
            rng.choice(keys),
            step,
            rng.choice([None, 1, 5]),
            rng.choice([None, rng.random()]),
        )
        for step in range(300)
    ]
    expected = []
    for key, step, amount, level in rows:
        preceding = [row for row in rows[:step] if row[0] == key]
        amount_total = sum(row[2] or 0 for row in rows if row[0] == key)
        min_level = min(
            (row[3] for row in preceding if row[3] is not None), default=None
        )
        prev_step = preceding[-1][1] if preceding else None
        expected.append(
            (
                key,
                step,
                amount,
                level,
                sum(row[2] or 0 for row in preceding),
                min_level,
                prev_step,
                amount_total,
            )
        )

    df = create_df(
        spark,
        "key string, step long, amount long, level double",
        rng.sample(rows, len(rows)),
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "43"}):
        result_df = with_running_aggregates(
            df, ["key"], ["step"], ["amount"], lowest=["level"], highest=["step"]
        )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("fan_out", [16, 65_536])
def test_quantiles_are_exact_for_any_distribution(spark, fan_out):
    rng = random.Random(2)
    groups = {
        "smooth": [rng.gauss(0, 10) for _ in range(999)],
        "narrow": [1e9 + rng.random() for _ in range(1000)],
        "tied": [5.0] * 700 + [5 + rng.random() / 1e6 for _ in range(300)],
        "extreme": [-1e300, -0.0, 0.0, 5e-324, 1.0, math.nextafter(1, 2), 1e300],
        "single": [7.0],
        None: [1.0, 2.0, 3.0, 4.0],
    }
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in (*values, None, NAN, INF)
    ] + [("none", -INF)]
    actual = quantiles_by_key(
        create_df(spark, "key string, x double", rows), ["key"], "x", QUANTILES, fan_out
    ).collect()
    assert {row.key: row.value_count for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for key, _, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(groups[key], list(QUANTILES.values())), rel=1e-13, abs=0
        ), key


def test_quantile_at_integer_rank_has_no_rounding_error(spark):
    days_df = create_df(spark, "days long", zip(range(101)))
    assert day_quantiles(days_df, [], "days", {"p57": 0.57}).first().p57 == 57


def test_boxplot_summary_computes_fences_and_whiskers(spark):
    df = create_df(
        spark,
        "key string, x double",
        [("a", x) for x in (1.0, 2.0, 3.0, 4.0, 100.0, NAN)],
    )
    summary = boxplot_summary(df, ["key"], "x").first()
    assert (
        summary.lower_fence,
        summary.upper_fence,
        summary.below_count,
        summary.above_count,
    ) == (-1, 7, 0, 1)
    assert (summary.lower_whisker, summary.median, summary.upper_whisker) == (1, 3, 4)


def test_iterative_outlier_trimming_runs_until_convergence(spark):
    groups = {
        "long tail": [int(1.25**step) for step in range(60)],
        "flat": [3, 3, 3],
        None: [-40, 1, 2, 3, 4, 100],
    }
    expected = []
    for key, days in groups.items():
        inliers, iterations = np.array(days), 0
        while inliers.max() > (
            fence := np.quantile(inliers, [0.25, 0.75]) @ [-1.5, 2.5]
        ):
            inliers = inliers[inliers <= fence]
            iterations = iterations + 1
        expected.append(
            (
                key,
                len(days),
                len(inliers),
                iterations,
                float(fence),
                float(inliers.mean()),
            )
        )
    assert expected[0][3] > 5
    df = create_df(
        spark,
        "key string, days long",
        [(key, day) for key, days in groups.items() for day in days],
    )
    assert_rows_equal(compute_converged_fences(df, ["key"], "days"), expected)


def test_histogram_last_bin_includes_maximum(spark):
    df = create_df(spark, "x double", zip([0.0, 5.0, 10.0, None, INF]))
    assert_rows_equal(
        compute_histogram(df, "x", 2), [(0, 0.0, 5.0, 1), (1, 5.0, 10.0, 2)]
    )


def test_histogram_pads_range_for_constant_column(spark):
    assert_rows_equal(
        compute_histogram(create_df(spark, "x long", zip([3, 3])), "x", 2),
        [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)],
    )
