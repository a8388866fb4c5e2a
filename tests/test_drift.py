import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from leadtime.operators.drift import estimate_max_cdf_gaps, weekly_drift
from tests.support import INF, NAN, assert_rows_equal, create_df, get_physical_plan

WEEK, EMPTY_WEEK = WEEKS = [date(2017, 6, 5), date(2017, 6, 12)]


def compare(spark, cases, method=None, kind="numerical"):
    """Return the drift result for each (baseline values, current values) pair, keyed by case name."""
    baseline = [(name, float(x)) for name, (values, _) in cases.items() for x in values]
    current = [
        (name, WEEK, float(x)) for name, (_, values) in cases.items() for x in values
    ]
    baseline = create_df(spark, "name string, x double", baseline)
    current = create_df(spark, "name string, week_start date, x double", current)
    rows = weekly_drift(
        baseline, current, WEEKS, method=method, segments=["name"], **{kind: ["x"]}
    ).collect()
    assert all(
        row.current_count == 0 and row.score is None
        for row in rows
        if row.week_start == EMPTY_WEEK
    )
    return {row.name: row for row in rows if row.week_start == WEEK}


def largest_gap(baseline, current):
    points = np.union1d(baseline, current)
    baseline_cdf, current_cdf = (
        np.searchsorted(np.sort(sample), points, "right") / len(sample)
        for sample in (baseline, current)
    )
    return np.abs(baseline_cdf - current_cdf).max()


def test_selects_method_by_baseline_size_and_cardinality(spark):
    methods = {
        (1001, 6): "wasserstein",
        (1001, 5): "jensen_shannon",
        (1000, 6): "ks",
        (1000, 5): "chi_square",
    }
    methods |= {(1000, 3): "chi_square", (1000, 2): "z", (1000, 1): "z"}
    samples = {
        f"{size} {cardinality}": [x % cardinality for x in range(size)]
        for size, cardinality in methods
    }
    results = compare(
        spark, {name: ([*values, NAN, INF], values) for name, values in samples.items()}
    )
    assert [results[name].method for name in samples] == list(methods.values())
    for row in results.values():
        assert (row.statistic, row.drifted) == (0, False)
        assert row.score == (
            0 if row.method in ("wasserstein", "jensen_shannon") else 1
        )


def test_categorical_columns_are_not_treated_as_numerical(spark):
    results = compare(
        spark,
        {"large": (range(1001), [-1, -2]), "small": (range(9), [0, 99])},
        kind="categorical",
    )
    assert (results["large"].method, results["large"].score) == (
        "jensen_shannon",
        pytest.approx(math.sqrt(math.log(2))),
    )
    assert results["small"][-4:] == ("chi_square", None, 0, True)


def test_wasserstein_distance(spark, as_if_large):
    rng = random.Random(3)
    baseline, current = (
        [rng.randrange(low, 4000) / 8 for _ in range(500)] for low in (0, 900)
    )
    cases = {
        "plain": (baseline, current),
        "far away": ([x + 1e9 for x in baseline], [x + 1e9 for x in current]),
        "constant baseline": ([2, 2], [2.5]),
        "no baseline": ([], [1]),
    }
    results = compare(spark, cases, "wasserstein")
    distance = np.abs(np.sort(baseline) - np.sort(current)).mean()
    for name in ("plain", "far away"):
        assert (results[name].statistic, results[name].score) == pytest.approx(
            (distance, distance / np.std(baseline)), 1e-9
        )
    assert results["constant baseline"].score == pytest.approx(500)
    assert results["no baseline"][-4:] == (None,) * 4


def test_ks_statistic_handles_ties(spark, as_if_large):
    samples = [1, 1, 1, 2, 3, 3], [1, 1, 3, 3, 3, 4]
    assert compare(spark, {"ties": samples}, "ks")["ties"].statistic == pytest.approx(
        largest_gap(*samples)
    )


def test_computes_drift_per_week_over_long_period(spark, as_if_large):
    rng = random.Random(9)
    baseline = [float(rng.randrange(40)) for _ in range(100)]
    values_by_week = {
        WEEK + timedelta(weeks=shift): [shift + rng.randrange(60) / 2 for _ in range(9)]
        for shift in range(24)
    }
    current_df = create_df(
        spark,
        "week_start date, x double",
        [(week, x) for week, values in values_by_week.items() for x in values],
    )
    monitored_weeks = list(values_by_week)[1:]
    result_df = weekly_drift(
        create_df(spark, "x double", zip(baseline)),
        current_df,
        monitored_weeks,
        ["x"],
        method="ks",
    )
    expected = [
        (week, 100, 9, float(largest_gap(baseline, values_by_week[week])))
        for week in monitored_weeks
    ]
    assert_rows_equal(
        result_df.select("week_start", "baseline_count", "current_count", "statistic"),
        expected,
    )


def test_estimated_cdf_gap_is_within_tolerance_with_ties_and_outliers(spark):
    rng = random.Random(4)
    baseline = [
        rng.choice([7.0, rng.gauss(7, 2), rng.lognormvariate(0, 30)])
        for _ in range(20_000)
    ]
    current = [rng.choice([7.0, 7.0, rng.gauss(8, 2), -1e300]) for _ in range(9_000)]
    current_df = create_df(
        spark, "week_start date, x double", [(WEEK, x) for x in current]
    ).repartition(5)
    result_df = estimate_max_cdf_gaps(
        create_df(spark, "x double", zip(baseline)).repartition(5),
        current_df,
        WEEKS,
        ["x"],
    )
    expected = [
        (20_000, 9_000, pytest.approx(largest_gap(baseline, current), abs=0.005)),
        (20_000, 0, None),
    ]
    assert [row[2:] for row in result_df.orderBy("week_start").collect()] == expected


@pytest.mark.parametrize("method", ["jensen_shannon", "chi_square", "z"])
def test_frequency_based_methods_avoid_window_functions(spark, method):
    baseline_df = create_df(spark, "x long", [(1,)])
    current_df = create_df(spark, "week_start date, x long", [(WEEK, 1)])
    assert "Window" not in get_physical_plan(
        weekly_drift(baseline_df, current_df, WEEKS, categorical=["x"], method=method)
    )


def test_empty_week_list_returns_no_rows(spark):
    baseline_df = create_df(spark, "x double", [(1.0,)])
    current_df = create_df(spark, "week_start date, x double", [])
    assert weekly_drift(baseline_df, current_df, [], ["x"]).isEmpty()


def test_rejects_unknown_method(spark):
    with pytest.raises(ValueError, match="psi"):
        compare(spark, {}, "psi")
