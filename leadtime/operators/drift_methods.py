"""Five drift detection methods and the rule for selecting one.

====================  ==========================================  ====================================  ========
method                chosen when                                 score                                 drifted
====================  ==========================================  ====================================  ========
``wasserstein``       large baseline, numerical, over 5 values    distance / baseline stddev            >= 0.1
``jensen_shannon``    large baseline otherwise                    distance, with natural logarithms     >= 0.1
``ks``                small baseline, numerical, over 5 values    asymptotic two-sample p-value         <= 0.05
``chi_square``        small baseline otherwise, over 2 values     goodness-of-fit p-value               < 0.05
``z``                 small baseline, 1 or 2 values               two-proportion p-value                < 0.05
====================  ==========================================  ====================================  ========

Each method aggregates over one row per distinct value, holding its ``baseline`` and ``current`` counts and each
sample's ``_total``. Order-dependent methods also use each sample's cumulative count ``_before`` that value.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from leadtime.functions.probability import (
    chi_square_sf,
    kolmogorov_sf,
    normal_two_sided_p_value,
)

LARGE_BASELINE_THRESHOLD = 1000
LOW_CARDINALITY_THRESHOLD = 5
DISTANCE_THRESHOLD = 0.1
SIGNIFICANCE_LEVEL = 0.05
MIN_STDDEV = 0.001


class DriftFormulas(NamedTuple):
    """Column expressions that define a drift method, in evaluation order.

    Each may reference earlier results by name, and ``baseline_count``, ``current_count`` and ``distinct_count``.
    """

    aggregates: dict[str, Column]
    statistic: Column
    score: Column
    drifted: Column


def wasserstein() -> DriftFormulas:
    """Build the formulas for the Wasserstein distance: the area between the two CDFs."""
    p, _ = _shares()
    centered = col("value") - try_divide("mass_total", "baseline_total")
    area = zeroifnull(F.sum(_cdf_gap() * (col("value") - col("value_before"))))
    return DriftFormulas(
        {"area": area, "deviation": sqrt(F.sum(when(p > 0, p * centered * centered)))},
        statistic=col("area"),
        score=col("statistic") / greatest("deviation", lit(MIN_STDDEV)),
        drifted=col("score") >= DISTANCE_THRESHOLD,
    )


def kolmogorov_smirnov() -> DriftFormulas:
    """Build the formulas for the two-sample Kolmogorov-Smirnov test, based on the maximum gap between the CDFs."""
    return DriftFormulas(
        {"largest_gap": F.max(_cdf_gap())},
        statistic=col("largest_gap"),
        score=kolmogorov_sf(col("statistic") * sqrt(_effective_sample_size())),
        drifted=col("score") <= SIGNIFICANCE_LEVEL,
    )


def jensen_shannon() -> DriftFormulas:
    """Build the formulas for the Jensen-Shannon distance.

    This is the square root of the mean KL divergence of the two distributions from their equally weighted mixture.
    """
    p, q = _shares()
    kl_terms = p * log(2 * p / (p + q)) + q * log(2 * q / (p + q))
    return DriftFormulas(
        {
            "divergence": F.sum(
                when(p * q > 0, kl_terms).otherwise((p + q) * math.log(2))
            )
            / 2
        },
        statistic=sqrt(greatest("divergence", lit(0.0))),
        score=col("statistic"),
        drifted=col("score") >= DISTANCE_THRESHOLD,
    )


def chi_square() -> DriftFormulas:
    """Build the formulas for a chi-square goodness-of-fit test of current counts against baseline proportions.

    If any current value is missing from the baseline, the statistic is null and the score is 0.
    """
    p, q = _shares()
    return DriftFormulas(
        {
            "misfit": F.sum(try_divide((q - p) * (q - p), p)),
            "has_new_value": bool_or((p == 0) & (q > 0)),
        },
        statistic=when(~col("has_new_value"), col("misfit") * col("current_count")),
        score=zeroifnull(chi_square_sf(col("statistic"), col("distinct_count") - 1)),
        drifted=col("score") < SIGNIFICANCE_LEVEL,
    )


def two_proportions() -> DriftFormulas:
    """Build the formulas for a two-proportion z-test with pooled standard error.

    Intended for binary columns, where both values give the same statistic.
    """
    p, q = _shares()
    pooled = try_divide(
        col("baseline") + col("current"), col("baseline_total") + col("current_total")
    )
    return DriftFormulas(
        {
            "contrast": zeroifnull(
                F.max(try_divide((q - p) * (q - p), pooled * (1 - pooled)))
            )
        },
        statistic=sqrt(col("contrast") * _effective_sample_size()),
        score=normal_two_sided_p_value(col("statistic")),
        drifted=col("score") < SIGNIFICANCE_LEVEL,
    )


DRIFT_METHODS: dict[str, Callable[[], DriftFormulas]] = {
    "wasserstein": wasserstein,
    "ks": kolmogorov_smirnov,
    "jensen_shannon": jensen_shannon,
    "chi_square": chi_square,
    "z": two_proportions,
}
ORDER_DEPENDENT_METHODS = {"wasserstein", "ks"}


def select_drift_method(is_numerical: Column) -> Column:
    is_large_baseline = col("baseline_count") > LARGE_BASELINE_THRESHOLD
    is_continuous = is_numerical & (col("distinct_count") > LOW_CARDINALITY_THRESHOLD)
    return (
        when(is_large_baseline & is_continuous, "wasserstein")
        .when(is_large_baseline, "jensen_shannon")
        .when(is_continuous, "ks")
        .when(col("distinct_count") > 2, "chi_square")
        .otherwise("z")
    )


def _shares() -> tuple[Column, Column]:
    return try_divide("baseline", "baseline_total"), try_divide(
        "current", "current_total"
    )


def _cdf_gap() -> Column:
    """Return the absolute difference between the two CDFs just below each value."""
    return F.abs(
        try_divide("baseline_before", "baseline_total")
        - try_divide("current_before", "current_total")
    )


def _effective_sample_size() -> Column:
    n = col("baseline_count")
    m = col("current_count")
    return n / (n + m) * m
