"""Tail probabilities (p-values) of test statistics, intended for aggregated rows.

The special functions come from Apache Commons Math, which ships with Spark.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    java_method,
    least,
    lit,
    sequence,
    when,
)

MIN_P_VALUE = 1e-9


def kolmogorov_sf(x: Column) -> Column:
    """Evaluate the survival function of the Kolmogorov distribution at ``x``."""
    series = aggregate(
        sequence(lit(1), lit(100)),
        lit(0.0),
        lambda acc, j: acc + F.pow(-1.0, j - 1) * exp(-2.0 * j * j * x * x),
    )
    # The series converges slowly near 0, where the tail probability is 1 to double precision anyway.
    return when(x < 0.1, 1.0).when(
        x >= 0.1, _zero_if_negligible(least(2 * series, lit(1.0)))
    )


def chi_square_sf(statistic: Column, dof: Column) -> Column:
    """Evaluate the chi-square survival function at ``statistic``; 1 if there are zero degrees of freedom."""
    p_value = _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2, statistic / 2
    )
    return when(dof == 0, 1.0).when(statistic.isNotNull(), _zero_if_negligible(p_value))


def normal_two_sided_p_value(z: Column) -> Column:
    """Compute the two-sided p-value of ``z`` under the standard normal distribution."""
    return when(
        z.isNotNull(),
        _zero_if_negligible(
            _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))
        ),
    )


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    target = lit(f"org.apache.commons.math3.special.{class_name}"), lit(method_name)
    return java_method(*target, *(arg.cast("double") for arg in args)).cast("double")


def _zero_if_negligible(probability: Column) -> Column:
    return when(probability < MIN_P_VALUE, 0.0).otherwise(probability)
