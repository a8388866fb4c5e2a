"""Test approximate results, and those with several valid answers, against exact values and invariants."""

import numpy as np
import pytest

from leadtime.operators.clustering import assign_clusters
from leadtime.plans import (
    drift,
    drift_sql,
    geography,
    geography_sql,
    preparation,
    profiling,
    profiling_sql,
)
from leadtime.plans.preparation_sql import FEATURES
from leadtime.sources.schemas import EXPORT_SCHEMAS
from tests.support import assert_rows_equal, connect_duckdb, create_df, read_rows


@pytest.fixture(params=["sample_shop", "awkward_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, quantile):
    values = np.array(values, dtype=float)
    values = values[np.isfinite(values)]
    if len(values):
        assert estimate in values
        assert (values < estimate).mean() <= quantile + 0.005 and (
            values <= estimate
        ).mean() >= quantile - 0.005
    else:
        assert estimate is None
    return len(values)


def assert_converged(rows, num_clusters):
    centroids = {row.cluster_id: (row.center_lat, row.center_lng) for row in rows}
    assert sorted(centroids) == list(
        range(min(num_clusters, len({(row.lat, row.lng) for row in rows})))
    )
    for cluster_id, centroid in centroids.items():
        members = [row for row in rows if row.cluster_id == cluster_id]
        points = np.array([(row.lat, row.lng) for row in members])
        assert (
            np.linalg.norm(
                np.average(points, 0, [row.customer_count for row in members])
                - centroid
            )
            < 0.01
        )
        min_distances = np.min(
            [np.linalg.norm(points - other, axis=1) for other in centroids.values()],
            axis=0,
        )
        assert (np.linalg.norm(points - centroid, axis=1) <= min_distances + 1e-6).all()


def test_approx_distinct_counts_are_within_tolerance(spark, shop):
    exact = {
        row[:2]: row[3:]
        for row in connect_duckdb(shop).sql(profiling_sql.COLUMN_PROFILE).fetchall()
    }
    estimated = {
        row[:2]: row[2:]
        for row in profiling.approx_column_profile(spark, shop).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, (present_count, missing_count, distinct_count) in exact.items():
        assert estimated[key] == (
            present_count,
            missing_count,
            pytest.approx(distinct_count, rel=0.05),
        )
        assert estimated[key][2] <= present_count


def test_approx_quantiles_are_within_tolerance(spark, shop):
    rows = profiling.approx_quantiles(spark, shop).collect()
    assert len(rows) == 20
    for measure, percentile, count, estimate in rows:
        table = next(
            name for name, schema in EXPORT_SCHEMAS.items() if measure in schema.names
        )
        assert count == assert_near_rank(
            estimate, [row[measure] for row in read_rows(shop, table)], percentile / 100
        )


def test_approx_trim_threshold_is_within_tolerance(spark, shop):
    rows = preparation.approx_quantile_trim(spark, shop).collect()
    expected_sql = (
        "SELECT order_id, delivery_time FROM in_period WHERE delivery_time IS NOT NULL"
    )
    assert_rows_equal(
        [row[:2] for row in rows],
        connect_duckdb(shop).sql(f"WITH {FEATURES} {expected_sql}").fetchall(),
    )
    (threshold,) = {row.threshold for row in rows} or {None}
    assert_near_rank(threshold, [row.delivery_time for row in rows], 0.95)
    assert all(row.kept == (row.delivery_time <= threshold) for row in rows)


def test_approx_drift_is_within_tolerance(spark, shop):
    exact = connect_duckdb(shop).sql(drift_sql.DRIFT_KS).fetchall()
    estimated = {
        row[:4]: row.gap_estimate
        for row in drift.approx_weekly_drift(spark, shop).collect()
    }
    assert estimated == pytest.approx({row[:4]: row[4] for row in exact}, abs=0.005)


def test_location_clusters_converge(spark, shop):
    rows = geography.location_clusters(spark, shop).collect()
    expected_sql = f"""
        SELECT zip_code_prefix, lat, lng, count(*) FROM ({geography_sql.ZIP_CENTROIDS})
        JOIN shop_customers ON customer_zip_code_prefix = zip_code_prefix WHERE lat + lng IS NOT NULL GROUP BY ALL"""
    assert_rows_equal(
        [row[:4] for row in rows], connect_duckdb(shop).sql(expected_sql).fetchall()
    )
    assert_converged(rows, 10)


@pytest.mark.parametrize("distinct", [3, 11])
def test_small_skewed_input_leaves_no_empty_clusters_and_ignores_row_order(
    spark, distinct
):
    points = [
        (3.0**step / 1000, 0.0, 10**6 if step == 0 else 1) for step in range(distinct)
    ] * 2

    def cluster_points(rows):
        df = create_df(spark, "lat double, lng double, customer_count long", rows)
        return assign_clusters(df, ["lat", "lng"], "customer_count", 10).collect()

    rows = cluster_points(points)
    assert_converged(rows, 10)
    assert_rows_equal(cluster_points(points[::-1]), rows)
