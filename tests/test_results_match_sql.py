"""Compare query results with reference SQL on sample data, edge-case data (large-cluster config) and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from leadtime.cli import discover_reports
from leadtime.plans import (
    deliveries_sql,
    drift_sql,
    exploration_sql,
    geography_sql,
    ingestion_sql,
    monitoring_sql,
    order_features_sql,
    preparation_sql,
    profiling_sql,
    reviews_sql,
    scoring_sql,
    training_sql,
    tuning_sql,
)
from leadtime.session import session_settings
from leadtime.streaming import (
    closed_weeks,
    features,
    final_tables_sql,
    locations,
    monitoring,
    requests,
)
from tests.support import (
    LARGE_CLUSTER_CONF,
    assert_rows_equal,
    connect_duckdb,
    get_physical_plan,
)

SQL_MODULES = (
    deliveries_sql,
    drift_sql,
    exploration_sql,
    geography_sql,
    ingestion_sql,
    monitoring_sql,
    order_features_sql,
    preparation_sql,
    profiling_sql,
    reviews_sql,
    scoring_sql,
    training_sql,
    tuning_sql,
)
REFERENCE_SQL = {
    query: getattr(module, name.upper())
    for name, query in discover_reports().items()
    for module in SQL_MODULES
    if hasattr(module, name.upper())
} | {
    closed_weeks.stream_closed_weeks: final_tables_sql.CLOSED_WEEKS,
    features.stream_feature_refresh: final_tables_sql.ITEM_FEATURES,
    locations.stream_zip_centroids: final_tables_sql.ZIP_LOCATIONS,
    monitoring.stream_weekly_drift: final_tables_sql.WEEKLY_DRIFT,
    monitoring.stream_weekly_monitor: final_tables_sql.WEEKLY_HEALTH,
    requests.stream_request_counts: final_tables_sql.DAILY_REQUEST_COUNTS,
}
SPARK_CONF_BY_DATASET = {
    "sample_shop": {},
    "awkward_shop": LARGE_CLUSTER_CONF,
    "empty_shop": {},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def results(request, spark):
    """Return a DuckDB connection and a future per query. Queries run concurrently, as each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.columns, result_df.collect(), get_physical_plan(result_df)

    with session_settings(
        spark, SPARK_CONF_BY_DATASET[request.param]
    ), ThreadPoolExecutor(6) as pool:
        futures = {query: pool.submit(run_query, query) for query in REFERENCE_SQL}
    return connect_duckdb(data_dir), futures


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_result_matches_sql(results, query):
    connection, futures = results
    columns, rows, plan = futures[query].result()
    expected = connection.sql(REFERENCE_SQL[query])
    assert columns == list(expected.columns)
    assert_rows_equal(rows, expected.fetchall())
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]
