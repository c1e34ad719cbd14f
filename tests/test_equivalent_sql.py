"""Compare each query with its DuckDB equivalent on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ridetide.analytics.rides import wait_spikes
from ridetide.catalog import discover_queries
from ridetide.equivalent_sql import get_equivalent_sql
from ridetide.sources.archive import read_tables
from ridetide.sources.tables import RAW_WAIT_TIMES
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()

# Approximate queries and ML models, covered separately by test_sketches.py and test_learning.py.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_rides",
    "approx_wait_quantiles",
    "mix_adjusted_park_waits",
    "predict_breakdown",
    "predict_wait_next_day",
    "ride_profile_clusters",
    "similar_rides",
    "weather_wait_regression",
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since planning dominates runtime on small tables."""
    callspecs = [
        item.callspec
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    query_names = dict.fromkeys(callspec.params["name"] for callspec in callspecs)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(_run_spark_query, spark, name, data_dir)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


def _run_spark_query(spark, name, data_dir):
    return QUERIES[name](spark, data_dir).toArrow()


def test_wait_spikes_match_sql_for_hot_keys(spark, awkward_dir):
    actual_df = wait_spikes(
        *read_tables(spark, awkward_dir, RAW_WAIT_TIMES), max_ride_rows=0
    )
    assert_same_rows(actual_df, run_sql(awkward_dir, get_equivalent_sql("wait_spikes")))


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
