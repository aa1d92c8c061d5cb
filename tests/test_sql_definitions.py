"""Test that every query with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from samplelake.queries import all_queries, sql_definition
from samplelake.session import session_settings
from tests.helpers import CLUSTER_LIKE_CONF, assert_matches_sql, write_tables


@pytest.fixture(scope="module")
def no_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample_data", "odd_data", "no_data"])
def comparisons(request, spark):
    """Map each selected query to its completed comparison future for one archive. Concurrency halves the runtime."""
    folder = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    queries = [case["query"] for case in cases if case["comparisons"] == request.param]

    def compare(query):
        assert_matches_sql(query(spark, folder), sql_definition(query), folder)

    with session_settings(
        spark, CLUSTER_LIKE_CONF if request.param == "odd_data" else {}
    ), ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare, query) for query in queries}


@pytest.mark.parametrize(
    "query", [query for query in all_queries() if sql_definition(query)]
)
def test_query_matches_sql_definition(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize(
    "query", [query for query in all_queries() if not sql_definition(query)]
)
def test_query_without_sql_definition_returns_no_rows_on_empty_tables(
    spark, no_data, query
):
    assert query(spark, no_data).collect() == []
