"""Check every query that has reference SQL against DuckDB's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quarterbook.queries.catalog import all_queries
from tests.comparing import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    scenarios = {
        "generated": (spark, f"{data_root}/sf0.001"),
        "awkward": (no_broadcast_spark, awkward_dir),
    }

    def compare(name, tables):
        query, (session, data_dir) = QUERIES_WITH_SQL[name], scenarios[tables]
        assert_matches_sql(query(session, data_dir), get_reference_sql(query), data_dir)

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test.name: pool.submit(compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()
