"""Compare each query that has reference SQL against the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lading.queries.catalog import all_queries, sql_of
from tests.comparison import assert_matches_sql


@pytest.fixture(
    scope="module", params=["sample_tables", "awkward_tables", "empty_tables"]
)
def comparisons(request, spark):
    """Yield a mapping from each selected query to the future for its SQL comparison.

    Comparisons run concurrently because query planning dominates the runtime on small tables.
    """
    data_dir = request.getfixturevalue(request.param)

    def compare_with_sql(query):
        session = spark.newSession()
        if request.param == "awkward_tables":
            # Disable partition coalescing to exercise logic that crosses partition boundaries.
            session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert_matches_sql(query(session, data_dir), sql_of(query), data_dir)

    cases = [
        t.callspec.params for t in request.session.items if t.module is request.module
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(compare_with_sql, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", list(filter(sql_of, all_queries().values())))
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
