"""Test each query against its reference SQL definition on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from fxspark.queries.definitions import load_sql_definition, has_sql_definition
from fxspark.queries.index import QUERIES
from tests.comparison import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since query planning dominates on small inputs."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    items = request.session.items
    cases = [item.callspec.params for item in items if item.module is request.module]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(request, results, name, data):
    expected = run_sql(load_sql_definition(name), request.getfixturevalue(data))
    assert len(expected) > 0
    assert_same_rows(results[name, data].result(), expected)
