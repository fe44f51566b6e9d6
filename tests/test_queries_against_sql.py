"""Test that each query with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pitchlake.queries import named_queries
from pitchlake.queries.sql import has_sql, sql_for
from tests.support import assert_same_rows, run_sql, tuples

QUERIES = {name: query for name, query in named_queries().items() if has_sql(name)}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases in a thread pool, since one query on small inputs leaves cores idle."""

    def run_query(name, input_dir):
        return QUERIES[name](spark, input_dir).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["inputs"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["inputs"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, results, name, inputs):
    expected = run_sql(sql_for(name), request.getfixturevalue(inputs))
    actual = results[name, inputs].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(tuples(actual), tuples(expected))
    assert actual.num_rows > 0 or inputs == "empty_dir"
