"""Check that every query with reference SQL returns the same result as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from vidlake.catalogue import QUERIES
from vidlake.crosscheck import expected_sql

QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if expected_sql(query)
)


@pytest.fixture(scope="module", params=["sample", "odd", "awkward", "empty"])
def comparisons(request, spark, sample_data, awkward_data, empty_data):
    """Run the selected comparisons on one dataset concurrently, as small jobs leave cores idle."""
    data_dirs = {
        "sample": sample_data / "sf0.01",
        "awkward": awkward_data,
        "empty": empty_data,
    }
    data_dirs["odd"] = sample_data / "odd"
    if request.param == "odd" and not data_dirs["odd"].exists():
        pytest.skip("the sample data has no copy with nulls and repeats")
    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                assert_matches_sql, spark, QUERIES[name], data_dirs[request.param]
            )
            for name in sorted({test.callspec.params["name"] for test in tests})
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_queries_without_reference_sql_return_no_rows_on_empty_data(
    spark, empty_data, name
):
    assert QUERIES[name](spark, str(empty_data)).isEmpty()
