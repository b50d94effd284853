"""Every query with a reference SQL implementation returns the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_table, collect_as_arrow, run_sql
from tunelake.queries.catalogue import QUERIES, expected_sql


@pytest.fixture(scope="module")
def results(request, spark, archives):
    """Yield futures for the selected test cases, run concurrently because one small job leaves most cores idle."""

    def run_query(name: str, archive: str):
        return collect_as_arrow(QUERIES[name](spark, archives[archive]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["archive"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["awkward", "sf0.01"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if expected_sql(query)]
)
def test_result_matches_reference_sql(results, archives, name, archive):
    expected = run_sql(expected_sql(QUERIES[name]), archives[archive])
    assert expected.num_rows > 0
    assert_same_table(results[name, archive].result(), expected)
