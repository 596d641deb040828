"""Check that every exact query matches its reference SQL across datasets and query plans."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from sortyard.queries import catalog
from sortyard.queries.statements import get_all_statements
from tests.support.frames import assert_matches_sql, write_tables
from tests.support.odd_tables import write_edge_case_tables
from tests.support.sessions import NON_UTC_TIME_ZONE, TIGHT_LIMITS, create_session

SETTINGS = {
    "example": {},
    "odd": NON_UTC_TIME_ZONE,
    "odd-as-if-huge": TIGHT_LIMITS,
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark, example_data, odd_dir, tmp_path_factory):
    """Run the selected comparisons concurrently and yield their futures.

    On small tables, a single query leaves most cores idle.
    """
    data_dirs = {
        "example": str(example_data / "sf0.001"),
        "odd": odd_dir,
        "odd-as-if-huge": write_edge_case_tables(
            tmp_path_factory.mktemp("odd"), seed=2
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def compare_with_sql(dataset: str, query_name: str) -> None:
        result_df = catalog()[query_name](
            create_session(spark, SETTINGS[dataset]), data_dirs[dataset]
        )
        assert_matches_sql(result_df, query_name, data_dirs[dataset])

    selected_cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", get_all_statements())
@pytest.mark.parametrize("data", SETTINGS)
def test_query_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()


def test_every_statement_has_documented_query():
    queries = catalog()
    assert set(get_all_statements()) <= set(queries)
    assert all(query.__doc__ for query in queries.values())
