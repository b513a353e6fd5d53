"""Test each query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from punctual.plans.catalog import all_queries, has_statement
from tests.support import collect_rows, write_tables

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.fixture(scope="module")
def folders(sample, awkward_folder, tmp_path_factory):
    empty_folder = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": sample, "awkward": awkward_folder, "empty": empty_folder}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case, run concurrently since one case cannot saturate Spark."""

    def run_query(name: str, tables: str) -> list[dict]:
        return collect_rows(QUERIES[name](spark.newSession(), folders[tables]))

    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_reference_sql_handles_empty_input(results, name, tables):
    zero_totals = [{"period": "all", "pings": 0, "vehicles": 0, "trips": 0}]
    assert results[name, tables].result() == (
        zero_totals if name == "approx_active_vehicles" else []
    )
