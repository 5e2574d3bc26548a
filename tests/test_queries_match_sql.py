"""Check that every built-in query with a reference SQL file returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from pollbook.cli import discover_queries
from pollbook.plans.common import load_duckdb_sql
from tests.building import write_input_tables
from tests.comparing import assert_same_rows, connect_duckdb
from tests.odd_rows import generate_edge_case_rows

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name
    for name, query in QUERIES.items()
    if resources.files(query.__module__.rpartition(".")[0])
    .joinpath(f"{name}.sql")
    .is_file()
]
# These queries return one row per pair, so a cross join is expected.
CROSS_JOIN_QUERIES = {"plan_listing_requests", "approx_list_overlap"}


@pytest.fixture(scope="module")
def folder(sample, tmp_path_factory):
    """Write the sample tables plus edge-case rows and return the input directory."""
    connection = connect_duckdb(sample(0.01))
    tables = {
        name: connection.table(name).to_arrow_table().to_pylist() + rows
        for name, rows in generate_edge_case_rows(1).items()
    }
    return write_input_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="module")
def outcomes(request, spark, folder):
    """Yield a future of (rows, physical plan) per selected query. Queries run concurrently, as each barely uses one core."""

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, folder, name):
    rows, plan = outcomes[name].result()
    assert rows.num_rows > 0
    assert_same_rows(rows, connect_duckdb(folder).sql(load_duckdb_sql(name)))
    assert "BatchEvalPython" not in plan
    assert name in CROSS_JOIN_QUERIES or not any(
        operator in plan for operator in ("CartesianProduct", "BroadcastNestedLoopJoin")
    )
